import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagseries.sources.batches import batch_rejects

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def trimmed(x):
    return x.strip(" \t")


def blank(x):
    return x is None or trimmed(x) == ""


def bad_int(x, bits=32):
    if blank(x):
        return False
    t = trimmed(x)
    return not INT.fullmatch(t) or not (-(2 ** (bits - 1)) <= int(t) < 2 ** (bits - 1))


def bad_dec(x):
    return not blank(x) and not DEC.fullmatch(trimmed(x))


def reason(row):
    """The validity rules in plain Python, first failing rule wins."""
    _, _, tb, gid, loc, ts, cur, volt, ph = row
    if tb is None or tb == "":
        return "missing_tbname"
    if blank(ts):
        return "missing_ts"
    if bad_int(ts, 64):
        return "bad_ts"
    if bad_dec(cur) or bad_dec(ph) or bad_int(volt) or bad_int(gid):
        return "bad_number"
    if loc is not None and len(loc) > 24:
        return "location_too_long"
    return None


# Made-up raw texts: numbers with padding and signs, junk, blanks and NULLs.
number_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "\t", "n/a", "2l9", "221.5", "1e5", ".5", "5.", "+7", "-0", " 12 ", "\t230\t", "99999999999"]),
    st.integers(-300, 300).map(str),
    st.floats(0, 20, allow_nan=False).map(lambda f: f"{f:.2f}"),
)
time_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "NaT", "17O9300000000", " 1709300000000 ", "+1709300000000", "99999999999999999999"]),
    st.integers(1709000000000, 1710000000000).map(str),
)
row = st.tuples(
    st.integers(0, 5),
    st.integers(0, 30),
    st.one_of(st.none(), st.sampled_from(["", "d1", " d2", "D3"])),
    number_text,
    st.one_of(st.none(), st.text(alphabet="abcé. ", max_size=30)),
    time_text,
    number_text,
    number_text,
    number_text,
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])))
def test_rejects_follow_the_rules(spark, rows):
    schema = (
        "batch_id bigint, row_no int, tbname string, groupid string, location string, ts string, "
        "current string, voltage string, phase string"
    )
    raw = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2024-03-01 00:00:00' AS sent_at")
    got = {(r.batch_id, r.row_no): r.reason for r in batch_rejects(raw).collect()}
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[0], []).append(r)
    want = {}
    for b, members in by_batch.items():
        reasons = {(b, m[1]): reason(m) for m in members}
        if any(v is not None for v in reasons.values()):
            want.update(reasons)
    assert got == want
