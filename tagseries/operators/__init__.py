"""DataFrame-to-DataFrame operators: per-series lag and growth, catalog
lookups and audits, and joins with series-sized tables."""
