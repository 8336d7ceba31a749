"""Where readings come from and go to: series tables, raw insert batches,
JDBC stores and generated demo readings."""
