"""Generic operators that take column names: first row per key, dimension joins, checks, day replacement."""
