"""Column expressions: the row-level rules of the log, all built from Spark SQL built-ins."""
