"""Column expressions and label lists. Uses only built-in Spark SQL functions, no UDFs."""
