"""Column expressions for hit fields, using only built-in Spark functions (no Python UDFs)."""
