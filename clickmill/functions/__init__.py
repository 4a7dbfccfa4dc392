"""Column expressions built only from Spark built-in functions and independent of the session time zone."""
