"""Column expressions that use only Spark built-ins and are independent of ANSI mode and the session time zone."""
