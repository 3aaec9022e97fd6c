"""Column expressions using only Spark built-ins. All behave the same with ANSI mode on or off."""
