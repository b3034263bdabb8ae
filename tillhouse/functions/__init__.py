"""Column expressions that use only Spark's built-in functions.

All are independent of the session's time zone, locale and ANSI mode.
"""
