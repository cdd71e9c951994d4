"""Column expressions composed of built-in Spark functions.

Arguments are column names or SQL expressions. Each formula is passed to Spark as a single SQL expression, which
builds plans several times faster than chaining Column API calls.
"""
