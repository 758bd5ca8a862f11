"""Column-expression builders.

Each function returns a ``pyspark.sql.Column`` made only of Spark built-ins,
so it runs inside whole-stage code generation and lets Catalyst prune nested
fields down to the ones it reads.
"""
