"""Column expressions shared by the feeds: rules, parsers, time and text helpers.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation with no Python in the hot path.
"""
