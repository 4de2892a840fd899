"""Column expressions: cleaning, conversion, validation and messages.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from built-in Spark functions, so they stay inside whole-stage code
generation and never call back into Python.
"""
