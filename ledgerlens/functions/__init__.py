"""Column expressions shared by the operators: dates, money and draws.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""
