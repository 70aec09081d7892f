"""Business analyses, one module per domain.

Each analysis is a function from DataFrames to a lazy DataFrame; parameters (prices, dates,
thresholds, codes) are keyword arguments. Each also has a ``*_job(spark, source_dir)`` wrapper
that reads the raw tables it needs from a folder of Parquet tables and runs it. The reference SQL
constants (``*_SQL``) state the same result in DuckDB SQL over the raw tables and are used to test
the Spark plans.
"""
