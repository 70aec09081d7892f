"""tallyspark: business analyses for everyday shop, delivery, subscription, ledger,
weekly-sales, clickstream, retail-basket and panel-coverage data, written as Spark
DataFrame jobs.

Layout:

* ``sources``   declared table schemas, readers and writers
* ``functions`` column expressions shared by the analyses (exact rounding, text cleaning, calendars)
* ``operators`` reusable DataFrame operators (top-k, as-of and interval joins, moving averages,
  data-quality reports)
* ``plans``     one module per business domain; each analysis is a function from DataFrames to a
  DataFrame, plus a ``*_job(spark, source_dir)`` wrapper that reads the raw tables
* ``streaming`` Structured Streaming versions of the visit table and the account balances
"""

__version__ = "0.1.0"
