"""Text operators for preparing language-model training data: deduplication, quality rules,
decontamination, privacy, extraction and tokenisation.

Each module holds one operator working on DataFrames, and a job reading a folder of Parquet tables.
"""
