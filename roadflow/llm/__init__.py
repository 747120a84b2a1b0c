"""Operators for preparing text and embedding corpora for model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` holds the
thin ``(spark, data_dir)`` jobs that read the tables and call them.
"""
