"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also accept ``warehouse_dir``, which defaults to a new temporary warehouse. Each job has a matching
transformation function for callers that supply their own input DataFrames.
"""
