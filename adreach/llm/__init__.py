"""Operators that turn raw text into training data for language models.

Every operator takes and returns DataFrames. Operators that need Python run it
inside tasks, on Arrow batches of whole texts; Spark partitions the work.
"""
