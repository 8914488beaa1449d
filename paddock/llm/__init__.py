"""Operators that prepare text and embeddings for training language models.

Every operator is a function over DataFrames; nothing outside this package
imports it. Python runs inside Spark tasks over Arrow batches, and no step
gathers an unbounded group in one task or on the driver.
"""
