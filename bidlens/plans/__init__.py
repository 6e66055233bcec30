"""Runnable jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write data accept ``output``, which defaults to a new directory in the shared scratch
space. Any other keyword arguments configure the job.
"""
