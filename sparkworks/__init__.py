"""Batch and streaming analytics over directories of text files, built on Spark DataFrames."""

__version__ = "0.1.0"
