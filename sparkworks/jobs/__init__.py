"""Batch jobs that read from input paths and write to output paths.

An input is a text file, a directory of text files, or a Parquet line table. Each job writes its
output and returns the same result as a DataFrame.

Jobs that parse records take ``on_error``: ``quarantine`` (the default) writes malformed lines to
``<output>_quarantine``, ``fail`` aborts before anything is written, and ``drop`` discards them.

Output is unordered by default. Jobs that write key-value lines take ``sort``, which sorts by key
across all files at the cost of an extra shuffle.
"""
