"""Readers for the rating service's source data: delimited text files and Parquet exports."""
