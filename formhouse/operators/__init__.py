"""Operators that take and return DataFrames. Jobs are responsible for writing the results."""
