"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

The data directory holds the tables defined in `jobtide.sources.tables`. Queries that write output
use scratch space and return the data read back from it; `jobtide.plans` runs the same jobs against
persistent storage.

Most queries have a matching `..._SQL` constant: equivalent DuckDB SQL over views of the same
tables. It shares no code with the operators and serves as the reference implementation in tests.
"""
