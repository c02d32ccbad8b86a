"""Job-market analytics on Spark: listing extraction, a cleaned history table and reports."""

__version__ = "0.1.0"
