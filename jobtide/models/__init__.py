"""Spark MLlib models trained on historical data."""
