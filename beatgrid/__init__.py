"""Spatio-temporal incident analytics on Spark.

Operators take and return DataFrames: clean raw incident reports, count them
per zone, weekday and 4-hour band, profile zones and districts, build features,
forecast weekly and daily counts, flag zones whose activity shifted and export
planning tables.
"""

__version__ = "0.1.0"
