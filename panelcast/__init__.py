"""panelcast: panel time-series analytics on Spark.

Builds business-day and other calendars, resamples sparse per-company series
with zero, null or linear gap filling, stores dense panels as bucketed Parquet,
and computes each series' rolling correlation with a market benchmark. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and Tungsten executes all of the data work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
