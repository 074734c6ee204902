"""Vessel position analytics on Spark.

Raw position reports are validated against quality rules, de-duplicated and
split into a clean dataset (partitioned by year and month) and a quarantine
dataset (partitioned by primary failure reason), with a one-row quality report.
On top of the clean dataset sit composable filters, counts, sorted listings and
grouped statistics.  A second family of jobs summarises benchmark run logs.

Every operator is a ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; only ``sources`` and ``plans`` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
