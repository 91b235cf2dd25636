"""shiftcraft: next week's courier roster from hourly order and delay history, on Spark.

The library turns raw hourly feeds of orders and courier counts per delivery area
into a cleaned history, a seven-day hourly demand forecast, the fewest couriers
that keep the predicted delay rate under a target, and the 4-8 hour shifts that
cover that need in the fewest paid hours.

Every step is a function from DataFrames to DataFrames, so Spark plans the whole
job: filters and projections reach the Parquet scan, aggregations combine on the
map side, and independent delivery areas run in parallel.

Subpackages:

- ``sources``: explicit feed schemas, validation, the versioned table store and CSV export.
- ``functions``: column expressions (calendar, dayparts, ratios, courier search).
- ``operators``: panel, feature, model, staffing, shift and report operators.
- ``plans``: the runnable jobs, each taking ``(spark, data_dir)``.
- ``streaming``: feeds read as streams and merged into history tables.
"""

__all__ = ["session"]
