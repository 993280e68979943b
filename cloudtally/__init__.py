"""Cloud billing analytics on Spark.

Labels billing line items by purchase model, operating system and instance
type, amortizes commitment costs, rolls line items up into partitioned daily
and monthly tables, refreshes windows of those tables for the tenants of a
registry, and answers cost and discount reports. Everything is expressed with
built-in DataFrame and Spark SQL operations so Catalyst can prune columns,
push filters into the Parquet scan and plan partial aggregation.

Layout:

- ``functions``: column expressions (labels, predicates, calendar, money).
- ``sources``: readers for line items, registries and stored rollups.
- ``operators``: row selections, rollups and semi-joins that return DataFrames.
- ``plans``: reports, dashboards, exploration queries and table maintenance.
- ``streaming``: incremental versions of the daily rollups.
- ``jobs``: one entry point per job, each taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
