"""watershed: weather, water-consumption and water-quality ELT on Spark.

Raw landings (weather polls, hourly history exports, open-data pages, CSV
exports) are typed into staging views, published as mart tables and
checked for missing and duplicate keys, all with the DataFrame API, Spark
SQL and Structured Streaming.

Subpackages:

* ``functions`` - column expressions (casts, time parsing, keys, JSON).
* ``sources`` - readers for raw tables, CSV, JSON pages and HTTP fetches.
* ``operators`` - reusable DataFrame operators: projections, joins,
  incremental appends, sinks, quality checks, graph and spatial search.
* ``plans`` - the staging models, marts and analytical queries.
* ``jobs`` - end-to-end ingest and build jobs.
* ``streaming`` - Structured Streaming loaders and upserts.
"""

__version__ = "0.1.0"
