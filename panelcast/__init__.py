"""panelcast: regional rainfall analytics on Spark.

The package turns a raw feed of ten-day (dekad) rainfall readings per district
into cleaned panels, seasonal and yearly summaries, per-district features,
cluster and map layers, model quality reports and multi-year recursive
forecasts for every district at once.  Everything is a DataFrame -> DataFrame
function; the modules are grouped as

* ``sources``    - readers for the raw feed, boundaries, CSV round trips
* ``functions``  - Column -> Column helpers (parsing, calendar, geometry, metrics)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
