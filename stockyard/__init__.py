"""stockyard: warehouse loading, checking and reporting as Spark DataFrame jobs.

Subpackages:

* ``sources``   - table readers, Parquet sinks, catalog registration, published
  table versions and file inventories.
* ``functions`` - column expressions: blank tests, NULL-safe comparisons,
  rounding, surrogate keys, WKT geometry and map projections.
* ``operators`` - reusable DataFrame-to-DataFrame operators: de-duplication,
  merges, quality checks, geometry measures, overlay, buffers, spatial joins.
* ``plans``     - the business jobs and reports built from those operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
