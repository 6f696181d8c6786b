"""seamline: daily mine-operations analytics on Apache Spark.

The package lands raw mine data (production logs, equipment telemetry,
weather-service responses) into audited warehouse tables, derives daily
production, equipment and weather metrics, and gates the results with
declarative quality rules.  Everything is expressed as DataFrame
transformations so Catalyst plans the work and the cluster does it.

Sub-packages:

* ``functions`` -- column expressions (exact flooring, time parsing, weather
  classification, request URLs).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (gap fill,
  JSON unpacking, latest-by-key, quality rules, sketches, iterative fits).
* ``plans`` -- the business jobs built from those blocks.
* ``sources`` -- readers (Parquet source tables, CSV, JDBC, HTTP fetches on
  executors).
* ``streaming`` -- Structured Streaming versions of the landing and
  aggregation jobs.
* ``warehouse`` -- typed, audited, layer-qualified table writes.
"""

__version__ = "0.1.0"
