"""pitwall: race-timing analytics on Spark.

Lap timing and car telemetry of a racing series are ingested per season,
annotated, cleaned with an audit trail, turned into per-lap features and
summarised into pace, tyre, pit-stop, telemetry-style and model reports.
Every operator is a lazy ``DataFrame -> DataFrame`` function; the modules are

* ``sources``    declared schemas, validated file ingest and the season store
* ``functions``  reusable column expressions and distributed statistics
* ``operators``  cleaning, features, reports, statistics, clustering, models
* ``plans``      ready-made jobs that read a data folder and run an operator
* ``streaming``  incremental ingest of lap files as they arrive
"""

__all__ = ["session"]
