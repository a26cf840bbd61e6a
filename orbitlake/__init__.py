"""orbitlake: satellite position telemetry on Apache Spark.

The library parses nested JSON position reports from a message topic, derives
great-circle distance, ground speed and orbital speed between consecutive
fixes, keeps an hourly partitioned Parquet archive beside keyed serving
tables, and rolls the archive up into daily statistics per satellite.

Batch jobs and Structured Streaming jobs share the same column functions and
DataFrame operators; I/O lives in ``orbitlake.sources``.
"""

__version__ = "0.1.0"
