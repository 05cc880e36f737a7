"""Telemetry ingestion and pipeline analytics on Spark.

Device readings flow from producers through message topics into tables partitioned by date and
hour. This package ingests the readings, maintains the tables, and reports on each pipeline stage.
"""

__version__ = "0.1.0"
