"""farebox: taxi-service analytics on Spark.

Discounts, distances, prices and driver ratings are derived from raw booking,
ride and review tables with DataFrame operators; reports, ingest jobs and
Structured Streaming jobs are built on top of them.
"""

__version__ = "0.1.0"
