"""Rail punctuality analytics on Spark.

Ingest GTFS timetables and GTFS-realtime snapshots into append-only bronze
tables, clean them into silver with declarative quality rules and a
quarantine, build stop-level on-time facts, daily route summaries and
trailing delay features, and train, score and monitor an on-time classifier.

Every step is a function over Spark DataFrames, so the same code runs on a
laptop in local mode and on a cluster over the full history.
"""

__all__ = ["settings"]
