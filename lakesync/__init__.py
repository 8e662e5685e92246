"""lakesync: keep an analytical table in step with change-data-capture feeds on Spark.

The library loads a full-load dump into a curated table, merges daily change batches
(inserts, updates, deletes) into it as new snapshots, reads the table as of an earlier
instant, reconciles the partitions found in storage with those in a catalog and a
versioned manifest, and reports what changed.  Everything is expressed with DataFrames,
Spark SQL and Structured Streaming on stock Spark.
"""

__all__ = ["schemas", "session"]
