"""The landing storage as seen through its object listing.

A listing has one row per stored object (key, size, last_modified, etag).  Feed data files
are recognised by their key alone, so discovering feed days is a scan plus an aggregate
over the listing; no object is opened.  At scale a listing has one row per file, which is
orders of magnitude smaller than the data, and every function here is a narrow projection
followed by at most one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.expressions import feed_file_day_key

# Where the change feed's files land, below the bucket root.
FEED_PREFIX = "topics/tix.events.ticket_event/"
FEED_SUFFIX = ".parquet"


def classify_objects(listing: DataFrame, prefix: str = FEED_PREFIX, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Every listed object with ``is_feed`` (a feed data file), ``is_data`` (a feed file with
    bytes in it) and ``day_key`` (the feed file's day, zero-padded; NULL otherwise)."""
    day = feed_file_day_key(F.col("key"), prefix, suffix)
    return listing.select(
        "key",
        "size",
        "last_modified",
        day.isNotNull().alias("is_feed"),
        (day.isNotNull() & (F.col("size") > 0)).alias("is_data"),
        day.alias("day_key"),
    )


def feed_days(listing: DataFrame, prefix: str = FEED_PREFIX, suffix: str = FEED_SUFFIX) -> DataFrame:
    """Distinct days holding at least one non-empty feed file, with file count and bytes."""
    files = classify_objects(listing, prefix, suffix).where(F.col("is_data"))
    return files.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("long").alias("bytes")
    )


def storage_area(key) -> F.Column:
    """Top-level area of a key: up to its second '/' under 'topics/', else up to the first."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.startswith("topics/"), F.substring_index(k, "/", 2)).otherwise(F.substring_index(k, "/", 1))
