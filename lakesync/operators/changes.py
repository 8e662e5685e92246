"""Shape change feeds into merge sources: curate, select a day, keep one change per key.

All functions map DataFrames to DataFrames with built-in expressions only.  Keeping the
newest change per key is an aggregate of ``max(struct(...))``, which Spark computes with a
partial (map-side) aggregation before the shuffle: a key that owns a third of the feed is
reduced to one row per map task before any exchange, so hot keys never pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.functions.expressions import day_key_from_parts, iso8601_wall_clock, split_day_key
from lakesync.schemas import CURATED, CURATED_COLUMNS, OP_FEED

OP_PAYLOAD = [f.name for f in OP_FEED.fields]


def curate(full_load: DataFrame) -> DataFrame:
    """The curated table from the full-load dump: drop op and cdc_timestamp, widen the
    smallints.  Every row is kept: no filter, no dedupe, text byte for byte."""
    return full_load.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED.fields])


def with_day_key(feed: DataFrame) -> DataFrame:
    """Add ``day_key`` (YYYY-MM-DD) from the year/month/day partition values read as integers."""
    return feed.withColumn("day_key", day_key_from_parts("year", "month", "day"))


def day_filter_int(day_key: str) -> Column:
    """Rows of one day by integer partition values ('9' matches '09').

    The comparison is on the three partition columns themselves, so on a feed stored as
    year=/month=/day= directories Spark prunes the other days before reading a file.
    """
    y, m, d = split_day_key(day_key)
    return (
        (F.col("year").try_cast("int") == F.lit(y))
        & (F.col("month").try_cast("int") == F.lit(m))
        & (F.col("day").try_cast("int") == F.lit(d))
    )


def day_filter_padded(day_key: str) -> Column:
    """Rows of one day by its exact zero-padded partition strings; unpadded rows do not match."""
    y, m, d = day_key.split("-")
    return (F.col("year") == F.lit(y)) & (F.col("month") == F.lit(m)) & (F.col("day") == F.lit(d))


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order_first: Sequence[str],
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per non-null key: the greatest by ``order_first`` then by every other column
    in table order, NULL lowest throughout.  Rows whose key is NULL never compete: they are
    all kept when ``keep_null_keys`` (each is its own change), else left out.

    Implemented as ``max(struct(order_first..., other columns...))`` grouped by key.  Struct
    ordering in Spark is lexicographic with NULL below any value, which is exactly the rule.
    """
    cols = changes.columns
    rest = [c for c in cols if c not in order_first]
    ordered = list(order_first) + rest
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    newest = (
        changes.where(key_ok)
        .groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_newest"))
        .select(*[F.col("_newest")[c].alias(c) for c in cols])
    )
    if not keep_null_keys:
        return newest
    return newest.unionByName(changes.where(~key_ok))


def op_day_source(op_feed: DataFrame, day_key: str) -> DataFrame:
    """The rows one op-feed merge of ``day_key`` keeps: one per non-null id (greatest
    cdc_timestamp, then greatest row), plus every NULL-id row."""
    return latest_per_key(op_feed.where(day_filter_int(day_key)), ["id"], ["cdc_timestamp"])


def parse_envelope(envelope: DataFrame) -> DataFrame:
    """Envelope rows with ``start_date_time`` parsed from ISO-8601 text (wall clock, offset
    ignored, NULL if unparseable) and ``start_date`` derived from it."""
    parsed = iso8601_wall_clock(F.col("start_date_time"))
    # Both columns are computed from the stored text in one projection.
    return envelope.withColumns({"start_date_time": parsed, "start_date": parsed.cast("date")})


def envelope_day_source(envelope: DataFrame, day_key: str) -> DataFrame:
    """The rows one envelope merge of ``day_key`` keeps: zero-padded partition strings only,
    one per non-null id (greatest ``__source_ts_ms``, then greatest raw row), NULL ids kept.
    The tie-break compares the rows as stored; parsing happens after the choice."""
    kept = latest_per_key(envelope.where(day_filter_padded(day_key)), ["id"], ["__source_ts_ms"])
    return parse_envelope(kept)


def compact_changes(op_feed: DataFrame) -> DataFrame:
    """The whole op feed collapsed to the newest change per non-null id.

    Order: greatest cdc_timestamp (NULL oldest), then greatest day, then greatest row
    comparing the other columns in table order.  NULL-id rows are left out.
    """
    keyed = op_feed.withColumn("_day", day_key_from_parts("year", "month", "day"))
    newest = latest_per_key(
        keyed.select("cdc_timestamp", "_day", *[c for c in OP_PAYLOAD if c != "cdc_timestamp"]),
        ["id"],
        ["cdc_timestamp", "_day"],
        keep_null_keys=False,
    )
    return newest.select(
        "id", "op", "cdc_timestamp", *[c for c in CURATED_COLUMNS if c != "id"], F.col("_day").alias("day_key")
    )
