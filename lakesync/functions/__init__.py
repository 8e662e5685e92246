"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from lakesync.functions.expressions import (
    DAY_KEY_PATTERN,
    change_time,
    epoch_millis,
    clean_text_line,
    day_key_from_parts,
    day_key_from_string_parts,
    feed_file_day_key,
    is_iso8601_datetime,
    iso8601_wall_clock,
    null_safe_row_equal,
    reads_as_number,
    round_to_millis,
    split_day_key,
)

__all__ = [
    "DAY_KEY_PATTERN",
    "change_time",
    "epoch_millis",
    "clean_text_line",
    "day_key_from_parts",
    "day_key_from_string_parts",
    "feed_file_day_key",
    "is_iso8601_datetime",
    "iso8601_wall_clock",
    "null_safe_row_equal",
    "reads_as_number",
    "round_to_millis",
    "split_day_key",
]
