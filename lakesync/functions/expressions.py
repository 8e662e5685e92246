"""Scalar expressions: day keys, path parsing, ISO-8601 parsing, numeric tests.

Each function returns a ``Column`` built only from Spark's built-in functions, so the
expressions stay inside whole-stage code generation and can be pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day key as written by the manifest and the sync plan: YYYY-MM-DD.
DAY_KEY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# ISO-8601 calendar date and time, 'T' separated, optional fraction and offset.
ISO8601_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# A date and time written with 'T' or a space, optional fraction, no offset.
CHANGE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

# A date and time written with 'T' or a space, optional fraction and offset.
WALL_CLOCK_TEXT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"

# Text that reads as a decimal or scientific number once surrounding space is removed.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key_from_parts(year, month, day) -> Column:
    """YYYY-MM-DD from three partition values read as integers ('9' and '09' alike).

    NULL when any part does not read as an integer.
    """
    y, m, d = (F.expr("try_cast({} as int)".format(p)) if isinstance(p, str) else p.try_cast("int")
               for p in (year, month, day))
    return F.when(
        y.isNotNull() & m.isNotNull() & d.isNotNull(),
        F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"),
                    F.lpad(d.cast("string"), 2, "0")),
    )


def day_key_from_string_parts(year, month, day) -> Column:
    """The day key of partition strings exactly as stored: 'YYYY-MM-DD' only when all three
    parts are already zero-padded digits, else NULL."""
    y, m, d = _col(year), _col(month), _col(day)
    ok = y.rlike(r"^\d{4}$") & m.rlike(r"^\d{2}$") & d.rlike(r"^\d{2}$")
    return F.when(ok, F.concat_ws("-", y, m, d))


def split_day_key(day_key: str) -> tuple[int, int, int]:
    """'2022-09-05' -> (2022, 9, 5) on the driver, for literals in partition filters."""
    y, m, d = day_key.split("-")
    return int(y), int(m), int(d)


def feed_file_day_key(key, prefix: str, suffix: str = ".parquet") -> Column:
    """Day key of a feed data file, NULL for any other object.

    A feed file's key starts with ``prefix``, ends with ``suffix`` (case matters) and has
    the directories year=, month= and day= in that order right after the prefix.  The
    values are read as integers and written zero-padded.
    """
    k = _col(key)
    pattern = "^" + _regex_escape(prefix) + r"year=(\d+)/month=(\d+)/day=(\d+)/"
    y = F.regexp_extract(k, pattern, 1)
    m = F.regexp_extract(k, pattern, 2)
    d = F.regexp_extract(k, pattern, 3)
    is_feed = k.startswith(prefix) & k.endswith(suffix) & k.rlike(pattern)
    return F.when(is_feed, day_key_from_parts(y, m, d))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def is_iso8601_datetime(text) -> Column:
    """True when text is an ISO-8601 date and time of a real calendar instant."""
    t = _col(text)
    return F.coalesce(t.rlike(ISO8601_DATETIME) & iso8601_wall_clock(t).isNotNull(), F.lit(False))


def iso8601_wall_clock(text) -> Column:
    """The wall-clock time written in ISO-8601 text, its offset ignored; NULL if unparseable."""
    t = _col(text)
    wall = F.regexp_replace(t, r"(Z|[+-]\d{2}:\d{2})$", "")
    return F.when(t.rlike(ISO8601_DATETIME), wall.try_cast("timestamp_ntz"))


def change_time(text) -> Column:
    """A capture time written as text ('T' or space, optional fraction); NULL if it does not
    read as a real date and time."""
    t = _col(text)
    return F.when(t.rlike(CHANGE_TIME_TEXT), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def wall_clock(text) -> Column:
    """The wall-clock part of a time written as text ('T' or space, optional fraction and offset);
    NULL if it does not read as a real date and time."""
    t = _col(text)
    return F.when(t.rlike(WALL_CLOCK_TEXT), F.regexp_replace(t, WALL_CLOCK_TEXT, "$1 $2").try_cast("timestamp_ntz"))


def tidy_name(text) -> Column:
    """A name in lower case without white space, Unicode's too, at its ends; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+\z", "")), F.lit(""))


def epoch_millis(ts) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a wall-clock timestamp, floored."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1000)).cast("long")


def strip(text) -> Column:
    """Text without white space at its ends: spaces, tabs and line ends."""
    return F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))


def reads_as_number(text) -> Column:
    """True when text, surrounding white space ignored, reads as a decimal or scientific
    number; empty text and NULL read as no number."""
    t = strip(text)
    return F.coalesce(t.rlike(NUMBER_TEXT), F.lit(False))


def round_to_millis(ts) -> Column:
    """Round a wall-clock timestamp to whole milliseconds, half up."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    millis = F.floor((micros + F.lit(500)) / F.lit(1000))
    return F.timestamp_micros(millis * 1000).cast("timestamp_ntz")


def clean_text_line(line) -> Column:
    """Remove one leading byte-order mark and any trailing carriage returns."""
    no_bom = F.regexp_replace(_col(line), "^\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\r+$", "")


def null_safe_row_equal(left: list[Column], right: list[Column]) -> Column:
    """Row equality where two NULLs count as equal."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
