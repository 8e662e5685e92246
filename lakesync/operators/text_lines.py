"""Parse text change files, one stored row per physical line, by a fixed positional layout.

A line holds the ten full-load fields in order, comma-separated, with no quoting: every
comma splits.  Each line is classified in one projection (no shuffle):

* ``skip``: empty or white space once cleaned, or exactly the header line;
* ``field_count``: not exactly ten fields;
* ``bad_value``: ten fields, at least one non-empty field does not read as its type;
* ``ok``: ten fields that all read.

``ok`` and ``bad_value`` lines become typed rows (a field that does not read is NULL);
``field_count`` and ``bad_value`` lines go to quarantine with their reason.  Everything is
built-in string and cast expressions, so parsing stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakesync.functions.expressions import clean_text_line
from lakesync.schemas import FULL_LOAD, FULL_LOAD_COLUMNS

# The header line of a text change file, the ten field names in layout order.
HEADER = ",".join(FULL_LOAD_COLUMNS)

INTEGER_TEXT = r"^[+-]?\d+$"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"

LINE_COLUMNS = ["file_name", "line_no", "partition_date"]


def _typed(text: Column, data_type: DataType) -> Column:
    """``text`` read as ``data_type``; NULL when empty, unreadable or out of range."""
    name = data_type.simpleString()
    if name == "string":
        return F.when(text != "", text)
    if name in ("bigint", "int", "smallint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(name))
    if name == "timestamp_ntz":
        return F.when(text.rlike(TIMESTAMP_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    if name == "date":
        return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    raise ValueError(f"no text reading for {name}")


def classify_lines(lines: DataFrame, header: str | None = HEADER) -> DataFrame:
    """Every stored line with ``status`` and the ten typed fields (NULL unless parsed).

    Blank lines and those equal to ``header``, if there is one, are skipped."""
    cleaned = clean_text_line(F.col("line"))
    fields = F.split(cleaned, ",", -1)
    staged = lines.select(*LINE_COLUMNS, "line", cleaned.alias("_clean"), fields.alias("_f"))
    typed, bad = [], F.lit(False)
    for i, field in enumerate(FULL_LOAD.fields):
        text = F.get(F.col("_f"), i)
        value = _typed(text, field.dataType)
        typed.append((field.name, value))
        bad = bad | ((text != "") & value.isNull())
    skip = F.col("_clean").rlike(r"^\s*$")
    if header is not None:
        skip = skip | (F.col("_clean") == F.lit(header))
    ten = F.size("_f") == 10
    status = (
        F.when(skip, "skip").when(~ten, "field_count").when(bad, "bad_value").otherwise("ok")
    )
    return staged.select(
        *LINE_COLUMNS, "line", status.alias("status"),
        *[F.when(ten & ~skip, value).alias(name) for name, value in typed],
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the lines with ten fields (``ok`` and ``bad_value``)."""
    return classified.where(F.col("status").isin("ok", "bad_value")).select(*LINE_COLUMNS, *FULL_LOAD_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded cleanly, as stored, with ``reason``."""
    return classified.where(F.col("status").isin("field_count", "bad_value")).select(
        *LINE_COLUMNS, "line", F.col("status").alias("reason")
    )
