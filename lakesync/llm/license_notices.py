"""Finding license notices in texts, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import materialize, table_path

#: Opening words of widespread license notices; in brackets the words that tell a license from similar ones.
NOTICES = {
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License]",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the [Apache License, Version 2].0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "BSL-1.0": "Distributed under the [Boost Software License], Version 1.0",
    "CC-BY-4.0": "Licensed under [CC BY 4].0",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4].0",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4].0",
    "CC0-1.0": "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
    "EPL-2.0": "made available under the terms of the [Eclipse Public License] v. [2.0]",
    "GPL-2.0": "licensed under the [GNU General Public License, version 2]",
    "GPL-3.0": "licensed under the [GNU General Public License, version 3]",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public License]",
    "ISC": "Permission to use, copy, modify, and/or distribute [this software for any purpose] with or without fee is hereby granted",
    "LGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License]",
    "MIT": "Released under the [MIT License]",
    "MIT (full text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
}
#: Windows of 8 words every 4 words hold every run of 5 words whole; notices are cut into such runs.
WINDOW_WORDS, STEP, PIECE_WORDS = 8, 4, 5
#: Bands of one minimum each.  A piece of three words in a window shares two of seven shingles
#: with it, which 32 bands miss once in 47,000 times; longer pieces are missed more rarely.
BANDS = 32
#: Characters of notices up to which their bands, about 400 bytes a character, go to every task whole.
MOST_SENT_WHOLE = 100_000
_NOT_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-cased words; never empty, so that a window can start."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), _NOT_WORDS, " ")), " ")


def _all_starts(step: int) -> Column:
    """First words, counted from 0, of windows every ``step`` words."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0)), F.lit(step))


def _starts_near(known: list[int]) -> Column:
    """As ``_all_starts(STEP)``, but only of windows that hold one of the ``known`` shingles.

    No other window can agree with a notice in any band, and most texts have none.
    """
    pair = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1))
    places = F.filter(_all_starts(1), lambda i: pair(i).isin(known))
    # A shingle lies in the window that starts last before it, and mostly in the one before that.
    last = lambda i: (F.floor(i / STEP) * STEP).cast("int")
    before = F.transform(F.filter(places, lambda i: (i >= STEP) & (i % STEP < WINDOW_WORDS - STEP - 1)), lambda i: last(i) - STEP)
    return F.array_distinct(F.concat(F.transform(places, last), before))


def _windows(rows: DataFrame, size: int, starts: Column, *keep: str) -> DataFrame:
    """``rows(..., words)`` as one row per window, with its first word ``at`` and shingle hashes ``s0, s1, ...``.

    A window at a text's end has fewer shingles; its last ones are NULL.
    """
    windows = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("words", i + 1, size).alias("w")))
    # An outer explode: for an inner one, Spark would compute the windows once more to find rows without any.
    rows = rows.select(*keep, F.explode_outer(windows).alias("window")).where("window is not null").select(*keep, "window.*")
    word = [F.get("w", F.lit(i)) for i in range(size)]
    shingles = [F.when(word[i + 1].isNotNull(), F.xxhash64(word[i], word[i + 1])).alias(f"s{i}") for i in range(size - 1)]
    return rows.select(*keep, "at", *shingles)


def _bands(size: int) -> Column:
    """The least shingle in each of 32 orders, marked with the order's number.

    Half of the orders are those of one hash turned by so many bits, the others of a second hash.
    """
    minima = []
    for band in range(BANDS):
        turn = 4 * (band % 16)
        source = [f"s{i}" if band < 16 else f"t{i}" for i in range(size - 1)]
        turned = [F.expr(f"shiftleft({s}, {turn}) | shiftrightunsigned({s}, {64 - turn})" if turn else s) for s in source]
        least = F.least(*turned) if len(turned) > 1 else turned[0]
        minima.append(least.bitwiseXOR(F.lit(band)))
    return F.array(*minima)


def _banded(windows: DataFrame, size: int) -> DataFrame:
    second = [F.when(F.col(f"s{i}").isNotNull(), F.xxhash64(f"s{i}", F.lit(1))).alias(f"t{i}") for i in range(size - 1)]
    windows = windows.select("*", *second)
    others = [c for c in windows.columns if c[0] not in "st" or not c[1:].isdigit()]
    shingles = F.array_compact(F.array(*(f"s{i}" for i in range(size - 1)))).alias("shingles")
    return windows.select(*others, shingles, F.explode(_bands(size)).alias("band")).where("band is not null")


def find_notices(docs: DataFrame, notices: Mapping[str, str], percent: int = 80) -> DataFrame:
    """Which of the ``notices`` (name: text, two words at least) occur in ``docs(doc_id, text)``.

    Returns ``doc_id, license, containment, first_word``: the share of the notice's distinct
    two-word shingles found close together, at least ``percent`` hundredths, and about where it
    begins.  Phrases that a notice has in [brackets] must be there whole.  Case, punctuation and
    line ends do not matter.  A notice is looked for where at least half of the shingles of five
    of its consecutive words stand together; its shingles are then counted in the text around.
    Texts that are NULL or hold no two words have no notices; rows that repeat a doc_id are one
    document, as are those without.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(list(notices.items()), "license string, text string")
    phrases = given.select("license", F.explode(F.expr(r"regexp_extract_all(text, '\\[([^\\]]+)\\]', 1)")).alias("text"))
    phrases = _windows(phrases.select("license", _words(F.col("text")).alias("words")), 2, _all_starts(1), "license")
    telling = phrases.select("license", "s0").distinct().withColumn("tells", F.lit(1))
    rows = given.select("license", _words(F.col("text")).alias("words"))
    # A notice lies whole within two stretches of this many words, wherever it begins.
    rows = rows.select("license", "words", (F.size("words") + WINDOW_WORDS).alias("stretch"))
    shingles = _windows(rows, 2, _all_starts(1), "license", "stretch").select("license", "stretch", "s0").distinct()
    shingles = shingles.join(telling, ["license", "s0"], "left").fillna(0, "tells").withColumnRenamed("s0", "shingle")
    # The notices came from the caller's memory, and so fit there.
    held = shingles.collect()
    shingles = spark.createDataFrame(held, shingles.schema)
    sizes = shingles.groupBy("license").agg(F.count("*").alias("size"), F.sum("tells").alias("telling"))
    # Every run of five words of a notice is a piece; its bands retrieve the windows that may hold it.
    pieces = _banded(_windows(rows, PIECE_WORDS, _all_starts(1), "license", "stretch"), PIECE_WORDS)
    pieces = pieces.select("band", "license", "stretch", F.array_distinct("shingles").alias("piece"))
    if sum(map(len, notices.values())) <= MOST_SENT_WHOLE:
        pieces, shingles = F.broadcast(pieces), F.broadcast(shingles)

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    near = _starts_near(sorted({r.shingle for r in held}))
    windows = materialize(_windows(texts, WINDOW_WORDS, near, "doc_id"), "notice-windows")
    stretch = F.floor(F.col("at") / F.col("stretch"))
    places = F.explode(F.array(stretch - 1, stretch)).alias("place")
    found = _banded(windows, WINDOW_WORDS).join(pieces, "band")
    found = found.where(2 * F.size(F.array_intersect("piece", "shingles")) >= F.size("piece"))
    found = found.select("doc_id", "license", places).distinct()

    counted = windows.select("doc_id", "at", F.explode(F.array(*(f"s{i}" for i in range(WINDOW_WORDS - 1)))).alias("shingle"))
    counted = counted.join(shingles, "shingle").select("doc_id", "license", "shingle", "at", "tells", places)
    counted = counted.groupBy("doc_id", "license", "place", "shingle").agg(F.min("at").alias("at"), F.max("tells").alias("tells"))
    counted = counted.groupBy("doc_id", "license", "place").agg(F.count("*").alias("n"), F.sum("tells").alias("tells"), F.min("at").alias("at"))
    counted = counted.join(sizes, "license").where((100 * F.col("n") >= percent * F.col("size")) & (F.col("tells") == F.col("telling")))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in ("doc_id", "license", "place")]
    counted = counted.alias("c").join(found.alias("f"), same, "left_semi")
    counted = counted.groupBy("doc_id", "license").agg(F.max(F.col("n") / F.col("size")).alias("containment"), F.min("at").cast("long").alias("first_word"))
    return counted.select("doc_id", "license", "containment", "first_word")


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(spark.read.parquet(table_path(tables_dir, "documents")), NOTICES)
