"""License notices in texts, found by votes of word pairs on offset diagonals.

Every pair of neighbouring words of every text is joined to the places where the
notices below have the same pair. Text place minus notice place is a diagonal: an
unchanged notice puts all its votes on one, and inserted or missing words move the
rest to a neighbouring one. Diagonals close together are merged. A merged stretch that
is longer than its notice is cut wherever the notice starts over or steps back. A span
counts once enough different places of its notice have voted within about the notice's
length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch_of, lists_of, map_batches
from pitwall.llm.words import Alphabet, window_hashes, word_blocks

WORDS = Alphabet.of(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_case=True)
#: A-Z count as letters here because they are read in lower case.
WORDS.is_word[ord("A"):ord("Z") + 1] = True

#: Phrases that name a licence wherever their words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Customary notices; small changes in them are tolerated.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "dedicated to the public domain under cc0": "cc0",
}
GRAM, NEAR, ENOUGH = 2, 2, 0.75
_END = 0


def _grams(texts: pa.Array):
    for block in word_blocks(texts, WORDS):
        yield block, window_hashes(block.hashes, GRAM).view(np.int64)


def template_places(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple[int, int, str, bool, int, int]]:
    """Rows (gram, notice, label, exact, place, grams) of the given wordings."""
    rows = []
    for number, (wording, label) in enumerate([*phrases.items(), *notices.items()]):
        [(_, grams)] = _grams(pa.array([wording]))
        rows += [(int(g), number, label, number < len(phrases), place, len(grams)) for place, g in enumerate(grams)]
    return rows


def _step(batch: pa.RecordBatch):
    for block, grams in _grams(batch.column("text")):
        words = np.diff(block.rows)
        sizes = np.maximum(words - GRAM + 1, 0)
        at = np.concatenate([[0], np.cumsum(sizes)])
        own = np.arange(at[-1]) + np.repeat(block.rows[:-1] - at[:-1], sizes)
        # One more entry per text takes the text itself past the join, also when no notice is in it.
        yield batch_of(id=batch.column("id").slice(block.first, len(words)), n_words=words,
                       grams=lists_of(np.insert(grams[own], at[1:], _END), at + np.arange(len(at))))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, ``n_words`` and ``spans``: the license spans of every text, in whole texts.

    A span has ``label``, ``exact`` (a phrase, found word for word; else a
    notice), ``first_word``, ``last_word`` and ``score``, the share of the
    wording that was found. Words are runs of letters, digits and characters
    beyond ASCII, with A-Z in lower case, counted from 0. Null and empty texts
    have no words and no spans. Rows that repeat an id are answered as one;
    other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grams = map_batches(texts, _step, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, grams array<long>")
    # The wordings are constants of this module, so this side of the join is small whatever the input.
    places = F.broadcast(documents.sparkSession.createDataFrame(
        [*template_places(PHRASES, NOTICES), (_END, -1, None, False, 0, 1)],
        "gram long, notice int, label string, exact boolean, place int, of int"))
    votes = grams.select("id", "n_words", F.posexplode("grams").alias("at", "gram")).join(places, "gram")
    diagonals = (votes.groupBy("id", "notice", "label", "exact", "of", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.max("n_words").alias("n_words")))
    by_notice = Window.partitionBy("id", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10 * NEAR).over(by_notice) > NEAR)
    votes = (diagonals.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(by_notice))
             .withColumn("place", F.explode("places")).withColumn("at", F.col("diagonal") + F.col("place")))
    whole = Window.partitionBy("id", "notice", "stretch")
    in_order = whole.orderBy("at", "place")
    long = ~F.col("exact") & (F.max("at").over(whole) - F.min("at").over(whole) + GRAM - 1 > F.col("of") + 2 * NEAR)
    back = F.coalesce(long & (F.col("place") <= F.lag("place").over(in_order)), F.lit(False))
    merged = (votes.withColumn("back", back.cast("int")).withColumn("part", F.sum("back").over(in_order))
              .groupBy("id", "notice", "label", "exact", "of", "stretch", "part")
              .agg(F.size(F.collect_set("place")).alias("found"), F.max("n_words").alias("n_words"),
                   F.min("at").cast("long").alias("first_word"), F.max(F.col("at") + GRAM - 1).cast("long").alias("last_word")))
    score = F.col("found") / F.col("of")
    verified = (F.col("notice") >= 0) & F.when(F.col("exact"), score == 1).otherwise(
        (score >= ENOUGH) & (F.col("last_word") - F.col("first_word") <= F.col("of") + 2 * NEAR))
    span = F.struct("label", "exact", "first_word", "last_word", score.alias("score"))
    return (merged.groupBy("id").agg(F.max("n_words").alias("n_words"), F.collect_list(F.when(verified, span)).alias("spans"))
            .withColumnRenamed("id", id_col))
