"""From raw documents to token ids: filter, remove duplicates and repeats, mix the sources, encode.

Every stage takes the documents that the stage before it kept and returns them with
the same columns; the last one returns ids. Stages are written as Parquet and read
again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import mixing, near_text, pieces, queries, repeats, toxicity
from pitwall.session import stored


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with ``_row``, which is never null and tells texts apart that share an id or have none; it sorts by id, missing ones last."""
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels table, does not reject."""
    model = queries.toxicity_model(spark, sf_dir, docs)
    return toxicity.filter_toxic(with_row_key(docs), model, "_row").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, and one row of those that repeat id and text."""
    rows = with_row_key(docs)
    kept = near_text.near_duplicates(rows, "_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; texts without such passages stay as they are."""
    rows = with_row_key(docs).withColumn("_row", F.col("_row").cast("string"))
    cut = repeats.remove_repeats(rows, "_row").where("n_removed > 0").select("_row", F.col("kept_text").alias("_rest")).dropDuplicates(["_row"])
    joined = rows.join(cut, "_row", "left").withColumn("text", F.coalesce("_rest", "text"))
    return joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    rows = with_row_key(docs).withColumn("_row", F.struct("_row", "source"))
    taken = mixing.mix_sources(rows, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_MOST, id_col="_row")
    return mixing.repeat_documents(rows, taken, "_row").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, the bytes of its text that each id stands for, and the text that the ids decode to."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix),
    ("encode pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
