"""Jobs over the ``documents``, ``labels`` and ``embeddings`` tables: each runs one operator and reports digests of its output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import centroids, fingerprints, language, licenses, mixing, near_text, near_vectors as vectors, packing, pieces, repeats, tokens, toxicity
from pitwall.llm.tables import read_text_table

MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [5, 2, 1], 1.5, 2.0


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, which no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's piece ids and its text decoded from them, as digests."""
    coded = pieces.encode_pieces(read_text_table(spark, data_dir, "documents"), pieces.read_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.array_max("ends"), F.lit(0)).alias("n_bytes"))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of all texts written as packed segments, and what reading them back gives."""
    definition = pieces.read_model(name=tokens.MODEL_FILE).decode()
    return tokens.read_tokens(tokens.write_tokens(read_text_table(spark, data_dir, "documents"), definition, end_id=2))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mix = mixing.mix_sources(read_text_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_text.near_duplicates(read_text_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every text."""
    found = licenses.scan_licenses(read_text_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(F.transform(base, lambda s: s["first_word"])).alias("first_word"),
                        F.array_max(F.transform(base, lambda s: s["first_word"])).alias("last_word"),
                        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents."""
    documents = read_text_table(spark, data_dir, "documents")
    model = language.train_language(documents.where(~held_out()))
    return language.predict_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited copy."""
    return fingerprints.fingerprint_documents(read_text_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each text lie in passages that stand elsewhere too, and a digest of the rest."""
    cut = repeats.remove_repeats(read_text_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of the same label whose cosine is 0.93 or more."""
    return vectors.near_vectors(read_text_table(spark, data_dir, "embeddings"))


def toxicity_model(spark: SparkSession, data_dir: str, documents: DataFrame) -> toxicity.ToxicityModel | None:
    """The toxicity model, learned from the labelled part of two thirds of the documents."""
    return toxicity.train_toxicity(documents.where(~held_out()), read_text_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every text is."""
    documents = read_text_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(documents, toxicity_model(spark, data_dir, documents))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight exact k-means clusters of all embeddings, in integers."""
    found = centroids.cluster_vectors(read_text_table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts as token pieces, packed into as few training sequences as possible."""
    return packing.pack_documents(read_text_table(spark, data_dir, "documents"), pieces.read_model(name=packing.MODEL_FILE).decode())
