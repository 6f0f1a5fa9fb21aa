"""Named jobs that apply the operators of this package to whole tables.

Each takes ``(spark, tables_dir)`` and returns a DataFrame with one row per document,
match or piece, in which texts are given by their digests.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstats.llm import (
    hard_negatives,
    language_id,
    licenses,
    packing,
    personal_data,
    repeats,
    sentencepiece_codec,
    simhash,
    token_counts,
    vector_codes,
    vector_search,
)
from regstats.sources.tables import read_table


def repeated_passages(spark: SparkSession, d: str) -> DataFrame:
    """Words of every document, how many stand in a repeated 20-word window, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, d, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, d: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, d, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(docs.where(~held_out))
    found = language_id.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, d: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, d, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, d: str) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, d, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_pieces(docs, model)
    decoded = sentencepiece_codec.decode_pieces(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def nearest_vectors(spark: SparkSession, d: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, d, "embeddings").select("vec_id", "embedding")
    found = vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.withColumnRenamed("id", "vec_id")


def document_personal_data(spark: SparkSession, d: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, d, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, d: str) -> DataFrame:
    """Where every piece of every document went in the packed training sequences."""
    pieces = packing.pack(read_table(spark, d, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def document_licences(spark: SparkSession, d: str) -> DataFrame:
    """Licences that every document names, with their places."""
    return licenses.scan_licences(read_table(spark, d, "documents").select("doc_id", "text")).select("doc_id", "licences")


def hard_negative_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Hard negatives for each positive of every hundredth vector; every seventh vector is first moved to the next label."""
    vectors = read_table(spark, d, "embeddings").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("id") % 100 == 0)


def document_token_counts(spark: SparkSession, d: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a training window."""
    found = token_counts.count_tokens(read_table(spark, d, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


#: A table of up to this many labels is sent to every task.
BROADCAST_LABELS = 100_000


def compressed_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Code and error of every vector, the summed error of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(read_table(spark, d, "embeddings").select("vec_id", "embedding", "label"))
    totals = coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
