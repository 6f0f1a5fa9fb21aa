"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before kept;
:func:`run` writes every result as Parquet and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstats.llm import language_id, packing, personal_data, repeats, simhash
from regstats.llm.queries import tokenizer_file
from regstats.sources.tables import read_table, scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose text is in a language; missing labels are filled in.

    Without any label to learn from, all texts with a letter stay as they are.
    """
    found = language_id.predict_language(docs, language_id.fit(docs)).where(language_id.has_letter(F.col("text")))
    predicted = F.nullif("lang_pred", F.lit(language_id.UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(*COLUMNS)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a key of their own. A row without an id is kept if its group has
    no row with one; of rows that repeat an id and a text, one is kept.
    """
    path = f"{scratch_folder(spark, 'rows')}/keyed"
    docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(path)  # the key must not change between reads
    keyed = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(keyed, "row").select(F.col("id").alias("row"), "component")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = keyed.select("row", "doc_id").join(groups, "row").groupBy("component").agg(F.min(order).alias("first"))
    return keyed.join(kept.select("first.row"), "row", "left_semi").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts out passages that an earlier document, or an earlier part of the same one, holds."""
    return _documents(repeats.remove_repeats(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _documents(personal_data.mask_personal_data(docs, personal_data.fit(docs)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of related ones."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; returns the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
