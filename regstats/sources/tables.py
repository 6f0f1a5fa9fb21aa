"""Loading the archive tables from a folder of Parquet files."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger("regstats")

ARCHIVE_TABLES = (
    "payloads",
    "sheet_cells",
    "stored_files",
    "period_requests",
    "catalogs",
    "managers",
    "funds",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("link_idx", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("charset", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for durable intermediate output.

    A local session (one machine) without the setting gets a fresh folder of its
    own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="regstats-checkpoints-"))
        return sc.getCheckpointDir()
    raise ValueError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    import uuid

    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def computed_once(rows: DataFrame, job: str = "", **counts: Column) -> DataFrame:
    """``rows`` written to the checkpoint folder, for use in several places.

    ``counts`` are aggregates over the rows, which are logged under the job's name.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = rows.checkpoint()
    if counts:
        found = kept.agg(*[count.alias(name) for name, count in counts.items()]).first()
        log.info("%s: %s", job, ", ".join(f"{found[name]} {name}" for name in counts))
    return kept
