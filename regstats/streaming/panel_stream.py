"""The aggregate-portfolio panel kept current as payloads land.

Payload files arriving in a folder are read as a stream. Each micro-batch is
merged into the panel store (``regstats.plans.panel_store``), which rewrites only
the periods the batch carries. Progress is kept in the checkpoint location, so a
restart resumes where it stopped; a batch replayed after a failure merges to the
same result, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regstats.plans.panel_store import PORTFOLIO, merge_payloads
from regstats.sources.tables import PAYLOAD_SCHEMA, ensure_checkpoint_dir


def payload_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_panel_stream(
    spark: SparkSession,
    source_dir: str,
    store_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    datasets=PORTFOLIO,
) -> StreamingQuery:
    """Starts the stream; ``available_now`` processes what has landed and stops."""
    ensure_checkpoint_dir(spark)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_payloads(batch.sparkSession, batch, store_root, datasets)

    writer = (
        payload_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_location)
        .queryName("portfolio_panel_stream")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
