"""What a publisher changed: the first and the latest landed version of each table compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.sources.pages import HTML_DATASETS


def first_and_latest(pages: DataFrame) -> DataFrame:
    """Per address with several valid pages, the first landed one and the one in use.

    Both carry the dataset and period of the page in use.
    """
    used = TB.first_valid_attempt(pages).select("url", "dataset", "period", F.col("doc_id").alias("used"))
    others = pages.where("valid").join(used, "url").where("doc_id != used")
    first = others.groupBy("url", used.dataset, used.period, "used").agg(
        F.min_by("doc_id", F.struct(epoch_micros(F.col("fetched_at")), F.col("doc_id"))).alias("first")
    )
    return first.select("url", "dataset", "period", F.inline(F.array(
        F.struct(F.col("first").alias("doc_id"), F.lit(False).alias("is_new")), F.struct(F.col("used").alias("doc_id"), F.lit(True).alias("is_new"))
    )))


def value_revisions(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Cells whose value differs between the first and the latest version of their table.

    Cells match by instrument, agent and metric; where these repeat, by their order on the
    page. Both versions' cells meet in one grouping, so a cell that only one has is a change too.
    """
    pages = first_and_latest(TB.listed_pages(payloads, datasets).drop("title", "table_name"))
    page = ["url", "dataset", "period", "doc_id", "is_new"]
    cells = P.fund_values(TB.grids_of(payloads, pages, datasets, page), page)
    row = W.partitionBy("doc_id", "instrument").orderBy("row_idx")
    column = W.partitionBy("doc_id", "agent", "metric").orderBy("col_idx")
    cells = cells.withColumns({"row_no": F.dense_rank().over(row), "col_no": F.dense_rank().over(column)})
    met = cells.groupBy("url", "dataset", "period", "instrument", "row_no", "agent", "metric", "col_no").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value")
    )
    return met.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
