"""A portfolio panel that grows page by page and never rewrites a stored row.

The store has three tables, to which every merge adds a folder:

* ``pages``: a row for each page that became the one in use for its address, with its table's key;
* ``rows``: the panel rows of those pages;
* ``tables``: for each table that a merge touched, which page it shows from then on, or none.

A merge looks up which tables its new pages touch: the ones they name, and the ones that
pages of the same addresses named before, in whatever period. For these it makes the
choices again, on page rows alone. Reading takes the last entry of each table and the rows
of its page. So the panel does not depend on the order or grouping in which payloads
arrive, and merging the same payloads twice changes nothing.

``tables`` is written last. A merge that fails before has changed nothing, and the next one
takes its place. One merge runs at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.sources.tables import computed_once

PORTFOLIO = ("carteras_agregadas",)
KEY = ["dataset", "period", "table_name"]
SCHEMAS = {
    "pages": "doc_id string, dataset string, url string, link_idx int, attempt int, fetched_at timestamp_ntz, title string, table_name string, valid boolean, merge long, period string",
    "rows": "doc_id string, row_idx int, col_idx int, agent string, metric string, instrument string, value double, merge long, period string",
    "tables": "dataset string, table_name string, doc_id string, merge long, period string",
}


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")
    except AnalysisException:  # nothing is stored yet
        return spark.createDataFrame([], SCHEMAS[table])


def _add(rows: DataFrame, root: str, table: str, merge: int) -> None:
    """Adds a merge's folder, in place of what a failed merge of that number left."""
    rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{root}/{table}/merge={merge}")


def _newly_used(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Pages that are in use for their address from now on."""
    earlier = stored.join(pages.select("url").distinct(), "url", "left_semi")
    both = earlier.drop("merge").unionByName(pages.select(*earlier.drop("merge").columns))
    return TB.first_valid_attempt(both).select("doc_id").join(earlier, "doc_id", "left_anti")


def _shown(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The page that each touched table shows, null if none is left."""
    urls = stored.join(touched, KEY, "left_semi").select("url").distinct()
    in_use = TB.first_valid_attempt(stored.join(urls, "url", "left_semi"))
    return touched.join(TB.chosen_table_pages(in_use).select(*KEY, "doc_id"), KEY, "left")


def merge_payloads(spark: SparkSession, payloads: DataFrame, root: str, datasets=PORTFOLIO) -> int:
    """Merges landed payloads into the store; returns how many tables they touched."""
    last = _stored(spark, root, "tables").agg(F.max("merge")).first()[0]
    merge = 0 if last is None else last + 1
    stored = _stored(spark, root, "pages").where(F.col("merge") < merge)
    valid = TB.listed_pages(payloads, datasets).where("valid").drop("reason")
    new = computed_once(valid.join(_newly_used(valid, stored), "doc_id", "left_semi"))
    if new.isEmpty():
        return 0
    _add(new, root, "pages", merge)
    page = ["doc_id", "period"]
    _add(P.fund_values(TB.grids_of(payloads, new, datasets, page), page), root, "rows", merge)
    before = stored.join(new.select("url"), "url", "left_semi")
    touched = new.select(*KEY).unionByName(before.select(*KEY)).distinct()
    stored = _stored(spark, root, "pages").where(F.col("merge") <= merge)
    shown = computed_once(_shown(stored, touched))
    _add(shown, root, "tables", merge)
    return shown.count()


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The current panel, in the panel's column order."""
    latest = _stored(spark, root, "tables").groupBy(*KEY).agg(F.max_by(F.struct("doc_id"), "merge").alias("page"))
    shown = latest.select(*KEY, "page.doc_id").where("doc_id IS NOT NULL")
    return _stored(spark, root, "rows").join(shown, ["doc_id", "period"]).select(*P.PANEL_COLUMNS)
