"""Multi-step reports over table pages: the diversification report and the full ingest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.functions.numbers import locale_number, strip_space
from regstats.operators import links as L
from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.operators.sinks import write_panel
from regstats.sources.pages import HTML_DATASETS, index_pages, page_grids, page_links, table_payloads
from regstats.sources.tables import computed_once

#: Folder beside a stored panel's periods; readers of the panel skip names that start with '_'.
UNUSED_PAGES = "_unused_pages"


def diversification_panel(payloads: DataFrame, phrase: str = L.DEFAULT_PHRASE) -> DataFrame:
    """One report per month, chosen on the month's latest index page by its list-item
    text, read with the whole-cell number rule and kept wide (one column per agent
    and metric), stacked across months."""
    agg = ("carteras_agregadas",)
    latest = L.latest_index_pages(payloads).filter(F.col("dataset") == agg[0])
    index = index_pages(payloads, agg).join(latest.select("doc_id"), "doc_id", "left_semi")
    links = page_links(index, ["doc_id", "dataset", "period", "fetched_at"])
    picked = L.first_link_by_context(links, phrase)
    wanted = latest.join(picked, "doc_id").select("period", F.col("abs_url").alias("url"))
    checked = TB.page_checks(payloads, agg).select(
        "doc_id", "dataset", "period", "url", "link_idx", "attempt", "fetched_at", "valid"
    )
    first = TB.first_valid_attempt(checked).join(wanted, ["period", "url"])
    text = table_payloads(payloads, agg).select("doc_id", "html")
    pages = text.join(first, "doc_id").dropDuplicates(["doc_id"]).withColumn("table_name", F.lit("diversification"))
    grids = page_grids(pages, ["dataset", "period", "table_name", "doc_id", "link_idx"])
    long = P.data_cells(grids).filter(F.col("row_idx") >= 2).select(
        "period",
        "row_idx",
        "col_idx",
        strip_space(F.col("label")).alias("instrument"),
        F.col("header0").alias("agent"),
        P.normalize_metric(F.col("header1")).alias("metric"),
        locale_number(F.col("text")).alias("value"),
    )
    return P.wide_panel(long, id_cols=("period", "row_idx", "instrument"))


def ingest_html_tables(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Typed facts of every chosen table page, plus one error row per table link that
    has no valid page (reason of its latest attempt) or whose page cannot be read."""
    pages = TB.listed_pages(payloads, datasets)
    grids = TB.grids_of(payloads, TB.chosen_of(pages), datasets)
    facts = grids.where(P.is_data_cell() | F.col("error").isNotNull()).select(
        "dataset",
        "period",
        "table_name",
        "doc_id",
        "row_idx",
        "col_idx",
        "label",
        "header0",
        F.when(F.col("n_rows") >= 2, F.col("header1")).alias("header1"),
        P.token_number(F.col("text")).alias("value"),
        "error",
    )
    latest = F.struct(-epoch_micros(F.col("fetched_at")), F.col("attempt"), F.col("doc_id"))
    per_link = pages.groupBy("url").agg(
        F.bool_or("valid").alias("any_valid"),
        F.min_by(F.struct("dataset", "period", "doc_id", F.concat(F.lit("invalid_page:"), "reason").alias("error")), latest).alias("last"),
    )
    return facts.unionByName(per_link.where("NOT any_valid").select("last.*"), True)


def stored_panel(payloads: DataFrame, dataset: str, shape: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """The panel that ``shape`` makes of a dataset's table grids, written by period and read back.

    Pages that give no rows are listed beside it (see :func:`unused_pages`) and counted in the log.
    """
    pages = TB.listed_pages(payloads, (dataset,))
    chosen = TB.chosen_of(pages)
    panel = shape(TB.grids_of(payloads, chosen, (dataset,)))
    covered = pages.select("period")
    write_panel(panel, path, covered=covered)
    stored = payloads.sparkSession.read.schema(panel.schema).parquet(path).select(*panel.columns)
    names = ["period", "table_name"]  # of one dataset
    empty = chosen.join(stored.select(*names).distinct(), names, "left_anti").withColumn("reason", F.lit("no_rows"))
    place = ["period", "doc_id", "url", "reason"]
    unused = computed_once(pages.where("NOT valid").select(*place).unionByName(empty.select(*place)), f"{dataset} panel", unused_pages=F.count("*"))
    write_panel(unused, f"{path}/{UNUSED_PAGES}", covered=covered)
    return stored


def unused_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages that gave no rows to the panel stored at ``path``, with the reason."""
    return spark.read.schema("doc_id string, url string, reason string, period string").parquet(f"{path}/{UNUSED_PAGES}")
