"""Detailed portfolios of every fund: each fund's own page, found through the month's index page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.operators import links as L
from regstats.operators import panels as P
from regstats.operators import tables as TB
from regstats.operators.sinks import write_panel
from regstats.sources.tables import computed_once

DETAILED = "carteras_inversion"
#: The index row that sums up all funds, and the fund it stands for.
ALL_FUNDS = ("TOTAL", "Total de Fondos")
#: Folder beside a stored panel's periods, for links without a usable page.
UNUSED_LINKS = "_links_without_page"


def fund_links(payloads: DataFrame, funds: DataFrame) -> DataFrame:
    """``period``, ``fund`` and ``url`` of each fund's page, from each month's latest index page."""
    index = L.latest_index_pages(payloads.where(F.col("dataset") == DETAILED))
    links = L.extract_links(payloads.join(index, "doc_id", "left_semi"))
    total = funds.sparkSession.createDataFrame([ALL_FUNDS], "fund string, label string")
    found = L.first_matching_link(links, L.fund_row_labels(funds).unionByName(total))
    return index.join(found, "doc_id").select("period", "fund", F.col("abs_url").alias("url"))


def stored_manager_panel(payloads: DataFrame, fund_pages: DataFrame, funds: DataFrame, path: str) -> DataFrame:
    """Holdings by period, fund and manager, written by period and read back.

    Each page is read once; funds that share its address each get its rows. Links without a
    valid page are stored beside the panel, with what their last response lacked.
    """
    links = computed_once(fund_links(payloads, funds))
    responses = fund_pages.withColumns({"dataset": F.lit(DETAILED), "link_idx": F.lit(1)})
    responses = responses.join(links, "url", "left_semi")
    checked = computed_once(
        TB.page_checks(responses, (DETAILED,)).select("doc_id", "dataset", "period", "url", "link_idx", "attempt", "fetched_at", "valid", "reason").dropDuplicates(["doc_id"])
    )
    chosen = TB.first_valid_attempt(checked)
    grids = TB.grids_of(responses, chosen, (DETAILED,), ["doc_id"])
    tagged = links.join(chosen.select("url", "doc_id"), "url").select("doc_id", "period", "fund")
    panel = P.manager_panel(grids, ("doc_id",)).join(tagged, "doc_id")
    panel = panel.select("period", "fund", "row_idx", "col_idx", "manager", "metric", "instrument", "value")
    write_panel(panel, path, covered=links)

    last = checked.groupBy("url").agg(F.min_by("reason", F.struct(-epoch_micros(F.col("fetched_at")), "attempt", "doc_id")).alias("reason"))
    unused = links.join(chosen, "url", "left_anti").join(last, "url", "left").select("period", "fund", "url", F.coalesce("reason", F.lit("missing")).alias("reason"))
    write_panel(computed_once(unused, "manager panel by fund", links_without_page=F.count("*")), f"{path}/{UNUSED_LINKS}", covered=links)
    return payloads.sparkSession.read.schema(panel.schema).parquet(path).select(*panel.columns)
