"""Links announced by index pages: extraction, table-link rules and first matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.functions.pyudf import resolve_url
from regstats.sources.pages import index_pages, page_links

# Substrings that mark a dataset's table links (case-sensitive).
AGGREGATE_MARKER = "genera_xsl_v2.0.php"
DETAILED_MARKER = "genera_desagregada_xsl_v2.0.php"
STATEMENT_MARKER = "loadCuadroFecuFondo.php"
STATEMENT_HTML = "tipo=html"
EXPORT_MARKER = "genera_xsl"
TABLE_TITLE = "Html"
STATEMENT_PANE_PREFIX = "idu_"
DEFAULT_PHRASE = "Diversificación"

LINK_COLUMNS = ["doc_id", "pos", "href", "abs_url", "title", "pane_id", "row_label", "item_text"]


def extract_links(payloads: DataFrame) -> DataFrame:
    """Every anchor of every index page, with the page's dataset, period and fetch time."""
    pages = index_pages(payloads)
    return page_links(pages, ["doc_id", "dataset", "period", "fetched_at"])


def marker_match(dataset, href):
    """Whether an href carries its dataset's table marker (no title or pane test)."""
    return (
        F.when(dataset == "carteras_agregadas", href.contains(AGGREGATE_MARKER))
        .when(dataset == "carteras_inversion", href.contains(DETAILED_MARKER))
        .when(dataset == "eeff", href.contains(STATEMENT_MARKER) & href.contains(STATEMENT_HTML))
        .otherwise(F.lit(False))
    )


def table_link_match(dataset, href, title, pane_id):
    """The per-dataset rule for links that are tables of the dataset."""
    return (
        F.when(
            dataset.isin("carteras_agregadas", "carteras_inversion"),
            F.coalesce(title == TABLE_TITLE, F.lit(False)) & marker_match(dataset, href),
        )
        .when(
            dataset == "eeff",
            F.coalesce(pane_id.startswith(STATEMENT_PANE_PREFIX), F.lit(False))
            & marker_match(dataset, href),
        )
        .otherwise(F.lit(False))
    )


def select_table_links(links: DataFrame) -> DataFrame:
    """Matching anchors per page with their 1-based rank among the page's matches."""
    from pyspark.sql import Window

    m = links.filter(
        table_link_match(F.col("dataset"), F.col("href"), F.col("title"), F.col("pane_id"))
    )
    w = Window.partitionBy("doc_id").orderBy("pos")
    return m.select(
        "doc_id", "pos", "dataset", "period", "abs_url", F.row_number().over(w).cast("int").alias("rank")
    )


def _first_by_pos(df: DataFrame, keys: list[str]) -> DataFrame:
    best = F.min_by(F.struct("pos", "abs_url"), F.col("pos"))
    return df.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col("b.pos").alias("pos"), F.col("b.abs_url").alias("abs_url")
    )


def first_table_link(links: DataFrame) -> DataFrame:
    """Per index page, the first anchor titled exactly 'Html'."""
    return _first_by_pos(links.filter(F.col("title") == TABLE_TITLE), ["doc_id"])


def first_link_by_context(links: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Per aggregate index page, the first table link whose list item mentions ``phrase``."""
    m = links.filter(
        (F.col("dataset") == "carteras_agregadas")
        & (F.col("title") == TABLE_TITLE)
        & F.col("href").contains(AGGREGATE_MARKER)
        & F.col("item_text").contains(phrase)
    )
    return _first_by_pos(m, ["doc_id"])


def fund_row_labels(funds: DataFrame) -> DataFrame:
    """``fund`` and ``label``: how a fund's row is labelled on an index page."""
    return funds.select("fund", F.concat(F.lit("Fondo "), "fund").alias("label"))


def first_matching_link(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Per portfolio index page and fund, the first export link in the table row with the fund's label.

    Labels match in any case, through an equi-join, so no page is paired with every fund.
    """
    cand = links.filter(
        F.col("dataset").isin("carteras_agregadas", "carteras_inversion")
        & F.col("href").contains(EXPORT_MARKER)
        & F.col("row_label").isNotNull()
    ).withColumn("label_key", F.lower(F.col("row_label")))
    joined = cand.join(labels.select("fund", F.lower("label").alias("label_key")), "label_key")
    return _first_by_pos(joined, ["doc_id", "fund"])


def extract_script_links(payloads: DataFrame) -> DataFrame:
    """Spreadsheet targets of document.location.href='….xls' in index pages, in text order."""
    pattern = r"document\.location\.href='([^']*\.xls)'"
    pages = index_pages(payloads)
    found = pages.select(
        "doc_id", "url", F.posexplode(F.regexp_extract_all("html", F.lit(pattern), 1)).alias("p", "target")
    )
    return found.select(
        "doc_id",
        (F.col("p") + 1).cast("int").alias("pos"),
        resolve_url(F.col("url"), F.col("target")).alias("url"),
        F.substring_index("target", "/", -1).alias("file_name"),
    )


def latest_index_pages(payloads: DataFrame) -> DataFrame:
    """Per (dataset, period), the status-200 index page fetched last (ties: smallest doc_id)."""
    idx = payloads.filter(
        F.col("link_idx").isNull()
        & (F.col("status") == 200)
        & F.col("dataset").isin("carteras_agregadas", "carteras_inversion", "eeff")
    )
    best = F.min_by(F.col("doc_id"), F.struct(-epoch_micros(F.col("fetched_at")), F.col("doc_id")))
    return idx.groupBy("dataset", "period").agg(best.alias("doc_id"))


def count_published(payloads: DataFrame) -> DataFrame:
    """Table links each month's latest index page announces, duplicates counted.

    Only the latest page of each month is read for links, so refetched index
    pages of a busy month cost no parsing.
    """
    chosen = latest_index_pages(payloads)
    pages = index_pages(payloads).join(chosen.select("doc_id"), "doc_id", "left_semi")
    links = page_links(pages, ["doc_id", "dataset"])
    counts = links.groupBy("doc_id").agg(
        F.count_if(marker_match(F.col("dataset"), F.col("href"))).alias("published")
    )
    return chosen.join(counts, "doc_id", "left").select(
        "dataset", "period", F.coalesce("published", F.lit(0)).cast("bigint").alias("published")
    )
