"""From landed table pages to one chosen page per published table.

The choices run on narrow rows (ids, times, positions, names). Page text is
fetched back only for the chosen pages, so the heavy column crosses the network
once, in a join keyed by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.functions.pyudf import fallback_title, heading, table_name
from regstats.sources.pages import HTML_DATASETS, page_grids, table_payloads, with_validity
from regstats.sources.tables import computed_once


def page_checks(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Table-page responses with ``html``, ``valid`` and ``reason`` (duplicates kept)."""
    return with_validity(table_payloads(payloads, datasets))


def page_validity(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """One row per table-page doc_id: whether it looks like a complete table page."""
    return (
        page_checks(payloads, datasets)
        .select("doc_id", "valid", "reason")
        .dropDuplicates(["doc_id"])
    )


_PICK_COLS = ["doc_id", "dataset", "period", "url", "link_idx", "attempt", "fetched_at"]


def _latest_first(fetched_at, attempt, doc_id):
    """Sort key for ``min_by``: latest fetch first, then lowest attempt, then smallest id."""
    return F.struct(-epoch_micros(fetched_at), attempt, doc_id)


def first_valid_attempt(checked: DataFrame) -> DataFrame:
    """Per link URL, the valid payload a rerun would have kept.

    Latest ``fetched_at`` wins; ties go to the lowest attempt, then the smallest
    doc_id. ``min_by`` aggregates partially before the shuffle, so a link fetched
    many times costs one row per task, not one per fetch.
    """
    extra = [c for c in ("title", "table_name") if c in checked.columns]
    cols = _PICK_COLS + extra
    best = F.min_by(
        F.struct(*cols),
        _latest_first(F.col("fetched_at"), F.col("attempt"), F.col("doc_id")),
    )
    return (
        checked.filter(F.col("valid"))
        .groupBy("url")
        .agg(best.alias("p"))
        .select("url", *[F.col(f"p.{c}").alias(c) for c in cols if c != "url"])
    )


def with_titles(pages: DataFrame) -> DataFrame:
    """Adds ``title``, ``from_fallback`` and ``table_name`` to pages with ``html``.

    The title is the first <h3> text; without one, 'cuadro_NN' from the link
    position. The table name is the title's slug, or that fallback when the slug
    is empty.
    """
    fallback = fallback_title(F.col("link_idx"))
    return (
        pages.withColumn("_h", heading(F.col("html")))
        .withColumn("title", F.coalesce("_h.title", fallback))
        .withColumn("from_fallback", F.col("_h.title").isNull())
        .withColumn("table_name", F.coalesce(table_name(F.col("_h.plain")), fallback))
        .drop("_h")
    )


def named_valid_pages(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Valid table pages with their title and table name (duplicates kept).

    Titles are read where the pages are scanned, before any shuffle.
    """
    checked = page_checks(payloads, datasets).filter(F.col("valid"))
    return with_titles(checked)


def chosen_table_pages(named_first: DataFrame) -> DataFrame:
    """One page per (dataset, period, table_name): highest link position wins.

    Ties go to the latest fetch, then the smallest doc_id. ``collisions`` counts
    the distinct link positions that produced the name.
    """
    key = F.struct(-F.col("link_idx"), -epoch_micros(F.col("fetched_at")), F.col("doc_id"))
    best = F.min_by(F.struct("doc_id", "link_idx", "fetched_at", "url", "attempt", "title"), key)
    return (
        named_first.groupBy("dataset", "period", "table_name")
        .agg(best.alias("p"), F.count_distinct("link_idx").alias("collisions"))
        .select(
            "dataset",
            "period",
            "table_name",
            F.col("p.doc_id").alias("doc_id"),
            F.col("p.link_idx").alias("link_idx"),
            "collisions",
            F.col("p.fetched_at").alias("fetched_at"),
            F.col("p.url").alias("url"),
            F.col("p.attempt").alias("attempt"),
            F.col("p.title").alias("title"),
        )
    )


def choose_pages(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """The chosen page of every published table, without its text."""
    named = named_valid_pages(payloads, datasets)
    light = named.select(*_PICK_COLS, "title", "table_name", "valid")
    return chosen_table_pages(first_valid_attempt(light))


def listed_pages(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Every table page once, valid or not, with its title and table name but without its text.

    Pages are decoded here for all choices and reports that follow; the result is stored.
    """
    checked = page_checks(payloads, datasets)
    named = with_titles(checked.withColumn("html", F.when(F.col("valid"), F.col("html"))))
    return computed_once(named.select(*_PICK_COLS, "valid", "reason", "title", "table_name").dropDuplicates(["doc_id"]))


def chosen_of(pages: DataFrame) -> DataFrame:
    """The chosen page of every published table, from :func:`listed_pages`."""
    return chosen_table_pages(first_valid_attempt(pages))


GRID_KEEP = ["dataset", "period", "table_name", "doc_id", "link_idx"]


def grids_of(payloads: DataFrame, chosen: DataFrame, datasets=HTML_DATASETS, keep=GRID_KEEP) -> DataFrame:
    """Grid positions of the first table of each chosen page, with header texts and the page's ``keep`` columns."""
    text = table_payloads(payloads, datasets).select("doc_id", "html")
    return page_grids(text.join(chosen.select(*keep), "doc_id").dropDuplicates(["doc_id"]), list(keep))


def chosen_grids(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    return grids_of(payloads, choose_pages(payloads, datasets), datasets)
