"""Outcomes of landed responses: classification, coverage, archives and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstats.functions.dates import epoch_micros
from regstats.functions.text import clean_mojibake, decode_content
from regstats.operators import tables as TB
from regstats.operators.calendars import partition_plan, weekday_key
from regstats.operators.links import extract_links, latest_index_pages, select_table_links
from regstats.sources.archives import BAD_ZIP, ZIP_DATASETS, extract_archives, unzip_members, zip_payloads
from regstats.sources.pages import HTML_DATASETS
from regstats.sources.tables import computed_once

OUTCOMES = ("ok", "absent", "failed", "wrong_type", "parse_failed", "missing")


def outcome(dataset: Column, status: Column, content_type: Column, content: Column) -> Column:
    """First rule wins: failed, absent (404), wrong_type (balance form not a ZIP), failed, ok."""
    return (
        F.when(status.isNull() | ((status != 200) & (status != 404)), F.lit("failed"))
        .when(status == 404, F.lit("absent"))
        .when(
            (dataset == "balance_d1") & ~F.coalesce(F.lower(content_type).contains("zip"), F.lit(False)),
            F.lit("wrong_type"),
        )
        .when(content.isNull(), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )


def classify_responses(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "doc_id",
        "dataset",
        "period",
        outcome(F.col("dataset"), F.col("status"), F.col("content_type"), F.col("content")).alias("outcome"),
    ).dropDuplicates(["doc_id"])


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per (dataset, period, link_idx), the response fetched last, with its outcome."""
    p = payloads.withColumn(
        "outcome", outcome(F.col("dataset"), F.col("status"), F.col("content_type"), F.col("content"))
    ).withColumn("link_key", F.coalesce(F.col("link_idx"), F.lit(0)))
    best = F.min_by(F.struct("doc_id", "outcome"), F.struct(-epoch_micros(F.col("fetched_at")), F.col("doc_id")))
    return p.groupBy("dataset", "period", "link_key").agg(best.alias("b")).select(
        "dataset", "period", "link_key", F.col("b.doc_id").alias("doc_id"), F.col("b.outcome").alias("outcome")
    )


def bad_zip_docs(payloads: DataFrame) -> DataFrame:
    members = unzip_members(zip_payloads(payloads), keep=("doc_id",))
    return members.filter(F.col("error") == BAD_ZIP).select("doc_id").distinct()


def with_parse_outcome(items: DataFrame, payloads: DataFrame) -> DataFrame:
    """Items with their latest payload's outcome; 'missing' without one, 'parse_failed'
    when the payload is ok but its archive or page is unusable.

    Only these latest payloads are opened.
    """
    found = computed_once(items.join(latest_payloads(payloads), ["dataset", "period", "link_key"], "left"))
    opened = payloads.join(found.where("outcome = 'ok'").select("doc_id"), "doc_id", "left_semi")
    unusable = TB.page_validity(opened).where("NOT valid").select("doc_id").unionByName(bad_zip_docs(opened))
    j = found.join(unusable.distinct().withColumn("_bad", F.lit(True)), "doc_id", "left")
    o = (
        F.when(F.col("outcome").isNull(), F.lit("missing"))
        .when((F.col("outcome") == "ok") & F.col("_bad"), F.lit("parse_failed"))
        .otherwise(F.col("outcome"))
    )
    return j.withColumn("outcome", o).drop("_bad")


def expected_items(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Planned archive partitions and the table links that index pages announce."""
    plan = (
        partition_plan(requests)
        .filter(F.col("valid") & F.col("dataset").isin(*ZIP_DATASETS))
        .select("dataset", "period", F.lit(0).alias("link_key"))
    )
    # A link repeated on a page is one table, at the place of its first occurrence.
    links = select_table_links(extract_links(payloads))
    tables = links.groupBy("doc_id", "dataset", "period", "abs_url").agg(F.min("rank").alias("link_key")).drop("doc_id", "abs_url")
    return plan.unionByName(tables).distinct()


def ingest_coverage(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    items = with_parse_outcome(expected_items(payloads, requests), payloads)
    return items.groupBy("dataset", "period").agg(
        F.count("*").cast("bigint").alias("total"),
        *[F.count_if(F.col("outcome") == o).cast("bigint").alias(o) for o in OUTCOMES],
    )


def _requested_periods(requests: DataFrame, dataset: str) -> DataFrame:
    return (
        partition_plan(requests)
        .filter(F.col("valid") & (F.col("dataset") == dataset))
        .select("dataset", "period", F.lit(0).alias("link_key"))
        .distinct()
    )


def _archive_ingest(payloads: DataFrame, requests: DataFrame, dataset: str, root: str, zip_path: Column, folder: Column) -> DataFrame:
    """Requested periods with the outcome of their latest response, its archive stored and unpacked below ``root``.

    The latest response is chosen before any archive is opened, and each is opened once.
    Outcomes are counted in the log.
    """
    landed = payloads.where(F.col("dataset") == dataset)
    latest = latest_payloads(landed).where("link_key = 0").select("period", "doc_id", "outcome")
    wanted = _requested_periods(requests, dataset).select("period").join(latest, "period", "left")
    contents = landed.where((F.col("status") == 200) & F.col("content").isNotNull()).dropDuplicates(["doc_id"]).select("doc_id", "content")
    chosen = contents.join(wanted.where("doc_id IS NOT NULL"), "doc_id")
    is_ok = F.col("outcome") == "ok"  # an archive sent as another type is looked into, but not kept
    members = extract_archives(chosen, root, F.when(is_ok, folder), F.when(is_ok, zip_path))
    opened = members.groupBy("doc_id").agg(F.count("member").alias("members"), F.bool_or(F.col("error") == BAD_ZIP).alias("bad"))
    outcome_now = F.when(F.col("outcome").isNull(), "missing").when((F.col("outcome") == "ok") & F.col("bad"), "parse_failed").otherwise(F.col("outcome"))
    result = wanted.join(opened, "doc_id", "left").select("period", outcome_now.alias("outcome"), F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    return computed_once(result, dataset, **{o: F.count_if(F.col("outcome") == o) for o in OUTCOMES})


def price_archive_ingest(payloads: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Per requested weekday: price-file key, outcome of its latest response and member count.

    Archives are kept as ``YYYY/MM/zip/pYYYYMMDD.zip``, and their members in ``YYYY/MM/txt/YYYYMMDD``.
    """
    month = F.concat_ws("/", F.substring("period", 1, 4), F.substring("period", 5, 2))
    path = F.concat(month, F.lit("/zip/p"), "period", F.lit(".zip"))
    days = _archive_ingest(payloads, requests, "precios_if", root, path, F.concat(month, F.lit("/txt/"), "period"))
    day = F.to_date(F.col("period"), "yyyyMMdd")
    return days.select(day.alias("day"), weekday_key(day).alias("key"), "outcome", "members")


def balance_d1_ingest(payloads: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Per requested balance-form month: outcome of its latest response and member count.

    Archives are kept as ``YYYY/zip/YYYYMM.zip``, and their members in ``YYYY/csv/YYYYMM``.
    """
    year = F.substring("period", 1, 4)
    path = F.concat(year, F.lit("/zip/"), "period", F.lit(".zip"))
    return _archive_ingest(payloads, requests, "balance_d1", root, path, F.concat(year, F.lit("/csv/"), "period"))


def unit_value_archive(payloads: DataFrame) -> DataFrame:
    """Latest unit-value export per year and fund, named as stored."""
    p = payloads.filter((F.col("dataset") == "valores_cuota") & (F.col("status") == 200)).withColumn(
        "fund", F.expr("try_parse_url(url, 'QUERY', 'fondo')")
    )
    best = F.min_by(
        F.struct("doc_id", F.octet_length("content").alias("bytes")),
        F.struct(-epoch_micros(F.col("fetched_at")), F.col("doc_id")),
    )
    g = p.groupBy(F.col("period").alias("year"), "fund").agg(best.alias("b"))
    return g.select(
        "year",
        "fund",
        F.col("b.doc_id").alias("doc_id"),
        F.concat(F.lit("valores_cuota_"), F.col("fund"), F.lit("_"), F.col("year"), F.lit(".csv")).alias("name"),
        F.col("b.bytes").cast("bigint").alias("bytes"),
    )


def refetch_list(payloads: DataFrame) -> DataFrame:
    """Published tables without a usable page, with their address and what the last fetch gave.

    A month's tables are the links of its latest index page; an address that stands there
    twice is one table, at its first position.
    """
    index = payloads.join(latest_index_pages(payloads).select("doc_id"), "doc_id", "left_semi")
    published = (
        select_table_links(extract_links(index))
        .groupBy("dataset", "period", F.col("abs_url").alias("url"))
        .agg(F.min("rank").alias("position"))
    )
    checked = TB.page_checks(payloads)
    place = ["dataset", "period", "position"]
    done = TB.first_valid_attempt(checked).select("dataset", "period", F.col("link_idx").alias("position"))
    result = outcome(F.col("dataset"), F.col("status"), F.col("content_type"), F.col("content"))
    failure = F.when(result != "ok", result).otherwise(F.col("reason"))
    tried = checked.groupBy("dataset", "period", F.col("link_idx").alias("position")).agg(
        F.count_distinct("doc_id").alias("attempts"),
        F.min_by(F.struct(failure.alias("reason")), F.struct(-epoch_micros(F.col("fetched_at")), F.col("doc_id"))).alias("last"),
    )
    return published.join(done, place, "left_anti").join(tried, place, "left").select(
        *place,
        "url",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.when(F.col("attempts").isNull(), F.lit("missing")).otherwise(F.col("last.reason")).alias("reason"),
    )


def unit_value_texts(payloads: DataFrame) -> DataFrame:
    """The decoded text of the latest unit-value export of each year and fund."""
    text, _encoding = decode_content(F.col("content"), F.col("charset"))
    texts = payloads.filter(F.col("dataset") == "valores_cuota").dropDuplicates(["doc_id"]).select("doc_id", clean_mojibake(text).alias("text"))
    return unit_value_archive(payloads).select("year", "fund", "doc_id").join(texts, "doc_id").select("year", "fund", "text")


def quarantine_report(payloads: DataFrame) -> DataFrame:
    """Every non-index response that yields no table or archive, with the first reason."""
    cls = classify_responses(payloads)
    is_index = F.col("dataset").isin(*HTML_DATASETS) & F.col("link_idx").isNull()
    kinds = payloads.filter(~is_index).select("doc_id", "link_idx").dropDuplicates(["doc_id"])
    pages = TB.listed_pages(payloads)
    validity = pages.select("doc_id", "valid")
    chosen = TB.chosen_of(pages).select("doc_id", F.lit(True).alias("_chosen"))
    badzip = bad_zip_docs(payloads).withColumn("_bad_zip", F.lit(True))
    kept_exports = unit_value_archive(payloads).select("doc_id", F.lit(True).alias("_kept"))
    j = (
        kinds.join(cls, "doc_id")
        .join(validity, "doc_id", "left")
        .join(chosen, "doc_id", "left")
        .join(badzip, "doc_id", "left")
        .join(kept_exports, "doc_id", "left")
    )
    is_table = F.col("dataset").isin(*HTML_DATASETS)
    reason = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(is_table & ~F.coalesce(F.col("valid"), F.lit(False)), F.lit("invalid_page"))
        .when(is_table & F.col("_chosen").isNull(), F.lit("superseded"))
        .when(F.col("dataset").isin(*ZIP_DATASETS) & F.col("_bad_zip").isNotNull(), F.lit(BAD_ZIP))
        .when((F.col("dataset") == "valores_cuota") & F.col("_kept").isNull(), F.lit("superseded"))
    )
    return j.select("doc_id", "dataset", "period", reason.alias("reason")).filter(F.col("reason").isNotNull())


def raw_archive_rows(payloads: DataFrame) -> DataFrame:
    """Landed bytes with their size and SHA-256, one row per doc_id."""
    return (
        payloads.filter(F.col("content").isNotNull())
        .select(
            "doc_id",
            "dataset",
            "period",
            F.octet_length("content").cast("bigint").alias("bytes"),
            F.sha2(F.col("content"), 256).alias("sha256"),
        )
        .dropDuplicates(["doc_id"])
    )


# Reference SQL (DuckDB) for the response outcome, the unit-value choice and the
# raw archive digests.
RESPONSE_OUTCOME_SQL = """
SELECT doc_id, any_value(dataset) AS dataset, any_value(period) AS period, any_value(
  CASE WHEN status IS NULL OR (status <> 200 AND status <> 404) THEN 'failed'
       WHEN status = 404 THEN 'absent'
       WHEN dataset = 'balance_d1' AND NOT coalesce(contains(lower(content_type), 'zip'), false) THEN 'wrong_type'
       WHEN content IS NULL THEN 'failed'
       ELSE 'ok' END) AS outcome
FROM payloads GROUP BY doc_id
"""

LATEST_UNIT_VALUES_SQL = """
WITH p AS (
  SELECT *, NULLIF(regexp_extract(url, '[?&]fondo=([^&#]*)', 1), '') AS fund
  FROM payloads WHERE dataset = 'valores_cuota' AND status = 200
), r AS (
  SELECT period AS year, fund, doc_id, octet_length(content) AS bytes,
         row_number() OVER (PARTITION BY period, fund ORDER BY fetched_at DESC, doc_id) AS rn
  FROM p
)
SELECT year, fund, doc_id, 'valores_cuota_' || fund || '_' || year || '.csv' AS name,
       CAST(bytes AS BIGINT) AS bytes
FROM r WHERE rn = 1
"""

RAW_DIGESTS_SQL = """
SELECT DISTINCT doc_id, dataset, period, CAST(octet_length(content) AS BIGINT) AS bytes,
       sha256(content) AS sha256
FROM payloads WHERE content IS NOT NULL
"""
