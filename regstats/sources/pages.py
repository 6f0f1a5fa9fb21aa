"""Landed responses to decoded pages, table grids and links.

Decoding and validity checks are JVM expressions. Reading HTML structure (grid,
anchors) is done by the small standard-library readers in ``htmlparse``, called
once per page inside ``mapInArrow`` so pages move in Arrow batches and a page
that fails to parse yields an error row instead of failing the stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from regstats.functions.text import clean_mojibake, decode_content, is_text_type
from regstats.sources.htmlparse import first_table_grid
from regstats.sources.htmlparse import page_links as _page_links

HTML_DATASETS = ("carteras_agregadas", "carteras_inversion", "eeff")
MIN_PAGE_CHARS = 500
_FLUSH_ROWS = 20000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spreads rows over all task slots when the input has fewer partitions than slots.

    A large archive already scans into many more partitions than slots, so this
    is a no-op there; a small or unsplittable file would otherwise run the Python
    stages that follow in one task. Rows are hash-partitioned on ``keys`` (or on
    ``doc_id`` when present), which avoids the local sort a round-robin split
    needs and lets a later join or deduplication on the same key skip a shuffle.
    Call it on a scan with filters and projections only: the partition count
    is read from the planned scan, which runs no job.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    if not keys and "doc_id" in df.columns:
        keys = ("doc_id",)
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def decoded(payloads: DataFrame) -> DataFrame:
    """Adds ``html`` and ``encoding`` to text responses that carry content.

    Rows with no content or a non-text content type are dropped. Duplicated
    responses are kept; callers deduplicate after narrowing their columns.
    """
    text, encoding = decode_content(F.col("content"), F.col("charset"))
    return (
        spread(payloads.filter(F.col("content").isNotNull() & is_text_type(F.col("content_type"))))
        .withColumn("html", clean_mojibake(text))
        .withColumn("encoding", encoding)
    )


def with_validity(df: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason`` ('status', 'short', 'no_table') for table pages.

    ``html`` may be null (no content or not text), which counts as empty.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    low = F.lower(html)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.length(html) < MIN_PAGE_CHARS, F.lit("short"))
        .when(~(low.contains("<table") & low.contains("<tr")), F.lit("no_table"))
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def table_payloads(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Table-page responses (those with a link position) of the given datasets, decoded."""
    light = spread(payloads.filter(F.col("link_idx").isNotNull() & F.col("dataset").isin(*datasets)))
    text, encoding = decode_content(F.col("content"), F.col("charset"))
    usable = F.col("content").isNotNull() & is_text_type(F.col("content_type"))
    return light.withColumn("html", F.when(usable, clean_mojibake(text))).withColumn(
        "encoding", F.when(usable, encoding)
    )


def index_pages(payloads: DataFrame, datasets=HTML_DATASETS) -> DataFrame:
    """Index pages (no link position, status 200) of the HTML datasets, decoded, one per doc_id."""
    idx = payloads.filter(
        F.col("link_idx").isNull() & (F.col("status") == 200) & F.col("dataset").isin(*datasets)
    )
    pages = decoded(idx).select("doc_id", "dataset", "period", "url", "fetched_at", "html")
    return pages.dropDuplicates(["doc_id"])


def _explode_batches(
    batches: Iterator[pa.RecordBatch],
    fn: Callable,
    args: list[str],
    keep: list[str],
    out_names: list[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Runs ``fn`` per input row and yields its output rows, kept columns repeated."""
    names = keep + out_names
    cols: dict[str, list] = {n: [] for n in names}
    n_out = 0
    for batch in batches:
        data = batch.to_pydict()
        for i in range(batch.num_rows):
            kept = [data[k][i] for k in keep]
            for rec in fn(*(data[a][i] for a in args)):
                for k, v in zip(keep, kept):
                    cols[k].append(v)
                for k, v in zip(out_names, rec):
                    cols[k].append(v)
                n_out += 1
            if n_out >= _FLUSH_ROWS:
                yield pa.RecordBatch.from_pydict(cols, schema=schema)
                cols = {n: [] for n in names}
                n_out = 0
    if n_out:
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def explode_rows(
    df: DataFrame, fn: Callable, args: list[str], keep: list[str], out_fields: list[T.StructField]
) -> DataFrame:
    """Row-to-many-rows Python stage over Arrow batches.

    ``fn(*args)`` returns an iterable of tuples matching ``out_fields``; the
    ``keep`` columns are copied onto each output row.
    """
    in_schema = df.schema
    schema = T.StructType([in_schema[k] for k in keep] + list(out_fields))
    arrow_schema = to_arrow_schema(schema)
    out_names = [f.name for f in out_fields]
    cols = list(dict.fromkeys(keep + args))
    def run(batches):
        return _explode_batches(batches, fn, args, keep, out_names, arrow_schema)

    return df.select(*cols).mapInArrow(run, schema)


GRID_FIELDS = [
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("header0", T.StringType()),
    T.StructField("header1", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("row_empty", T.BooleanType()),
    T.StructField("error", T.StringType()),
]


def grid_records(html):
    """One record per grid position of the first table, with its headers and row label.

    Row 0 and row 1 are the header rows (row 0 alone when the grid has one row);
    the label is the text of column 0 in the same row.
    """
    try:
        grid = first_table_grid(html)
    except Exception as exc:  # a malformed page must not stop the others
        return [(None, None, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
    n = len(grid)
    if n == 0:
        return [(None, None, None, None, None, None, 0, None, "no_table")]
    h0 = grid[0]
    h1 = grid[1] if n >= 2 else None
    out = []
    for r, row in enumerate(grid):
        empty = all(v is None for v in row)
        label = row[0] if row else None
        for c, v in enumerate(row):
            out.append((r, c, v, h0[c], h1[c] if h1 is not None else None, label, n, empty, None))
    return out


def page_grids(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Grid positions of the first table of each page (columns ``keep`` copied over).

    Pages without a table give one row with ``error = 'no_table'``; pages that
    fail to parse give one row with the error text.
    """
    return explode_rows(pages, grid_records, ["html"], keep, GRID_FIELDS)


LINK_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("abs_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("pane_id", T.StringType()),
    T.StructField("row_label", T.StringType()),
    T.StructField("item_text", T.StringType()),
]


def link_records(html, url):
    try:
        return _page_links(html, url)
    except Exception:  # an unreadable index page announces no links
        return []


def page_links(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Every anchor with an href of each page, in document order."""
    return explode_rows(pages, link_records, ["html", "url"], keep, LINK_FIELDS)
