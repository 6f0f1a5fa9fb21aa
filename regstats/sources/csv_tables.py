"""Stored two-header table CSVs read back as grids.

Files are read whole with ``binaryFile`` (one file per task slot) and split into
rows with the standard ``csv`` module, so row and column order come from the file
itself. The byte-order mark is dropped; headers are the first two rows.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.sources.pages import GRID_FIELDS, explode_rows, spread


def csv_grid_records(content):
    """The same records as the HTML grid reader, from CSV bytes."""
    try:
        text = content.decode("utf-8-sig")
        rows = [[(v if v != "" else None) for v in r] for r in csv.reader(io.StringIO(text))]
    except Exception as exc:  # an unreadable file must not stop the others
        return [(None, None, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
    rows = [r for r in rows if r]
    if not rows:
        return [(None, None, None, None, None, None, 0, None, "empty")]
    width = max(len(r) for r in rows)
    rows = [r + [None] * (width - len(r)) for r in rows]
    n = len(rows)
    h0 = rows[0]
    h1 = rows[1] if n >= 2 else None
    out = []
    for r, row in enumerate(rows):
        empty = all(v is None for v in row)
        for c, v in enumerate(row):
            out.append((r, c, v, h0[c], h1[c] if h1 is not None else None, row[0], n, empty, None))
    return out


def read_table_csvs(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Grid rows of every table CSV under ``root`` (``<dataset>/<period>/<table name>.csv``)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select(
            "path",
            "content",
            *(F.regexp_extract("path", r"([^/]*)/([^/]*)/([^/]*)\.csv\z", i + 1).alias(name) for i, name in enumerate(("dataset", "period", "table_name"))),
        )
        .withColumn("doc_id", F.col("path"))
    )
    return explode_rows(files, csv_grid_records, ["content"], ["dataset", "period", "table_name", "doc_id"], GRID_FIELDS)


#: Columns of stored panel files, by lower-case header, and their names here.
PANEL_FILE_COLUMNS = {
    "periodo": "period", "fondo": "fund", "afp": "manager", "metrica": "metric", "tipoinstrumento": "instrument", "valor": "value",
}
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def panel_file_records(content):
    """``(record, period, fund, ..., value)`` of each record after the header, all as text.

    A file without a value column gives one row with null ``record``.
    """
    csv.field_size_limit(1 << 31)
    text = bytes(content or b"").decode("utf-8-sig", "replace")
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    header = [name.strip().lower() for name in next(records, [])]
    if "valor" not in header:
        return [(None,) * (1 + len(PANEL_FILE_COLUMNS))]
    at = [header.index(name) if name in header else len(header) for name in PANEL_FILE_COLUMNS]
    return [(n, *((r[i] or None) if i < min(len(r), len(header)) else None for i in at)) for n, r in enumerate(records, 1)]


def read_panel_files(files: DataFrame) -> DataFrame:
    """Stored long-panel files (``path``, ``content``) as one panel, a row for each record.

    Columns are found by name in any order and case. A file that is no panel gives one row
    with null ``record``, so that callers can report it.
    """
    fields = [T.StructField("record", T.IntegerType()), *(T.StructField(c, T.StringType()) for c in PANEL_FILE_COLUMNS.values())]
    rows = explode_rows(spread(files.select("path", "content")), panel_file_records, ["content"], ["path"], fields)
    number = F.when(F.col("value").rlike(_NUMBER), F.col("value").try_cast("double"))
    return rows.select("path", "record", "period", "fund", "manager", "metric", "instrument", number.alias("value"))
