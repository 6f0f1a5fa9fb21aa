"""Workbook sheets, stored as one row per cell, to typed rows.

Return workbooks (``rent_real_*``) hold monthly real returns in percent; asset
workbooks (``activos_afp_*``) hold one sheet per fund with a 'FECHA' header row,
one column per manager and the published all-manager total 'SISTEMA'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.functions.dates import month_start, sheet_date
from regstats.functions.numbers import SIGNED_DECIMAL, plain_decimal, strip_space

RETURN_WORKBOOK_PREFIX = "rent_real_"
ASSET_WORKBOOK_PREFIX = "activos_afp_"
FUNDS = ("A", "B", "C", "D", "E")
RETURN_FIRST_ROW = 4  # three title rows and a header row come first
HEADER_MARK = "FECHA"


def coerce_dates(cells: DataFrame) -> DataFrame:
    """Column-0 text of every sheet row as a date, null when it is not a date."""
    return cells.filter((F.col("col_idx") == 0) & F.col("text").isNotNull()).select(
        "workbook", "sheet", "row_idx", sheet_date(F.col("text")).alias("day")
    )


def read_return_sheet(cells: DataFrame, funds=FUNDS) -> DataFrame:
    """Monthly returns in percent per workbook, fund and month.

    Columns 1..5 are funds A..E; rows whose column 0 is not a date are dropped;
    when a month repeats in a workbook the lowest row counts.
    """
    src = cells.filter(
        F.col("workbook").startswith(RETURN_WORKBOOK_PREFIX) & (F.col("row_idx") >= RETURN_FIRST_ROW)
    )
    per_row = src.groupBy("workbook", "sheet", "row_idx").agg(
        F.max(F.when(F.col("col_idx") == 0, F.col("text"))).alias("date_text"),
        *[
            F.max(F.when(F.col("col_idx") == i + 1, F.col("text"))).alias(f"f{i}")
            for i in range(len(funds))
        ],
    )
    dated = per_row.withColumn("month", month_start(sheet_date(F.col("date_text")))).filter(
        F.col("month").isNotNull()
    )
    first = dated.groupBy("workbook", "month").agg(
        F.min_by(F.struct("row_idx", *[f"f{i}" for i in range(len(funds))]), F.struct("row_idx", "sheet")).alias("r")
    )
    long = first.select(
        "workbook",
        "month",
        F.col("r.row_idx").alias("row_idx"),
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("fund"), F.col(f"r.f{i}").alias("t")) for i, f in enumerate(funds)])
        ).alias("x"),
    )
    return long.select(
        "workbook",
        F.col("x.fund").alias("fund"),
        "row_idx",
        "month",
        plain_decimal(F.col("x.t"), SIGNED_DECIMAL).alias("ret_pct"),
    )


def _asset_rows(cells: DataFrame) -> DataFrame:
    """One row per row of an asset sheet: its column-0 text and its cells in column order."""
    return (
        cells.filter(F.col("workbook").startswith(ASSET_WORKBOOK_PREFIX))
        .groupBy("workbook", "sheet", "row_idx")
        .agg(
            F.max(F.when(F.col("col_idx") == 0, F.col("text"))).alias("label"),
            F.array_sort(F.collect_list(F.struct("col_idx", "text"))).alias("cells"),
        )
    )


def _asset_headers(rows: DataFrame) -> DataFrame:
    """Per asset sheet, its header row and ``headers``, a unique name for each header cell.

    The header row is the lowest whose column 0 contains upper-case 'FECHA'.
    """
    heads = (
        rows.filter(F.col("label").contains(HEADER_MARK))
        .groupBy("workbook", "sheet")
        .agg(F.min("row_idx").alias("header_row"), F.min_by("cells", "row_idx").alias("cells"))
    )
    named = F.transform(
        F.filter("cells", lambda c: c["text"].isNotNull()),
        lambda c: F.struct(c["col_idx"].alias("col_idx"), F.upper(strip_space(c["text"])).alias("header")),
    )

    def unique(c, i):
        k = F.size(F.filter(F.slice("named", F.lit(1), i + 1), lambda x: x["header"] == c["header"]))
        name = F.when(k == 1, c["header"]).otherwise(F.concat(c["header"], F.lit("_"), k.cast("string")))
        return F.struct(c["col_idx"].alias("col_idx"), name.alias("header"))

    return heads.select("workbook", "sheet", "header_row", named.alias("named")).select(
        "workbook", "sheet", "header_row", F.transform("named", unique).alias("headers")
    )


def dedupe_headers(cells: DataFrame) -> DataFrame:
    """Header cells of each asset sheet: trimmed, upper-cased, repeats as X_2, X_3."""
    return _asset_headers(_asset_rows(cells)).select("workbook", "sheet", F.inline("headers"))


def asset_values(cells: DataFrame) -> DataFrame:
    """Dated rows below each header, with ``values``: the name and number of each named column.

    Keeps ``sheet`` so that callers can tell apart two sheets of the same fund.
    """
    rows = _asset_rows(cells)
    # Names by column index, null where a column has none; column 0 holds the dates.
    last = F.array_max(F.transform("headers", lambda h: h["col_idx"]))
    names = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.when(i > 0, F.get(F.filter("headers", lambda h: h["col_idx"] == i), F.lit(0))["header"]),
    )
    heads = _asset_headers(rows).select("workbook", "sheet", "header_row", names.alias("names"))
    values = F.transform(
        F.filter("cells", lambda c: F.get("names", c["col_idx"]).isNotNull()),
        lambda c: F.struct(
            F.get("names", c["col_idx"]).alias("column_name"), plain_decimal(c["text"], SIGNED_DECIMAL).alias("value")
        ),
    )
    return (
        rows.withColumn("month", month_start(sheet_date(F.col("label"))))
        .filter(F.col("month").isNotNull())
        .join(heads, ["workbook", "sheet"])
        .filter(F.col("row_idx") > F.col("header_row"))
        .select("workbook", "sheet", F.substring("sheet", -1, 1).alias("fund"), "row_idx", "month", values.alias("values"))
        .filter(F.size("values") > 0)
    )


def read_asset_sheets(cells: DataFrame) -> DataFrame:
    """One row per dated row and named column of each asset sheet."""
    return asset_values(cells).select("workbook", "fund", "row_idx", "month", F.inline("values"))


# Reference SQL (DuckDB) for the date rule and the return sheet reader.
_SHEET_DATE_SQL = """CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({c}), '%Y-%m-%d')
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim({c}), '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(trim({c}), '%d-%m-%Y')
END"""

SHEET_DATES_SQL = f"""
SELECT workbook, sheet, row_idx, CAST({_SHEET_DATE_SQL.format(c="text")} AS DATE) AS day
FROM sheet_cells WHERE col_idx = 0 AND text IS NOT NULL
"""

MONTHLY_RETURNS_SQL = f"""
WITH r AS (
  SELECT workbook, sheet, row_idx,
    max(CASE WHEN col_idx = 0 THEN text END) AS dt,
    max(CASE WHEN col_idx = 1 THEN text END) AS f1, max(CASE WHEN col_idx = 2 THEN text END) AS f2,
    max(CASE WHEN col_idx = 3 THEN text END) AS f3, max(CASE WHEN col_idx = 4 THEN text END) AS f4,
    max(CASE WHEN col_idx = 5 THEN text END) AS f5
  FROM sheet_cells WHERE starts_with(workbook, 'rent_real_') AND row_idx >= 4
  GROUP BY workbook, sheet, row_idx
), d AS (
  SELECT *, CAST(date_trunc('month', {_SHEET_DATE_SQL.format(c="dt")}) AS DATE) AS month FROM r
), f AS (
  SELECT * FROM d WHERE month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY workbook, month ORDER BY row_idx, sheet) = 1
)
SELECT workbook, fund, row_idx, month,
  CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(t) AS DOUBLE) END AS ret_pct
FROM f, LATERAL (VALUES ('A', f1), ('B', f2), ('C', f3), ('D', f4), ('E', f5)) AS v(fund, t)
"""

_ASSET_VALUES_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(workbook, 'activos_afp_')),
h AS (SELECT workbook, sheet, min(row_idx) AS header_row FROM c
      WHERE col_idx = 0 AND contains(text, 'FECHA') GROUP BY workbook, sheet),
names AS (
  SELECT c.workbook, c.sheet, c.col_idx,
         CASE WHEN k = 1 THEN hh ELSE hh || '_' || CAST(k AS VARCHAR) END AS header
  FROM (SELECT c.*, upper(trim(c.text)) AS hh,
               row_number() OVER (PARTITION BY c.workbook, c.sheet, upper(trim(c.text)) ORDER BY c.col_idx) AS k
        FROM c JOIN h ON c.workbook = h.workbook AND c.sheet = h.sheet AND c.row_idx = h.header_row
        WHERE c.text IS NOT NULL) c
),
dates AS (
  SELECT c.workbook, c.sheet, c.row_idx, CAST(date_trunc('month', {_SHEET_DATE_SQL.format(c="c.text")}) AS DATE) AS month
  FROM c JOIN h ON c.workbook = h.workbook AND c.sheet = h.sheet
  WHERE c.col_idx = 0 AND c.row_idx > h.header_row
)
SELECT v.workbook, v.sheet, right(v.sheet, 1) AS fund, v.row_idx, d.month, n.header AS column_name,
  CASE WHEN regexp_full_match(trim(v.text), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(v.text) AS DOUBLE) END AS value
FROM c v
JOIN h ON v.workbook = h.workbook AND v.sheet = h.sheet AND v.row_idx > h.header_row
JOIN dates d ON d.workbook = v.workbook AND d.sheet = v.sheet AND d.row_idx = v.row_idx AND d.month IS NOT NULL
JOIN names n ON n.workbook = v.workbook AND n.sheet = v.sheet AND n.col_idx = v.col_idx
WHERE v.col_idx <> 0
"""

ASSET_ROWS_SQL = f"""
SELECT workbook, fund, row_idx, month, column_name, value FROM ({_ASSET_VALUES_SQL})
"""

UNIQUE_HEADERS_SQL = """
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(workbook, 'activos_afp_')),
h AS (SELECT workbook, sheet, min(row_idx) AS header_row FROM c
      WHERE col_idx = 0 AND contains(text, 'FECHA') GROUP BY workbook, sheet)
SELECT workbook, sheet, col_idx, CASE WHEN k = 1 THEN hh ELSE hh || '_' || CAST(k AS VARCHAR) END AS header
FROM (SELECT c.*, upper(trim(c.text)) AS hh,
             row_number() OVER (PARTITION BY c.workbook, c.sheet, upper(trim(c.text)) ORDER BY c.col_idx) AS k
      FROM c JOIN h ON c.workbook = h.workbook AND c.sheet = h.sheet AND c.row_idx = h.header_row
      WHERE c.text IS NOT NULL)
"""
