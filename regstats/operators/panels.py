"""Table grids to facts and long panels.

A grid row carries its two header texts and its row label from the page reader,
so every reshape here is a projection and filter: no self-join or window is
needed to put headers back beside values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstats.functions.numbers import (
    locale_number,
    plain_decimal,
    rewrite_number_tokens,
    strip_space,
    token_number,
)
from regstats.sources.tables import ensure_checkpoint_dir

# Legacy positional naming: agents in column order, two metrics per agent.
DEFAULT_AGENTS = ("A", "B", "C", "D", "E", "TOTAL")
POSITION_METRICS = ("MMUSD", "PCT")

PANEL_COLUMNS = [
    "dataset",
    "period",
    "table_name",
    "row_idx",
    "col_idx",
    "agent",
    "metric",
    "instrument",
    "value",
]


def normalize_metric(c: Column) -> Column:
    """'MMUS$' to 'MMUSD' and '%Fondo' to 'PCT', literal and case-sensitive."""
    return F.replace(F.replace(c, F.lit("MMUS$"), F.lit("MMUSD")), F.lit("%Fondo"), F.lit("PCT"))


def grid_cells(grids: DataFrame) -> DataFrame:
    """Grid positions only (pages that failed to parse are left out)."""
    return grids.filter(F.col("error").isNull())


def html_to_cells(grids: DataFrame) -> DataFrame:
    return grid_cells(grids).select("doc_id", "row_idx", "col_idx", "text")


def is_data_cell() -> Column:
    """Whether a grid position is a value cell below the header rows, in a row that is not empty."""
    first_data_row = F.when(F.col("n_rows") >= 2, F.lit(2)).otherwise(F.lit(1))
    return F.col("error").isNull() & (F.col("row_idx") >= first_data_row) & (F.col("col_idx") >= 1) & ~F.col("row_empty")


def data_cells(grids: DataFrame) -> DataFrame:
    """Value cells with their label and headers."""
    return grids.filter(is_data_cell())


def apply_headers(grids: DataFrame) -> DataFrame:
    """Facts: one row per value cell with its label, both headers, raw text and number."""
    return data_cells(grids).select(
        "doc_id",
        "row_idx",
        "col_idx",
        "label",
        "header0",
        F.when(F.col("n_rows") >= 2, F.col("header1")).alias("header1"),
        F.col("text").alias("raw"),
        token_number(F.col("text")).alias("value"),
    )


def normalize_text_numbers(grids: DataFrame) -> DataFrame:
    return (
        grid_cells(grids)
        .filter(F.col("text").isNotNull())
        .select("doc_id", "row_idx", "col_idx", "text", rewrite_number_tokens(F.col("text")).alias("normalized"))
    )


def coerce_numeric(grids: DataFrame) -> DataFrame:
    return (
        normalize_text_numbers(grids)
        .filter(F.col("col_idx") >= 1)
        .select("doc_id", "row_idx", "col_idx", plain_decimal(F.col("normalized")).alias("value"))
    )


def parse_locale_numbers(grids: DataFrame) -> DataFrame:
    return (
        grid_cells(grids)
        .filter((F.col("col_idx") >= 1) & (F.col("row_idx") >= 2))
        .select("doc_id", "row_idx", "col_idx", locale_number(F.col("text")).alias("value"))
    )


def normalize_metrics(grids: DataFrame) -> DataFrame:
    return (
        apply_headers(grids)
        .filter(F.col("header1").isNotNull())
        .select("doc_id", "col_idx", "header1")
        .dropDuplicates(["doc_id", "col_idx"])
        .withColumn("metric", normalize_metric(F.col("header1")))
    )


def fund_values(grids: DataFrame, page_cols, value_rule=token_number) -> DataFrame:
    """Value cells below two header rows, by agent, metric and instrument. ``page_cols`` tell the page."""
    return data_cells(grids).filter(F.col("row_idx") >= 2).select(
        *page_cols,
        "row_idx",
        "col_idx",
        F.col("header0").alias("agent"),
        normalize_metric(F.col("header1")).alias("metric"),
        strip_space(F.col("label")).alias("instrument"),
        value_rule(F.col("text")).alias("value"),
    )


def long_panel(grids: DataFrame, value_rule=token_number) -> DataFrame:
    """Fund holdings by instrument and metric; nulls and repeated labels kept.

    ``value_rule`` turns cell text into a number: the token rule for published
    pages, ``plain_decimal`` for stored CSVs whose numbers are already normalized.
    """
    return fund_values(grids, ("dataset", "period", "table_name"), value_rule)


def manager_panel(grids: DataFrame, page_cols=("period", "table_name")) -> DataFrame:
    """Holdings by manager: headers joined as manager_metric and split at the last '_'.

    Values use the whole-cell rule; null values are dropped. ``page_cols`` tell the page.
    """
    joined = F.concat(F.coalesce("header0", F.lit("")), F.lit("_"), F.coalesce("header1", F.lit("")))
    pattern = r"^(.*)_([^_]*)$"
    return (
        data_cells(grids)
        .filter(F.col("row_idx") >= 2)
        .withColumn("value", locale_number(F.col("text")))
        .filter(F.col("value").isNotNull())
        .select(
            *page_cols,
            "row_idx",
            "col_idx",
            F.upper(strip_space(F.regexp_extract(joined, pattern, 1))).alias("manager"),
            normalize_metric(F.regexp_extract(joined, pattern, 2)).alias("metric"),
            strip_space(F.col("label")).alias("instrument"),
            "value",
        )
    )


def drop_empty_rows(grids: DataFrame) -> DataFrame:
    """Rows with any text, renumbered densely from 0 within each page."""
    kept = grid_cells(grids).filter(~F.col("row_empty"))
    w = Window.partitionBy("doc_id").orderBy("row_idx")
    return kept.withColumn("new_row_idx", (F.dense_rank().over(w) - 1).cast("int"))


def name_columns_by_position(grids: DataFrame, agents=DEFAULT_AGENTS) -> DataFrame:
    """Legacy column names from the column index: Fondo_<agent>_<metric>."""
    agent_arr = F.array(*[F.lit(a) for a in agents])
    i = F.col("col_idx") - 1
    agent = F.element_at(agent_arr, (F.pmod(F.floor(i / 2), F.lit(len(agents))) + 1).cast("int"))
    metric = F.when(F.pmod(i, F.lit(2)) == 0, F.lit(POSITION_METRICS[0])).otherwise(F.lit(POSITION_METRICS[1]))
    return (
        grid_cells(grids)
        .filter(F.col("col_idx") >= 1)
        .select("doc_id", "col_idx")
        .dropDuplicates(["doc_id", "col_idx"])
        .withColumn("agent", agent)
        .withColumn("metric", metric)
        .withColumn("column_name", F.concat(F.lit("Fondo_"), F.col("agent"), F.lit("_"), F.col("metric")))
    )


def positional_to_long(grids: DataFrame, agents=DEFAULT_AGENTS) -> DataFrame:
    """Legacy aggregate panel: cells named by position, null values dropped."""
    agent_arr = F.array(*[F.lit(a) for a in agents])
    i = F.col("col_idx") - 1
    agent = F.element_at(agent_arr, (F.pmod(F.floor(i / 2), F.lit(len(agents))) + 1).cast("int"))
    metric = F.when(F.pmod(i, F.lit(2)) == 0, F.lit(POSITION_METRICS[0])).otherwise(F.lit(POSITION_METRICS[1]))
    return (
        drop_empty_rows(grids)
        .filter((F.col("new_row_idx") >= 2) & (F.col("col_idx") >= 1))
        .withColumn("value", locale_number(F.col("text")))
        .filter(F.col("value").isNotNull())
        .select(
            "period",
            "doc_id",
            "row_idx",
            "col_idx",
            F.col("label").alias("instrument"),
            agent.alias("fund"),
            metric.alias("metric"),
            "value",
        )
    )


def _unique_names(names: list[str], taken: tuple[str, ...]) -> list[str]:
    """Names told apart regardless of case: a repeated one gets the next free number."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        unique, n = name, 1
        while unique.lower() in used:
            n += 1
            unique = f"{name}_{n}"
        used.add(unique.lower())
        out.append(unique)
    return out


def wide_panel(panel: DataFrame, id_cols=("period", "table_name", "row_idx", "instrument")) -> DataFrame:
    """Long panel to one wide row per table row, one column per agent and metric.

    Columns with the same headers in one table stay apart as X, X_2, X_3. The pages are
    read once: the panel is checkpointed before its column names, which table headers
    bound, are listed.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    name = F.concat_ws("_", "agent", "metric")
    same = Window.partitionBy(*id_cols, "column").orderBy("col_idx")
    keyed = panel.withColumn("column", name).withColumn("repeat", F.row_number().over(same))
    keyed = keyed.withColumn("column", F.when(F.col("repeat") == 1, F.col("column")).otherwise(F.concat_ws("_", "column", "repeat")))
    keyed = keyed.select(*id_cols, "column", "value").checkpoint()
    names = [r[0] for r in keyed.select("column").distinct().orderBy("column").collect()]
    wide = keyed.groupBy(*id_cols).pivot("column", names).agg(F.first("value"))
    return wide.toDF(*id_cols, *_unique_names(names, id_cols))


def unpivot_wide(wide: DataFrame, id_cols=("period", "instrument")) -> DataFrame:
    """Wide panel back to long (label and period as identifiers, nulls kept)."""
    values = [F.col(f"`{c.replace('`', '``')}`") for c in wide.columns if c not in id_cols]
    return wide.unpivot(list(id_cols), values, "column", "value")


def holdings_growth(panel: DataFrame) -> DataFrame:
    """A long panel with each cell's value twelve months earlier and the growth since, in percent.

    Cells match by table name, instrument, agent and metric. Repeats match in order: the
    second row of an instrument with the second one of the earlier table, and likewise
    for columns. A period that is no month has no earlier value.
    """
    row = Window.partitionBy("dataset", "period", "table_name", "instrument").orderBy("row_idx")
    col = Window.partitionBy("dataset", "period", "table_name", "agent", "metric").orderBy("col_idx")
    is_month = F.col("period").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    placed = panel.withColumns({"row_no": F.dense_rank().over(row), "col_no": F.dense_rank().over(col)})
    # A year on from YYYYMM is the number plus 100.
    now = placed.withColumn("month", F.when(is_month, F.col("period").cast("int")))
    keys = ["dataset", "table_name", "instrument", "agent", "metric", "row_no", "col_no"]
    earlier = placed.filter(is_month).select(
        (F.col("period").cast("int") + 100).alias("_month"), *[F.col(k).alias(f"_{k}") for k in keys], F.col("value").alias("prior")
    )
    same = F.col("month") == F.col("_month")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    growth = F.when(F.col("prior") > 0, 100 * (F.col("value") / F.col("prior") - 1))
    return now.join(earlier, same, "left").select(*panel.columns, "prior", growth.alias("growth_pct"))
