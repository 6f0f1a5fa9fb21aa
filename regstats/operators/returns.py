"""Fund return series: compounding, growth index, drawdown and a risk summary.

Every running figure is a window per series ordered by month; the summary is one
aggregation on the same key, so the series are shuffled once.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regstats.functions.dates import month_start, sheet_date
from regstats.functions.numbers import locale_number, nan_to_null, strip_space

SERIES = ["workbook", "fund"]
DEFAULT_LO = dt.date(2002, 9, 1)
DEFAULT_HI = dt.date(2025, 12, 31)
DEFAULT_BASE = dt.date(2002, 9, 1)
MONTHS_PER_YEAR = 12


def round_half_even(c: Column, digits: int) -> Column:
    """Scales, then rounds half to even on the scaled float (as NumPy does)."""
    scale = 10.0**digits
    return F.rint(c * scale) / scale


def _running(order: str = "month"):
    return Window.partitionBy(*SERIES).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def prepare_returns(returns_pct: DataFrame, funds: DataFrame) -> DataFrame:
    """Percent to fraction, with the fund's display name (null when unknown)."""
    names = funds.select("fund", "display_name")
    return returns_pct.join(names, "fund", "left").select(
        "workbook", "fund", "month", (F.col("ret_pct") / 100).alias("ret"), "display_name"
    )


def returns_in_range(returns: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, snapshot=None) -> DataFrame:
    """Rows with ``lo <= month <= hi``, or ``month = snapshot`` when given."""
    if snapshot is not None:
        cond = F.col("month") == F.lit(snapshot)
    else:
        cond = F.col("month").between(F.lit(lo), F.lit(hi))
    return returns.filter(cond).select("workbook", "fund", "month", "ret")


def cumulative_return(returns: DataFrame) -> DataFrame:
    """100 × (Π(1 + r) − 1) from the start of the series; null in a null month."""
    prod = F.product(1 + F.col("ret")).over(_running())
    return returns.select(
        "workbook",
        "fund",
        "month",
        F.when(F.col("ret").isNotNull(), round_half_even(100 * (prod - 1), 2)).alias("cum_pct"),
    )


def growth_index(returns: DataFrame, base=DEFAULT_BASE, mode: str = "pin") -> DataFrame:
    """Compounded index; the base month pinned to 1 (``pin``) or divided out (``rebase``).

    A series without the base month is null throughout.
    """
    if mode not in ("pin", "rebase"):
        raise ValueError("mode must be 'pin' or 'rebase'")
    whole = Window.partitionBy(*SERIES)
    idx = F.when(F.col("ret").isNotNull(), F.product(1 + F.col("ret")).over(_running()))
    is_base = F.col("month") == F.lit(base)
    df = returns.withColumn("_idx", idx).withColumn(
        "_has_base", F.max(is_base.cast("int")).over(whole) == 1
    )
    if mode == "pin":
        out = F.when(is_base, F.lit(1.0)).otherwise(F.col("_idx"))
    else:
        base_idx = F.max(F.when(is_base, F.col("_idx"))).over(whole)
        out = F.try_divide(F.col("_idx"), base_idx)
    return df.select("workbook", "fund", "month", F.when(F.col("_has_base"), out).alias("idx"))


def calendar_markers(cumulative: DataFrame, odd_only: bool = True) -> DataFrame:
    """June rows (of odd years when ``odd_only``) labelled by year."""
    cond = F.month("month") == 6
    if odd_only:
        cond = cond & (F.year("month") % 2 == 1)
    return cumulative.filter(cond).select(
        "workbook", "fund", "month", F.year("month").cast("string").alias("label"), "cum_pct"
    )


def drawdown_curve(returns: DataFrame) -> DataFrame:
    """Curve Π(1 + r), its running peak from the first point, and curve / peak − 1."""
    known = returns.filter(F.col("ret").isNotNull())
    curve = F.product(1 + F.col("ret")).over(_running())
    return (
        known.withColumn("curve", curve)
        .withColumn("peak", F.max("curve").over(_running()))
        .select("workbook", "fund", "month", "curve", "peak", (F.col("curve") / F.col("peak") - 1).alias("drawdown"))
    )


def annualized_return(ret: Column, months: Column) -> Column:
    """Π(1 + r)^(12 / n) − 1 as an aggregate; ``months`` counts null months too."""
    prod = F.coalesce(F.product(1 + ret), F.lit(1.0))
    return nan_to_null(F.pow(prod, MONTHS_PER_YEAR / months) - 1)


def annualized_volatility(ret: Column) -> Column:
    """Sample standard deviation of the known months × √12, as an aggregate."""
    return nan_to_null(F.stddev_samp(ret) * math.sqrt(MONTHS_PER_YEAR))


def return_risk_ratio(annual: Column, volatility: Column) -> Column:
    """Annual return over volatility, with no risk-free rate; null at zero volatility."""
    return F.when(volatility != 0, annual / volatility)


def positive_month_share(ret: Column, months: Column, scale: float = 1.0) -> Column:
    """Share of months with a positive return (times ``scale``); null months count as not positive."""
    return scale * F.count_if(ret > 0) / months


def risk_summary(returns: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Annual return, volatility, return/risk ratio, max drawdown and positive share per series.

    ``n`` counts null months too; the product and deviation skip them. Rounding
    to 2 decimals comes last.
    """
    in_range = returns_in_range(returns, lo, hi)
    curve = F.when(F.col("ret").isNotNull(), F.product(1 + F.col("ret")).over(_running()))
    peak = F.max("_curve").over(_running())
    rows = in_range.withColumn("_curve", curve).withColumn("_dd", F.col("_curve") / peak - 1)
    n = F.count("*")
    agg = rows.groupBy(*SERIES).agg(
        n.alias("months"),
        annualized_return(F.col("ret"), n).alias("_ann"),
        annualized_volatility(F.col("ret")).alias("_vol"),
        F.min("_dd").alias("_mdd"),
        positive_month_share(F.col("ret"), n, 100.0).alias("_pos_pct"),
    )
    return agg.select(
        *SERIES,
        F.col("months").cast("bigint").alias("months"),
        round_half_even(100 * F.col("_ann"), 2).alias("ann_return_pct"),
        round_half_even(100 * F.col("_vol"), 2).alias("volatility_pct"),
        round_half_even(return_risk_ratio(F.col("_ann"), F.col("_vol")), 2).alias("ratio"),
        round_half_even(100 * F.col("_mdd"), 2).alias("max_drawdown_pct"),
        round_half_even(F.col("_pos_pct"), 2).alias("positive_pct"),
    )


UNIT_VALUE, ASSETS = " Valor Cuota", " Valor Patrimonio"
RANKED_MONTHS = (3, 12, 36, 60)


def export_cells(exports: DataFrame, heading: str) -> DataFrame:
    """``fund``, ``manager``, ``day`` and ``value`` of the columns whose names end with ``heading``.

    Exports have ``year``, ``fund`` and ``text``. Lines without a date of the export's year are
    skipped; of lines with one date, the last counts.
    """
    lines = exports.withColumn("lines", F.split("text", "\r?\n")).select(
        "year", "fund", F.split(F.col("lines")[0], ";").alias("names"), F.posexplode("lines").alias("line_no", "line")
    )
    fields = F.split("line", ";")
    day = F.when(fields[0].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), sheet_date(fields[0]))
    days = (
        lines.withColumn("day", day)
        .filter(F.year("day") == F.col("year").try_cast("int"))
        .groupBy("fund", "day")
        .agg(F.max_by(F.struct("names", fields.alias("fields")), "line_no").alias("x"))
    )
    cells = days.select("fund", "day", F.inline(F.arrays_zip(F.col("x.names").alias("name"), F.col("x.fields").alias("field"))))
    manager = strip_space(F.replace("name", F.lit(heading), F.lit("")))
    return cells.filter(F.col("name").endswith(heading)).select("fund", manager.alias("manager"), "day", locale_number(F.col("field")).alias("value"))


def unit_value_returns(exports: DataFrame) -> DataFrame:
    """Monthly return of each fund and manager from yearly exports.

    A month counts with its last day that has a unit value.
    """
    values = export_cells(exports, UNIT_VALUE).withColumnRenamed("value", "unit_value")
    months = (
        values.filter(F.col("unit_value").isNotNull())
        .groupBy("fund", "manager", month_start(F.col("day")).alias("month"))
        .agg(F.max("day").alias("day"), F.max_by("unit_value", "day").alias("unit_value"))
    )
    series = Window.partitionBy("fund", "manager").orderBy("month")
    before = F.when(F.lag("month").over(series) == F.add_months("month", -1), F.lag("unit_value").over(series))
    return months.withColumn("before", before).select(
        "fund", "manager", "month", "day", "unit_value", F.when(F.col("before") > 0, 100 * (F.col("unit_value") / F.col("before") - 1)).alias("return_pct")
    )


def manager_ranking(returns: DataFrame, windows=RANKED_MONTHS) -> DataFrame:
    """Managers of each fund and month by their return over each window of months; equal returns share a rank."""
    now = returns.where("unit_value > 0").select("fund", "manager", "month", "unit_value")
    start = now.select("fund", "manager", F.col("month").alias("start"), F.col("unit_value").alias("before"))
    asked = now.withColumn("months", F.explode(F.array(*map(F.lit, windows)))).withColumn("start", F.add_months("month", -F.col("months")))
    found = asked.join(start, ["fund", "manager", "start"]).withColumn("return_pct", 100 * (F.col("unit_value") / F.col("before") - 1))
    group = Window.partitionBy("fund", "month", "months")
    return found.select(
        "fund", "manager", "month", "months", "return_pct",
        F.rank().over(group.orderBy(F.desc("return_pct"))).cast("bigint").alias("rank"), F.count("*").over(group).alias("managers"),
    )


def net_flows(exports: DataFrame) -> DataFrame:
    """Money that came into each fund and manager each month, or left it, apart from investment returns.

    Between two days, assets that only follow the unit value have no flow. A day's flow needs an
    earlier day in its own month or the one before.
    """
    sides = [export_cells(exports, heading).withColumn("is_unit", F.lit(heading == UNIT_VALUE)) for heading in (UNIT_VALUE, ASSETS)]
    days = sides[0].unionByName(sides[1]).groupBy("fund", "manager", "day").agg(
        F.max(F.when(F.col("is_unit"), F.col("value"))).alias("unit"), F.max(F.when(~F.col("is_unit"), F.col("value"))).alias("assets")
    ).where("unit > 0 AND assets IS NOT NULL").withColumn("month", month_start(F.col("day")))
    series = Window.partitionBy("fund", "manager").orderBy("day")
    before = F.lag(F.struct("day", "unit", "assets")).over(series)
    recent = F.col("before.day") >= F.add_months("month", -1)
    flow = F.when(recent, F.col("assets") - F.col("before.assets") * (F.col("unit") / F.col("before.unit")))
    return days.withColumn("before", before).groupBy("fund", "manager", "month").agg(
        F.max("day").alias("day"), F.max_by("assets", "day").alias("assets"), (F.round(F.sum(flow), 0) + 0.0).alias("net_flow")
    )


# Reference SQL (DuckDB) for the compounding jobs over the default date range.
def _returns_cte() -> str:
    from regstats.sources.sheets import MONTHLY_RETURNS_SQL

    return f"""s AS ({MONTHLY_RETURNS_SQL}),
r AS (SELECT workbook, fund, month, ret_pct / 100.0 AS ret FROM s
      WHERE month BETWEEN DATE '2002-09-01' AND DATE '2025-12-31')"""


_RUNNING = "(PARTITION BY workbook, fund ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

CUMULATIVE_PCT_SQL = f"""
WITH {_returns_cte()}
SELECT workbook, fund, month,
  CASE WHEN ret IS NOT NULL THEN round_even(100 * (product(1 + ret) OVER {_RUNNING} - 1) * 100, 0) / 100 END AS cum_pct
FROM r
"""

DRAWDOWN_SQL = f"""
WITH {_returns_cte()},
c AS (SELECT workbook, fund, month, product(1 + ret) OVER {_RUNNING} AS curve FROM r WHERE ret IS NOT NULL)
SELECT workbook, fund, month, curve, max(curve) OVER {_RUNNING} AS peak,
       curve / max(curve) OVER {_RUNNING} - 1 AS drawdown
FROM c
"""

RISK_FIGURES_SQL = f"""
WITH {_returns_cte()},
c AS (SELECT *, CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER {_RUNNING} END AS curve FROM r),
d AS (SELECT *, curve / max(curve) OVER {_RUNNING} - 1 AS dd FROM c),
g AS (SELECT workbook, fund, count(*) AS n, coalesce(product(1 + ret), 1) AS prod, stddev_samp(ret) AS sd,
             min(dd) AS mdd, count_if(ret > 0) AS pos FROM d GROUP BY workbook, fund)
SELECT workbook, fund, CAST(n AS BIGINT) AS months,
  round_even(100 * (pow(prod, 12.0 / n) - 1) * 100, 0) / 100 AS ann_return_pct,
  round_even(100 * (sd * sqrt(12)) * 100, 0) / 100 AS volatility_pct,
  round_even((pow(prod, 12.0 / n) - 1) / NULLIF(sd * sqrt(12), 0) * 100, 0) / 100 AS ratio,
  round_even(100 * mdd * 100, 0) / 100 AS max_drawdown_pct,
  round_even(100 * pos / n * 100, 0) / 100 AS positive_pct
FROM g
"""


def _prepared_cte() -> str:
    from regstats.sources.sheets import MONTHLY_RETURNS_SQL

    return f"""s AS ({MONTHLY_RETURNS_SQL}),
p AS (SELECT s.workbook, s.fund, s.month, s.ret_pct / 100.0 AS ret, f.display_name
      FROM s LEFT JOIN funds f ON f.fund = s.fund)"""


PREPARED_RETURNS_SQL = f"""
WITH {_prepared_cte()}
SELECT workbook, fund, month, ret, display_name FROM p
"""

RETURNS_IN_RANGE_SQL = f"""
WITH {_prepared_cte()}
SELECT workbook, fund, month, ret FROM p WHERE month BETWEEN DATE '2002-09-01' AND DATE '2025-12-31'
"""

JUNE_MARKERS_SQL = f"""
SELECT workbook, fund, month, CAST(year(month) AS VARCHAR) AS label, cum_pct
FROM ({CUMULATIVE_PCT_SQL})
WHERE month(month) = 6 AND year(month) % 2 = 1
"""

PINNED_INDEX_SQL = f"""
WITH {_returns_cte()},
i AS (SELECT workbook, fund, month,
             CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER {_RUNNING} END AS idx,
             max(CASE WHEN month = DATE '2002-09-01' THEN 1 ELSE 0 END) OVER (PARTITION BY workbook, fund) AS has_base
      FROM r)
SELECT workbook, fund, month,
       CASE WHEN has_base = 1 THEN CASE WHEN month = DATE '2002-09-01' THEN 1.0 ELSE idx END END AS idx
FROM i
"""
