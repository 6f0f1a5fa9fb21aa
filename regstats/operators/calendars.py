"""Expected partitions: month, quarter and weekday spines from download requests.

Each request row is expanded with ``sequence`` + ``explode`` on the executor that
holds it; no spine is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spanish month abbreviations used in daily price file keys, January first.
SPANISH_MONTHS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")
QUARTER_MONTHS = (3, 6, 9, 12)
YEAR_ONLY_DATASETS = ("valores_cuota", "precios_if")
PORTFOLIO_DATASETS = ("carteras_agregadas", "carteras_inversion")
BOTH_PORTFOLIOS = "ambos"


def clean_dataset(c: Column) -> Column:
    return F.lower(F.trim(c))


def _bound(text: Column, end: bool) -> Column:
    """'YYYY' or 'YYYYMM' to the first day of its first (or last) month; null if malformed."""
    t = F.trim(text)
    year_only = t.rlike(r"^[0-9]{4}\z")
    month = t.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    y = F.substring(t, 1, 4).cast("int")
    m = F.substring(t, 5, 2).cast("int")
    return (
        F.when(year_only, F.make_date(y, F.lit(12 if end else 1), F.lit(1)))
        .when(month, F.make_date(y, m, F.lit(1)))
    )


def request_months(requests: DataFrame) -> DataFrame:
    """Adds ``lo_month`` and ``hi_month`` (first days) and ``well_formed``.

    A null ``hi`` means the end of ``lo`` itself. Malformed bounds, month 13 or
    a reversed range leave ``well_formed`` false.
    """
    hi_text = F.coalesce(F.col("hi"), F.col("lo"))
    lo_m = _bound(F.col("lo"), end=False)
    hi_m = _bound(hi_text, end=True)
    return (
        requests.withColumn("lo_month", lo_m)
        .withColumn("hi_month", hi_m)
        .withColumn(
            "well_formed",
            F.coalesce(F.col("lo_month").isNotNull() & F.col("hi_month").isNotNull() & (F.col("lo_month") <= F.col("hi_month")), F.lit(False)),
        )
    )


def _months_between(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))


def month_spine(requests: DataFrame) -> DataFrame:
    """Every month of each request's inclusive range, for month-grain datasets."""
    r = request_months(requests.filter(~clean_dataset(F.col("dataset")).isin(*YEAR_ONLY_DATASETS)))
    return r.filter(F.col("well_formed")).select(
        "request_id",
        F.explode(
            F.transform(_months_between(F.col("lo_month"), F.col("hi_month")), lambda m: F.date_format(m, "yyyyMM"))
        ).alias("period"),
    )


def quarter_spine(requests: DataFrame) -> DataFrame:
    """The quarter-close months of each request's range."""
    s = month_spine(requests)
    return s.filter(F.substring("period", 5, 2).cast("int").isin(*QUARTER_MONTHS))


def _year_range(requests: DataFrame) -> DataFrame:
    lo = F.trim(F.col("lo"))
    hi = F.trim(F.coalesce(F.col("hi"), F.col("lo")))
    ok = lo.rlike(r"^[0-9]{4}\z") & hi.rlike(r"^[0-9]{4}\z")
    return requests.withColumn("lo_year", F.when(ok, lo.cast("int"))).withColumn(
        "hi_year", F.when(ok, hi.cast("int"))
    ).withColumn(
        "years_ok", F.coalesce(F.col("lo_year") <= F.col("hi_year"), F.lit(False))
    )


def weekday_key(day: Column) -> Column:
    """'YYYY/mmm/pYYYYMMDD.zip', the stored key of a daily price file."""
    months = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(
        F.date_format(day, "yyyy"),
        F.lit("/"),
        F.element_at(months, F.month(day)),
        F.lit("/p"),
        F.date_format(day, "yyyyMMdd"),
        F.lit(".zip"),
    )


def weekday_spine(requests: DataFrame) -> DataFrame:
    """Monday-to-Friday days of each requested year of daily prices, with file keys."""
    r = _year_range(requests.filter(clean_dataset(F.col("dataset")) == "precios_if")).filter("years_ok")
    days = F.sequence(
        F.make_date(F.col("lo_year"), F.lit(1), F.lit(1)),
        F.make_date(F.col("hi_year"), F.lit(12), F.lit(31)),
        F.expr("interval 1 day"),
    )
    d = r.select("request_id", F.explode(days).alias("day")).filter(F.weekday("day") < 5)
    return d.select("request_id", "day", weekday_key(F.col("day")).alias("key"))


def partition_plan(requests: DataFrame) -> DataFrame:
    """Requests expanded to expected partitions at each dataset's grain.

    'ambos' means both portfolio datasets. Statements take quarter closes of a
    year range, or the given months with non-quarter months marked invalid.
    Malformed or reversed requests give one invalid row with a null period.
    """
    ds = clean_dataset(F.col("dataset"))
    expanded = requests.withColumn(
        "ds",
        F.explode(
            F.when(ds == BOTH_PORTFOLIOS, F.array(*[F.lit(p) for p in PORTFOLIO_DATASETS])).otherwise(F.array(ds))
        ),
    )
    months = request_months(expanded)
    years = _year_range(months)
    lo_is_year = F.trim(F.col("lo")).rlike(r"^[0-9]{4}\z") & F.trim(F.coalesce(F.col("hi"), F.col("lo"))).rlike(r"^[0-9]{4}\z")
    month_list = F.transform(
        _months_between(F.col("lo_month"), F.col("hi_month")), lambda d: F.date_format(d, "yyyyMM")
    )
    quarters = F.filter(month_list, lambda p: F.substring(p, 5, 2).cast("int").isin(*QUARTER_MONTHS))
    year_list = F.transform(F.sequence(F.col("lo_year"), F.col("hi_year")), lambda y: y.cast("string"))
    day_list = F.transform(
        F.filter(
            F.sequence(
                F.make_date(F.col("lo_year"), F.lit(1), F.lit(1)),
                F.make_date(F.col("hi_year"), F.lit(12), F.lit(31)),
                F.expr("interval 1 day"),
            ),
            lambda d: F.weekday(d) < 5,
        ),
        lambda d: F.date_format(d, "yyyyMMdd"),
    )
    is_year_ds = F.col("ds").isin(*YEAR_ONLY_DATASETS)
    ok = F.when(is_year_ds, F.col("years_ok")).otherwise(F.col("well_formed"))
    periods = (
        F.when(F.col("ds") == "valores_cuota", year_list)
        .when(F.col("ds") == "precios_if", day_list)
        .when((F.col("ds") == "eeff") & lo_is_year, quarters)
        .otherwise(month_list)
    )
    with_periods = years.withColumn("_periods", F.when(ok, periods))
    fund = F.when(
        F.col("ds") == "valores_cuota", F.coalesce(F.upper(F.trim(F.col("fund"))), F.lit("C"))
    )
    good = with_periods.filter(ok).select(
        "request_id", F.col("ds").alias("dataset"), F.explode("_periods").alias("period"), fund.alias("fund")
    ).withColumn(
        "valid",
        F.when(
            F.col("dataset") == "eeff", F.substring("period", 5, 2).cast("int").isin(*QUARTER_MONTHS)
        ).otherwise(F.lit(True)),
    )
    bad = with_periods.filter(~ok).select(
        "request_id",
        F.col("ds").alias("dataset"),
        F.lit(None).cast("string").alias("period"),
        fund.alias("fund"),
        F.lit(False).alias("valid"),
    )
    return good.unionByName(bad)


def period_flags(periods: DataFrame, as_of: str = "202512") -> DataFrame:
    """Well-formed months, quarter closes and not-future flags of landed periods."""
    p = F.col("period")
    six = F.coalesce(p.rlike(r"^[0-9]{6}\z"), F.lit(False))
    valid = six & F.coalesce(F.substring(p, 5, 2).isin(*[f"{m:02d}" for m in range(1, 13)]), F.lit(False))
    quarter = valid & F.substring(p, 5, 2).isin(*[f"{m:02d}" for m in QUARTER_MONTHS])
    return periods.select("dataset", "period").distinct().select(
        "dataset",
        "period",
        six.alias("six_digit"),
        valid.alias("valid_month"),
        quarter.alias("quarter_close"),
        (valid & (p <= F.lit(as_of))).alias("not_future"),
    )


# Reference SQL (DuckDB) for the spines and the period flags.
_REQUEST_BOUNDS_SQL = """
  SELECT request_id,
    CASE WHEN regexp_full_match(lo, '[0-9]{4}') THEN make_date(TRY_CAST(lo AS INT), 1, 1)
         WHEN regexp_full_match(lo, '[0-9]{4}(0[1-9]|1[0-2])')
         THEN make_date(TRY_CAST(substr(lo, 1, 4) AS INT), TRY_CAST(substr(lo, 5, 2) AS INT), 1) END AS lo_m,
    CASE WHEN regexp_full_match(hi, '[0-9]{4}') THEN make_date(TRY_CAST(hi AS INT), 12, 1)
         WHEN regexp_full_match(hi, '[0-9]{4}(0[1-9]|1[0-2])')
         THEN make_date(TRY_CAST(substr(hi, 1, 4) AS INT), TRY_CAST(substr(hi, 5, 2) AS INT), 1) END AS hi_m
  FROM (SELECT request_id, trim(lo) AS lo, trim(coalesce(hi, lo)) AS hi FROM period_requests
        WHERE lower(trim(dataset)) NOT IN ('valores_cuota', 'precios_if'))
"""

REQUEST_MONTHS_SQL = f"""
WITH b AS ({_REQUEST_BOUNDS_SQL})
SELECT request_id, strftime(m, '%Y%m') AS period
FROM b, LATERAL (SELECT unnest(generate_series(lo_m, hi_m, INTERVAL 1 MONTH)) AS m)
WHERE lo_m IS NOT NULL AND hi_m IS NOT NULL AND lo_m <= hi_m
"""

REQUEST_WEEKDAYS_SQL = """
WITH y AS (
  SELECT request_id, TRY_CAST(lo AS INT) AS ly, TRY_CAST(hi AS INT) AS hy
  FROM (SELECT request_id, trim(lo) AS lo, trim(coalesce(hi, lo)) AS hi FROM period_requests
        WHERE lower(trim(dataset)) = 'precios_if')
  WHERE regexp_full_match(lo, '[0-9]{4}') AND regexp_full_match(hi, '[0-9]{4}')
)
SELECT request_id, CAST(d AS DATE) AS day,
  strftime(d, '%Y') || '/' || ['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic'][month(d)]
  || '/p' || strftime(d, '%Y%m%d') || '.zip' AS key
FROM y, LATERAL (SELECT unnest(generate_series(make_date(ly, 1, 1), make_date(hy, 12, 31), INTERVAL 1 DAY)) AS d)
WHERE ly <= hy AND isodow(d) <= 5
"""

LANDED_PERIOD_FLAGS_SQL = """
SELECT dataset, period, six AS six_digit, vm AS valid_month,
  vm AND substr(period, 5, 2) IN ('03', '06', '09', '12') AS quarter_close,
  vm AND period <= '202512' AS not_future
FROM (
  SELECT DISTINCT dataset, period,
    coalesce(regexp_full_match(period, '[0-9]{6}'), false) AS six,
    coalesce(regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])'), false) AS vm
  FROM payloads
)
"""

REQUEST_QUARTERS_SQL = f"""
SELECT request_id, period FROM ({REQUEST_MONTHS_SQL})
WHERE substr(period, 5, 2) IN ('03', '06', '09', '12')
"""
