"""Tables inside stored archive members: daily instrument prices and monthly balance forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regstats.functions.numbers import locale_number

PRICE_HEADER = "NEMOTECNICO;TIPO;PRECIO;TASA;FECHA"
BALANCE_HEADER = "CODIGO;ADMINISTRADORA;FONDO;CUENTA;MONTO"


def _lines(members: DataFrame, text: Column, header: str) -> DataFrame:
    """The lines below the header of members that start with it: 1-based ``line_no``, ``line`` and its fields ``f``."""
    lines = members.select("period", "member", F.split(text, "\r?\n").alias("lines")).where(F.get("lines", F.lit(0)) == header)
    each = lines.select("period", "member", F.posexplode("lines").alias("at", "line")).where("at > 0")
    return each.withColumns({"line_no": F.col("at") + 1, "f": F.split("line", ";")})


def _field(i: int) -> Column:
    return F.nullif(F.trim(F.get("f", F.lit(i))), F.lit(""))


def price_lines(members: DataFrame) -> DataFrame:
    """Every line of the price members, typed, with the ``reason`` why it is no price (else null)."""
    lines = _lines(members, F.decode("data", "ISO-8859-1"), PRICE_HEADER).where(F.col("line").rlike(r"\S"))
    written = F.col("day_text").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    typed = lines.select(
        "period", "member", "line_no", _field(0).alias("instrument"), _field(1).alias("kind"), _field(4).alias("day_text"),
        locale_number(F.get("f", F.lit(2))).alias("price"), locale_number(F.get("f", F.lit(3))).alias("rate"), "line", F.size("f").alias("fields"),
    ).withColumn("day", F.when(written, F.try_to_date("day_text", "dd/MM/yyyy")))
    reason = F.when(F.col("fields") != 5, "fields").when(F.col("instrument").isNull(), "no_instrument").when(F.col("day").isNull(), "no_date")
    return typed.withColumn("reason", reason)


def stored_prices(members: DataFrame, path: str) -> DataFrame:
    """One row per price line, written by year and read back; other lines are stored with their reason.

    Both come from one pass over the members. See :func:`rejected_lines`.
    """
    lines = price_lines(members).withColumns({"rejected": F.col("reason").isNotNull(), "year": F.substring("period", 1, 4)})
    kept = lines.select("period", "member", "line_no", "instrument", "kind", "day", "price", "rate", F.when(F.col("rejected"), F.col("line")).alias("line"), "reason", "rejected", "year")
    by_year = kept.hint("rebalance", "rejected", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_year.partitionBy("rejected", "year").parquet(path)
    return members.sparkSession.read.schema(kept.schema).parquet(path).where("NOT rejected").drop("line", "reason", "rejected", "year")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines that :func:`stored_prices` set apart at ``path``, with their reason."""
    schema = "period string, member string, line_no int, line string, reason string, rejected boolean, year string"
    return spark.read.schema(schema).parquet(path).where("rejected").drop("rejected", "year")


def instrument_returns(prices: DataFrame) -> DataFrame:
    """Each instrument's price on each day beside its latest earlier one, and the change in percent.

    Of several prices on one day, the one of the latest archive, member and line counts.
    """
    place = F.struct("period", "member", "line_no")
    daily = prices.where("price IS NOT NULL").groupBy("instrument", "day").agg(F.max_by("price", place).alias("price"))
    series = W.partitionBy("instrument").orderBy("day")
    earlier = daily.withColumns({"prior_day": F.lag("day").over(series), "prior_price": F.lag("price").over(series)})
    return earlier.withColumn("return_pct", F.when(F.col("prior_price") > 0, 100 * (F.col("price") / F.col("prior_price") - 1)))


def balance_growth(members: DataFrame) -> DataFrame:
    """Entries and total amount by period, manager and fund, beside the total twelve months earlier.

    A period that is no month has no earlier total.
    """
    text = F.make_valid_utf8(F.col("data").cast("string"))
    entries = _lines(members, text, BALANCE_HEADER).where(F.size("f") == 5)
    totals = entries.groupBy("period", F.upper(_field(1)).alias("manager"), F.upper(_field(2)).alias("fund")).agg(
        F.count("*").alias("entries"), F.sum(locale_number(F.get("f", F.lit(4)))).alias("total")
    )
    is_month = F.col("period").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
    a_year_on = F.when(is_month, F.format_string("%06d", F.when(is_month, F.col("period")).cast("int") + 100))
    prior = totals.select(a_year_on.alias("p"), F.col("manager").alias("m"), F.col("fund").alias("f"), F.col("total").alias("prior")).where("p IS NOT NULL")
    same = (F.col("period") == F.col("p")) & F.col("manager").eqNullSafe(F.col("m")) & F.col("fund").eqNullSafe(F.col("f"))
    growth = F.when(F.col("prior") > 0, 100 * (F.col("total") / F.col("prior") - 1))
    return totals.join(prior, same, "left").select("period", "manager", "fund", "entries", "total", "prior", growth.alias("growth_pct"))
