"""Instruments across panels: one name for labels that differ in form only, and both portfolios compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.operators.returns import round_half_even


def undamaged(label: Column) -> Column:
    """A label with one layer of double encoding undone: 'DepÃ³sitos' becomes 'Depósitos'."""
    narrow = F.when(label.rlike(r"^[\x00-\xFF]*\z"), label)
    return F.coalesce(F.try_validate_utf8(F.encode(narrow, "ISO-8859-1").cast("string")), label)


@F.pandas_udf(T.StringType())
def _folded(labels: pd.Series) -> pd.Series:
    """Labels without accents, case and spacing."""
    plain = labels.map(lambda s: "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.category(c)[0] != "M"))
    return plain.map(lambda s: " ".join(s.lower().split()))


def instrument_dictionary(labels: DataFrame) -> DataFrame:
    """One row per label of ``period`` and ``instrument``, with the name of its group and when it occurs.

    A group's name is the undamaged label that stands in the most periods (ties: the smallest).
    """
    seen = labels.where("instrument IS NOT NULL").select("period", F.col("instrument").alias("label")).distinct()
    own = seen.groupBy("label").agg(F.count("period").alias("periods"), F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    own = own.withColumn("clean", undamaged(F.col("label"))).withColumn("form", _folded("clean"))
    periods = seen.join(own.select("label", "clean", "form"), "label").groupBy("form", "clean").agg(F.count_distinct("period").alias("n"))
    names = periods.groupBy("form").agg(F.min_by("clean", F.struct(-F.col("n"), "clean")).alias("name"))
    return own.join(names, "form").select("label", "name", "periods", "first_period", "last_period")


def portfolio_reconciliation(aggregate: DataFrame, detailed: DataFrame, funds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Holdings of each fund in the aggregate portfolios beside the sum over its managers.

    Both sides have ``period``, ``fund``, ``metric``, ``instrument`` and ``value``; the
    detailed one also ``manager``. Only periods and funds that both sides have are compared.
    """
    known = funds.select("fund").unionByName(funds.sparkSession.createDataFrame([("TOTAL",)], "fund string")).distinct()
    columns = ["period", "fund", "manager", "instrument", "value"]
    sides = [side.where("metric = 'MMUSD'").join(known, "fund", "left_semi") for side in (aggregate.withColumn("manager", F.lit(None).cast("string")), detailed)]
    held = sides[0].select(*columns, F.lit(True).alias("is_aggregate")).unionByName(sides[1].select(*columns, F.lit(False).alias("is_aggregate")))
    named = held.join(dictionary.select(F.col("label").alias("instrument"), "name"), "instrument", "left")
    is_aggregate, is_total = F.col("is_aggregate"), F.col("manager").eqNullSafe("TOTAL")
    sums = named.groupBy("period", "fund", F.col("name").alias("instrument")).agg(
        F.sum(F.when(is_aggregate, F.col("value"))).alias("aggregate"),
        F.sum(F.when(~is_aggregate & ~is_total, F.col("value"))).alias("managers_sum"),
        F.sum(F.when(~is_aggregate & is_total, F.col("value"))).alias("published_total"),
    )
    both = held.groupBy("period", "fund").agg(F.count_distinct("is_aggregate").alias("sides")).where("sides = 2")
    difference = round_half_even(F.col("aggregate") - F.col("managers_sum"), 2)
    return sums.join(both.select("period", "fund"), ["period", "fund"], "left_semi").withColumn("difference", difference)
