"""Stored panel files compared with the pages they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regstats.functions.numbers import strip_space
from regstats.sources.csv_tables import read_panel_files

#: A file by manager of one fund and month.
PATH = r"/cartera_([^/_]+)_([0-9]{6})_long\.csv\z"
CELL = ["manager", "metric", "instrument"]


def stored_panel_check(files: DataFrame, panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Per stored file by manager: how many cells equal those of the page, differ, or stand on one side only.

    Cells match by manager, metric and instrument, and repeats by their order. A file that is
    no panel, and a month without a page, count as empty.
    """
    named = files.withColumns({"fund": F.regexp_extract("path", PATH, 1), "period": F.regexp_extract("path", PATH, 2)})
    known = funds.select("fund").unionByName(funds.sparkSession.createDataFrame([("TOTAL",)], "fund string")).distinct()
    named = named.join(known, "fund", "left_semi").select("path", "fund", "period", "content")
    place = named.drop("content")
    records = read_panel_files(named).where("value IS NOT NULL").withColumn("manager", F.upper(strip_space(F.col("manager"))))
    records = records.withColumn("k", F.row_number().over(W.partitionBy("path", *CELL).orderBy("record")))
    cells = panel.withColumn("k", F.row_number().over(W.partitionBy("period", "fund", *CELL).orderBy("col_idx", "row_idx")))
    cells = place.join(cells, ["period", "fund"])
    sides = [side.select("path", *CELL, "k", "value", F.lit(is_file).alias("is_file")) for side, is_file in ((records, True), (cells, False))]
    met = sides[0].unionByName(sides[1]).groupBy("path", *CELL, "k").agg(
        F.max(F.when(F.col("is_file"), F.col("value"))).alias("stored"), F.max(F.when(~F.col("is_file"), F.col("value"))).alias("published")
    )
    found = met.groupBy("path").agg(
        F.count_if(F.col("stored") == F.col("published")).alias("equal"),
        F.count_if(F.col("stored") != F.col("published")).alias("changed"),
        F.count_if(F.col("published").isNull()).alias("only_file"),
        F.count_if(F.col("stored").isNull()).alias("only_page"),
    )
    return place.join(found, "path", "left").fillna(0, ["equal", "changed", "only_file", "only_page"])
