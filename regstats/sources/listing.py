"""A stored archive folder listed as a table of files, and stored panels read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.sources.files import list_files

# Both layouts in use: <dataset>/YYYY/<kind>/YYYYMM/<name>.<ext> and <dataset>/<kind>/YYYY/YYYYMM/<name>.<ext>.
_YEAR_FIRST = r"/([^/]+)/[0-9]{4}/(csv|html)/([0-9]{6})/([^/]+)\z"
_KIND_FIRST = r"/([^/]+)/(csv|html)/[0-9]{4}/([0-9]{6})/([^/]+)\z"


def scan_archive(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` as rows of (path, dataset, kind, period, name, ext, length, modified_at).

    The name is the file stem and the period its parent folder. Empty files count. Files
    outside both layouts are left out; a missing folder gives an empty table.
    """
    files = list_files(spark, root)
    year_first = F.col("path").rlike(_YEAR_FIRST)

    def part(i: int):
        return F.when(year_first, F.regexp_extract("path", _YEAR_FIRST, i)).otherwise(
            F.regexp_extract("path", _KIND_FIRST, i)
        )

    file_name = part(4)
    return files.filter(year_first | F.col("path").rlike(_KIND_FIRST)).select(
        "path",
        part(1).alias("dataset"),
        part(2).alias("kind"),
        part(3).alias("period"),
        F.regexp_extract(file_name, r"^(.*)\.[^.]*\z", 1).alias("name"),
        F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1)).alias("ext"),
        "length",
        "modified_at",
    )


def stored_table_names(files: DataFrame) -> DataFrame:
    """Stored CSV tables of each dataset and month: how many files hold a name, and how many of them are empty."""
    tables = files.where((F.col("kind") == "csv") & (F.col("ext") == "csv"))
    return tables.groupBy("dataset", "period", "name").agg(
        F.count("*").alias("files"), F.count_if(F.col("length") == 0).alias("empty_files")
    )


PANEL_CSV_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("agent", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("period", T.StringType()),
    ]
)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """A long panel stored as CSV with a header, partitioned by period, typed on read."""
    return spark.read.schema(PANEL_CSV_SCHEMA).option("header", True).csv(path)
