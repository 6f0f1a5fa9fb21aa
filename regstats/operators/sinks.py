"""Writers: raw archive, table CSVs, panels, catalogs, archive members and exports.

Every writer partitions by the keys a rerun replaces and uses dynamic partition
overwrite, so rerunning a slice of periods rewrites exactly those partitions. Spark
leaves a partition alone that gets no rows. Writers that are told which periods a run
covers empty those as well.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regstats.functions.numbers import rewrite_number_tokens
from regstats.operators.panels import grid_cells
from regstats.operators.responses import classify_responses, raw_archive_rows
from regstats.sources.archives import latest_archive_members, zip_payloads
from regstats.sources.files import write_files
from regstats.sources.tables import computed_once

BOM = "\ufeff"


def _balanced(df: DataFrame, keys: list[str]) -> DataFrame:
    """Groups rows by the partition keys for writing, letting adaptive execution split
    a key that holds far more rows than the rest (such as the current month) over
    several tasks and merge small ones."""
    return df.hint("rebalance", *keys)


def _write_partitions(df: DataFrame, path: str, keys: list[str], fmt: str, **options) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options).partitionBy(*keys).format(fmt).save(path)


def _overwrite(df: DataFrame, path: str, keys: list[str]) -> None:
    _write_partitions(_balanced(df, keys), path, keys, "parquet")


def _partition(value: str | None) -> str:
    """A partition value as Spark writes it into a path."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda m: f"%{ord(m[0]):02X}", value)


def write_covered(marked: DataFrame, path: str, keys: list[str], fmt: str = "parquet", **options) -> None:
    """Writes the rows whose ``_row`` is true, and replaces the partitions of all rows.

    The other rows only say that the run covers their partition. Which partitions are
    covered, and which get rows, is noted during the write; a stored partition that is
    covered and gets none is emptied.
    """
    spark, seen, key = marked.sparkSession, Observation(), F.struct(*keys)
    # One row of no partition: Spark drops the notes of a plan that turns out to have no rows.
    some = marked.unionByName(spark.range(1).select(F.lit(None).cast("boolean").alias("_row")), True)
    covered = F.collect_set(F.when(F.col("_row").isNotNull(), key)).alias("covered")
    noted = _balanced(some, keys).observe(seen, covered, F.collect_set(F.when(F.col("_row"), key)).alias("written"))
    _write_partitions(noted.where("_row").drop("_row"), path, keys, fmt, **options)
    sets = seen.get
    for values in {tuple(r) for r in sets["covered"]} - {tuple(r) for r in sets["written"]}:
        place = "/".join([path, *(f"{k}={_partition(v)}" for k, v in zip(keys, values))])
        try:
            spark.read.format("binaryFile").load(place)
        except AnalysisException:  # nothing is stored there
            continue
        spark.createDataFrame([], marked.drop("_row", *keys).schema).write.mode("overwrite").options(**options).format(fmt).save(place)


def _marked(rows: DataFrame, covered: DataFrame | None, key: str = "period") -> DataFrame:
    """``rows``, and one more for each period of the run."""
    marked = rows.withColumn("_row", F.lit(True))
    if covered is None:
        return marked
    return marked.unionByName(covered.select(F.col("period").alias(key)).distinct().withColumn("_row", F.lit(False)), True)


def write_raw_archive(payloads: DataFrame, path: str) -> DataFrame:
    """Keeps every landed payload's bytes by dataset and period; returns size and digest rows."""
    kept = payloads.filter(F.col("content").isNotNull()).dropDuplicates(["doc_id"])
    _overwrite(kept, path, ["dataset", "period"])
    return raw_archive_rows(payloads)


def csv_field(c: Column) -> Column:
    """A CSV field: quoted when it holds a comma, quote or line break; null is empty."""
    needs = c.rlike('[",\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def table_csv_text(grids: DataFrame) -> DataFrame:
    """One row per chosen table with its CSV text: the two header rows as written,
    then data rows with the label and numbers in plain decimal form, BOM first.
    Empty rows are kept, so row positions survive a round trip.

    A table is one page's grid, so each ordered group is bounded by one page.
    """
    cells = grid_cells(grids)
    is_header = F.col("row_idx") < F.when(F.col("n_rows") >= 2, F.lit(2)).otherwise(F.lit(1))
    normalized = rewrite_number_tokens(F.col("text"))
    numeric = normalized.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    shown = F.when(is_header | (F.col("col_idx") == 0), F.col("text")).when(numeric, normalized)
    rows = (
        cells.withColumn("field", csv_field(shown))
        .groupBy("dataset", "period", "table_name", "row_idx")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("col_idx", "field"))), lambda s: s["field"]), ",").alias("line"))
    )
    return rows.groupBy("dataset", "period", "table_name").agg(
        F.concat(
            F.lit(BOM),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row_idx", "line"))), lambda s: s["line"]), "\n"),
        ).alias("value")
    )


def write_table_csvs(grids: DataFrame, root: str) -> DataFrame:
    """Writes each table as one file, ``<dataset>/<period>/<table name>.csv`` below ``root``, and returns the texts."""
    texts = computed_once(table_csv_text(grids))
    path = F.concat_ws("/", "dataset", "period", F.concat("table_name", F.lit(".csv")))
    write_files(texts.select(path.alias("path"), F.encode("value", "UTF-8").alias("content")), root)
    return texts


def write_panel(panel: DataFrame, path: str, fmt: str = "parquet", covered: DataFrame | None = None) -> None:
    """A long panel partitioned by period; a rerun replaces only its periods.

    ``covered`` lists the periods of the run; those without rows are emptied.
    """
    write_covered(_marked(panel, covered), path, ["period"], fmt, **({"header": True} if fmt == "csv" else {}))


#: Columns of an exported fund panel, by the names that its readers expect.
EXPORT_COLUMNS = {"period": "PERIODO", "instrument": "TipoInstrumento", "fund": "fondo", "metric": "metrica", "value": "valor"}
#: Stands for null when an export is read, so that an empty text in quotes stays a text.
_NO_FIELD = "\u0000"


def export_fund_panel(panel: DataFrame, path: str, covered: DataFrame | None = None) -> None:
    """A fund panel as CSV files by month, for tools that read files; a rerun replaces only its months.

    ``covered`` lists the periods of the run; the files of those without rows are emptied.
    """
    columns = [F.col(own).alias(exported) for own, exported in EXPORT_COLUMNS.items()]
    rows = panel.select(F.col("period").alias("month"), *columns)
    write_covered(
        _marked(rows, covered, "month"), path, ["month"], "csv",
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def read_fund_panel(spark: SparkSession, path: str) -> DataFrame:
    """An exported fund panel with its own column names, every text as it was."""
    schema = ", ".join(f"{name} {'double' if name == 'valor' else 'string'}" for name in EXPORT_COLUMNS.values())
    stored = spark.read.schema(f"{schema}, month string").options(header=True, escape='"', multiLine=True, nullValue=_NO_FIELD).csv(path)
    return stored.select(*[F.col(exported).alias(own) for own, exported in EXPORT_COLUMNS.items()])


def write_catalog(catalog: DataFrame, path: str) -> None:
    """One compact JSON list per dataset, as a text file under dataset=<name>."""
    (
        _balanced(catalog.select("dataset", F.col("json").alias("value")), ["dataset"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset")
        .text(path)
    )


def read_written_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalogs that :func:`write_catalog` wrote: dataset, names in file order and the text."""
    files = spark.read.option("wholetext", True).text(path)
    return files.select(
        F.regexp_extract("_metadata.file_path", "/dataset=([^/]*)/", 1).alias("dataset"),
        F.regexp_replace("value", "\n$", "").alias("json"),
    ).select("dataset", F.from_json("json", "array<string>").alias("names"), "json")


def write_latest_members(payloads: DataFrame, path: str) -> DataFrame:
    """Stores the members of each day's or month's latest readable archive, bytes unchanged.

    Returns what is stored under ``path``, with sizes and digests. A rerun replaces all
    members of exactly the datasets and periods it covers, also where the latest archive has none.
    """
    usable = classify_responses(payloads).filter(F.col("outcome") == "ok").select("doc_id")
    members = latest_archive_members(zip_payloads(payloads).join(usable, "doc_id", "left_semi"))
    write_covered(members.withColumn("_row", F.col("member").isNotNull()), path, ["dataset", "period"])
    return payloads.sparkSession.read.schema(members.schema).parquet(path)


def member_digests(members: DataFrame) -> DataFrame:
    """Stored members with their size and SHA-256."""
    return members.select(
        "dataset", "period", "member", "doc_id", F.octet_length("data").cast("long").alias("size"), F.sha2("data", 256).alias("sha256")
    )


def write_unit_values(payloads: DataFrame, chosen: DataFrame, path: str) -> None:
    """Chosen unit-value exports, bytes unchanged, under their year."""
    content = payloads.select("doc_id", "content").dropDuplicates(["doc_id"])
    rows = chosen.join(content, "doc_id").select("year", "fund", "name", "doc_id", "content")
    _overwrite(rows, path, ["year"])


def write_quarantine(payloads: DataFrame, report: DataFrame, path: str) -> None:
    """Quarantined payloads with their reason, apart from the archive."""
    rows = report.join(payloads.dropDuplicates(["doc_id"]).drop("dataset", "period"), "doc_id")
    _overwrite(rows, path, ["reason", "dataset"])

