"""ZIP payloads to one row per safe member, read inside Spark tasks."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.functions.dates import epoch_micros
from regstats.sources.files import FileWriter, file_name
from regstats.sources.pages import explode_rows, spread

ZIP_DATASETS = ("precios_if", "balance_d1")
BAD_ZIP = "bad_zip"


def is_safe_member(name: str) -> bool:
    """A member may be extracted unless it is absolute or climbs out with '..'."""
    return not (name.startswith("/") or ".." in name)


def zip_member_records(content, with_bytes: bool = False):
    """Safe file members of one archive in archive order, or one 'bad_zip' record.

    Records are ``(member, size, sha256, error)``, plus the member bytes when
    ``with_bytes`` is set.
    """
    tail = (None,) if with_bytes else ()
    if content is None:
        return [(None, None, None, BAD_ZIP) + tail]
    try:
        out = []
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.is_dir() or not is_safe_member(info.filename):
                    continue
                data = zf.read(info)
                rec = (info.filename, len(data), hashlib.sha256(data).hexdigest(), None)
                out.append(rec + ((data,) if with_bytes else ()))
        return out
    except Exception:  # truncated, not a ZIP, or a member that cannot be inflated
        return [(None, None, None, BAD_ZIP) + tail]


MEMBER_FIELDS = [
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("error", T.StringType()),
]


def zip_payloads(payloads: DataFrame, datasets=ZIP_DATASETS) -> DataFrame:
    """Landed archives worth opening: status 200 with content, one row per doc_id."""
    landed = payloads.filter(
        F.col("dataset").isin(*datasets) & (F.col("status") == 200) & F.col("content").isNotNull()
    ).select("doc_id", "dataset", "period", "fetched_at", "content")
    return spread(landed).dropDuplicates(["doc_id"])


def _members(content):
    return zip_member_records(content, False)


def unzip_members(archives: DataFrame, keep=("doc_id",)) -> DataFrame:
    """One row per safe member of each archive (``keep`` columns copied)."""
    return explode_rows(archives, _members, ["content"], list(keep), MEMBER_FIELDS)


def extract_archives(archives: DataFrame, root: str, member_folder: Column, zip_path: Column | None = None) -> DataFrame:
    """Opens each archive once: its safe members become files, and rows of ``doc_id``, name, size, digest and error.

    Members go into ``member_folder`` and the archive itself to ``zip_path``, both below
    ``root``; where these are null nothing is written. A member whose name stands twice is written
    as its last occurrence.
    """
    writer = FileWriter(root)

    def extract(content, folder, path):
        if path is not None:
            writer.write(path, content)
        records = zip_member_records(content, True)
        for name, data in {r[0]: r[-1] for r in records if folder is not None and r[0] is not None}.items():
            writer.write(f"{folder}/{file_name(name)}", data)
        return [r[:-1] for r in records]

    placed = archives.select("doc_id", "content", member_folder.alias("_folder"), (F.lit(None) if zip_path is None else zip_path).cast("string").alias("_path"))
    return explode_rows(placed, extract, ["content", "_folder", "_path"], ["doc_id"], MEMBER_FIELDS)


@F.pandas_udf(T.BooleanType())
def _is_readable(contents: pd.Series) -> pd.Series:
    return contents.map(lambda c: all(error is None for _, _, _, error in zip_member_records(c))).astype("boolean")


def latest_archives(archives: DataFrame) -> DataFrame:
    """The last fetched readable archive of each dataset and period (ties: smallest ``doc_id``).

    Only periods with several archives need a look into them. An archive that stands alone
    is returned unread, and may be unreadable.
    """
    period = ["dataset", "period"]
    fetched = archives.select("doc_id", *period, "fetched_at")
    several = fetched.groupBy(*period).count().where("count > 1").select(*period)
    readable = archives.join(several, period, "left_semi").where(_is_readable("content")).select(*fetched.columns)
    order = F.struct(-epoch_micros(F.col("fetched_at")), "doc_id")
    chosen = readable.groupBy(*period).agg(F.min_by("doc_id", order).alias("doc_id")).select("doc_id")
    alone = fetched.join(several, period, "left_anti").select("doc_id")
    return archives.join(chosen.unionByName(alone), "doc_id", "left_semi")


def _last_members(content):
    """Members with their bytes, the last of each name; one record without a name for an archive that has none."""
    records = {record[0]: record for record in zip_member_records(content, True)}
    return list(records.values()) or [(None,) * 5]


def latest_archive_members(archives: DataFrame) -> DataFrame:
    """Members, with their bytes, of the last fetched readable archive of each dataset and period.

    An archive without members gives one row without a name: its period has nothing else.
    """
    fields = [*MEMBER_FIELDS, T.StructField("data", T.BinaryType())]
    members = explode_rows(latest_archives(archives), _last_members, ["content"], ["doc_id", "dataset", "period"], fields)
    return members.where("error IS NULL").select("dataset", "period", "member", "doc_id", "data")
