"""Plain files listed and written by tasks, on any file system that the executors can open.

Spark's own file sources leave out empty files, and its writers choose the file names. A
``root`` is an absolute path or an address such as ``s3://`` or ``hdfs://``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

_FOUND = "path string, is_folder boolean, length long, modified_at timestamp"
#: Ends the name of a file that is still being written.
_PART = ".part"
#: Longest file name, in bytes, that common file systems take.
_NAME_BYTES = 255


def _opened(found: DataFrame, root: str, whole_tree: bool) -> DataFrame:
    """Each folder replaced by what it holds; files stay."""
    files, _base = FileSystem.from_uri(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held = [row]
                if row["is_folder"]:
                    inside = files.get_file_info(FileSelector(row["path"], allow_not_found=True, recursive=whole_tree))
                    held = [{"path": f.path, "is_folder": f.type == FileType.Directory, "length": f.size, "modified_at": f.mtime} for f in inside]
                yield pa.RecordBatch.from_pylist(held, schema=batch.schema)

    return found.mapInArrow(run, _FOUND)


def list_files(spark: SparkSession, root: str, levels: int = 3) -> DataFrame:
    """``path``, ``length`` and ``modified_at`` of every file below ``root``, empty ones included.

    The first ``levels`` levels of folders are opened one after another and spread over
    tasks, which then list the trees below them side by side. A missing ``root`` has no files.
    """
    _files, base = FileSystem.from_uri(root)
    found = spark.createDataFrame([(base, True, None, None)], _FOUND)
    tasks = 4 * spark.sparkContext.defaultParallelism
    for _ in range(levels):
        found = _opened(found, root, whole_tree=False).repartition(tasks, "path")
    found = _opened(found, root, whole_tree=True).where("NOT is_folder").drop("is_folder")
    return found.where(f"path NOT LIKE '%{_PART}'")


def file_name(text: str) -> str:
    """A text as the name of one file: other texts give other names, and plain ones stay as they are."""
    name = quote(text, safe=" !#$&'()+,;=@[]{}~")
    if name in ("", ".", "..") or name.endswith(_PART):
        name += "%"
    if len(name) > _NAME_BYTES - len(_PART):
        name = f"{name[:150]}%{hashlib.sha256(text.encode()).hexdigest()}"
    return name


class FileWriter:
    """Writes whole files below ``root``. A file is there complete or not at all, so a task can run again."""

    def __init__(self, root: str):
        self.files, self.base = FileSystem.from_uri(root)

    def write(self, path: str, data: bytes) -> None:
        target = f"{self.base}/{path}"
        folder = target.rsplit("/", 1)[0]
        self.files.create_dir(folder, recursive=True)
        part = f"{folder}/{uuid4().hex}{_PART}"
        with self.files.open_output_stream(part) as out:
            out.write(data)
        self.files.move(part, target)


def write_files(rows: DataFrame, root: str) -> int:
    """Writes ``content`` at each ``path`` below ``root``; returns how many files that were."""
    writer = FileWriter(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                writer.write(path.as_py(), content.as_py() or b"")
            yield batch.select(["path"])

    return rows.select("path", "content").mapInArrow(run, "path string").count()
