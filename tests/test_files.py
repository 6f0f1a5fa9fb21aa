"""Files written by tasks and listed again, empty ones included."""

from __future__ import annotations

import os

import pytest

from regstats.sources.files import FileWriter, file_name, list_files, write_files
from regstats.sources.listing import scan_archive, stored_table_names


def test_files_are_written_whole_and_listed(spark, scratch):
    root = os.path.join(scratch, "new folder")
    rows = [("a/2020/csv/202001/One.csv", b"x,y"), ("a/csv/2020/202001/One.csv", b""), ("a/csv/2020/202001/two.csv", None),
            ("a/2020/html/202001/One.html", b"<p>"), ("loose.csv", b""), ("deep/b/2021/csv/202112/_z.csv", b"1")]
    frame = spark.createDataFrame(rows, "path string, content binary")
    assert write_files(frame, root) == write_files(frame, root) == 6  # a second run replaces the same files
    got = {(r["path"][len(root) + 1 :], r["length"]) for r in list_files(spark, root).collect()}
    assert got == {(path, len(content or b"")) for path, content in rows}
    names = {tuple(r) for r in stored_table_names(scan_archive(spark, root)).collect()}
    assert names == {("a", "202001", "One", 2, 1), ("a", "202001", "two", 1, 1), ("b", "202112", "_z", 1, 0)}


def test_missing_and_empty_folders_have_no_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty", "inner"))
    assert list_files(spark, os.path.join(scratch, "nowhere")).count() == 0
    assert list_files(spark, os.path.join(scratch, "empty")).count() == 0


@pytest.mark.parametrize("text", ["", ".", "..", "a/b", "a%2Fb", "ñ", "x.part", "n" * 300, "n" * 301, "nul\0"])
def test_every_text_makes_a_file_name(scratch, text):
    others = [file_name(t) for t in ("", ".", "..", "a/b", "a%2Fb", "n" * 300, "n" * 301) if t != text]
    name = file_name(text)
    assert name not in others and "/" not in name
    FileWriter(scratch).write(name, b"kept")
    with open(os.path.join(scratch, name), "rb") as file:
        assert file.read() == b"kept"


def test_a_failed_write_leaves_no_file(scratch):
    writer = FileWriter(scratch)
    writer.write("f", b"old")
    with pytest.raises(TypeError):
        writer.write("f", 5)
    with open(os.path.join(scratch, "f"), "rb") as file:
        assert file.read() == b"old"
