"""Keyless CSV sets and workbooks, written by the test and read back. All values are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from armwise.sources import csv_lines, workbooks


def write_lines(folder, values, files):
    folder.mkdir()
    size = -(-len(values) // files)
    for i in range(files):
        lines = [v if v is not None else "" for v in values[i * size:(i + 1) * size]]
        (folder / f"part-{i:03}.csv").write_text("\n".join(["a,b", *lines]) + "\n")


@pytest.mark.parametrize("files", [1, 7])
def test_lines_are_numbered_without_gaps_over_all_files(spark, tmp_path, files):
    values = [f"{i % 5}.5," if i % 3 else f",x{i}" for i in range(900)]
    write_lines(tmp_path / "set", values, files)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # so that files are cut into pieces
    try:
        got = sorted(csv_lines.numbered_lines(spark, str(tmp_path / "set"), "a double, b string").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(r) for r in got] == [(i + 1, i % 5 + 0.5 if i % 3 else None, None if i % 3 else f"x{i}")
                                       for i in range(900)]


def test_sets_of_different_length_fail(spark, tmp_path):
    for name, n in (("one", 5), ("two", 6)):
        write_lines(tmp_path / name, ["1.0,x"] * n, 2)
    one, two = (csv_lines.numbered_lines(spark, str(tmp_path / n), "a double, b string") for n in ("one", "two"))
    with pytest.raises(ValueError, match="5, 6"):
        csv_lines.paired_by_line([one, two])


def test_the_first_sheet_of_every_workbook_is_imported(spark, tmp_path):
    serial = 45_000 + (3600 * 5 + 0.123457) / 86_400
    (tmp_path / "a.xlsx").write_bytes(workbooks.workbook({
        "Visits": [[" id ", "name", "at", "score", "other"], [2**62 + 1, "Pre  (<&> Arm 2)", "2024-03-01 05:06:07.123456", 1.5, "x"],
                   [None, " padded ", serial, None, None], []], "Notes": [["id"], [7]]}))
    (tmp_path / "b.xlsx").write_bytes(workbooks.workbook({"S": [["score", "at", "id", "name "], [3, None, 8, None]]}))
    (tmp_path / "empty.xlsx").write_bytes(workbooks.workbook({"S": [["id", "name", "at", "score"]]}))
    (tmp_path / "readme.txt").write_text("not a workbook")
    schema = StructType().add("id", "long").add("name", "string").add("at", "timestamp").add("score", "double")
    got = {r.id: tuple(r)[1:] for r in workbooks.read_workbooks(spark, str(tmp_path), schema).collect()}
    assert got == {2**62 + 1: ("Pre  (<&> Arm 2)", dt.datetime(2024, 3, 1, 5, 6, 7, 123456), 1.5),
                   None: (" padded ", dt.datetime(2023, 3, 15, 5, 0, 0, 123457), None), 8: (None, None, 3.0)}


def test_a_workbook_without_a_column_fails(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbooks.workbook({"S": [["id"], [1]]}))
    with pytest.raises(Exception, match="has no column score"):
        workbooks.read_workbooks(spark, str(tmp_path), StructType().add("id", "long").add("score", "double")).collect()


def test_shared_strings_and_cell_places_are_understood():
    import io
    import zipfile
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    old, out = zipfile.ZipFile(io.BytesIO(workbooks.workbook({"S": []}))), io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name in old.namelist():
            if "sheet1" not in name:
                book.writestr(name, old.read(name))
        book.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>one</t></si><si><r><t>t</t></r><r><t>wo</t></r></si></sst>")
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row><c r="B1" t="s"><v>1</v></c>'
                      '<c r="AA1" t="s"><v>0</v></c><c><f>1+1</f><v>2</v></c></row></sheetData></worksheet>')
    assert list(workbooks.sheet_rows(out.getvalue())) == [{1: "two", 26: "one", 27: "2"}]
