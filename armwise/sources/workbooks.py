"""Excel workbooks as tables: the first sheet of every workbook in a folder.

Each workbook is read by one task, as clinics export small files; a folder of many
is spread over the cluster.  Columns are matched by their trimmed names, so their
order may differ between workbooks.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Day 0 of the serial day numbers that Excel stores dates as, in seconds from 1970.
_DAY_ZERO = -25569 * 86_400


def _texts(node: ElementTree.Element) -> str:
    """A string item's text: all its runs, without the phonetic hints."""
    parts = node.findall("{*}t") + node.findall("{*}r/{*}t")
    return "".join(t.text or "" for t in parts)


def _first_sheet(book: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(_REL):
            target = link.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("the workbook doesn't say where its first sheet is")


def _column_number(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference).group():
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """The rows of a workbook's first sheet: each cell's text by column number, empty cells left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_texts(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        with book.open(_first_sheet(book)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if not row.tag.endswith("}row"):
                    continue
                cells: dict[int, str] = {}
                at = -1
                for cell in row:
                    at = _column_number(cell.get("r")) if cell.get("r") else at + 1
                    value, kind = cell.findtext("{*}v"), cell.get("t")
                    if kind == "inlineStr":
                        value = _texts(cell.find("{*}is"))
                    elif kind == "s":
                        value = shared[int(value)]
                    if value:
                        cells[at] = value
                yield cells
                row.clear()


def _typed(column: str, kind) -> Column:
    text = F.col(column)
    if not isinstance(kind, TimestampType):
        return text.cast(kind)
    serial = text.try_cast("double")
    # A serial number of days holds microseconds, but only after rounding.
    from_serial = F.timestamp_micros(F.round((serial * 86_400 + _DAY_ZERO) * 1_000_000).cast("long"))
    return F.when(serial.isNotNull(), from_serial).otherwise(text.cast(kind))


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row for each row below the header of every workbook's first sheet, in the columns of `schema`.

    Header names are trimmed; other columns, and rows without any cell, are left out, and empty cells are null.  A
    workbook without one of the columns fails the job.  Whole numbers keep all digits if the workbook stores them as
    text; a date may be a serial number or ISO text.
    """
    names = schema.fieldNames()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(content)
                places = {name.strip(): at for at, name in next(rows, {}).items()}
                missing = [n for n in names if n not in places]
                if missing:
                    raise ValueError(f"{file} has no column {', '.join(missing)}")
                yield pd.DataFrame([[cells.get(places[n]) for n in names] for cells in rows if cells],
                                   columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    text = files.mapInPandas(parse, ", ".join(f"`{n}` string" for n in names))
    return text.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema])


def workbook(sheets: dict[str, Sequence[Sequence]]) -> bytes:
    """A workbook with the given rows per sheet; numbers become number cells, None an empty cell, the rest text."""
    def cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, (int, float)) and abs(value) < 2**53:
            return f"<c><v>{value!r}</v></c>"
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006"
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    number = range(1, len(sheets) + 1)
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{package}/content-types"><Default Extension="rels" ContentType='
        '"application/vnd.openxmlformats-package.relationships+xml"/><Override PartName="/xl/workbook.xml" '
        f'ContentType="{kind}.sheet.main+xml"/>' + "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i in number)
        + "</Types>",
        "_rels/.rels": f'<Relationships xmlns="{package}/relationships"><Relationship Id="r1" '
        f'Type="{office}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets>' + "".join(
            f'<sheet name="{escape(name)}" sheetId="{i}" r:id="r{i}"/>' for i, name in zip(number, sheets))
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{package}/relationships">' + "".join(
            f'<Relationship Id="r{i}" Type="{office}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in number)
        + "</Relationships>",
    }
    for i, rows in zip(number, sheets.values()):
        body = "".join("<row>" + "".join(map(cell, row)) + "</row>" for row in rows)
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, content in parts.items():
            book.writestr(name, content)
    return out.getvalue()
