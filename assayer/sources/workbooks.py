"""Read a named sheet from multiple .xlsx workbooks into a single DataFrame.

Each task streams the sheet directly from storage and emits cell values as strings, which Spark then
casts. Other sheets are not read, and files are not loaded fully into memory. The format limits a
sheet to about a million rows, so a large table always spans many files.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assayer.functions.sql import quoted, quote_identifiers

_BATCH_ROWS = 5000
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")
# Dates are stored as days since 1899-12-30; the 1904 date system starts this many days later.
_DAYS_TO_1904 = 1462
# Maps Spark URI schemes to PyArrow's, for the file systems PyArrow can stream from.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, schema: str
) -> DataFrame:
    """Read ``sheet`` from every workbook under ``path``, using its first row as the header.

    Headers are matched to ``schema`` columns ignoring case, spaces and hyphens, so
    "Sub-Category" maps to ``sub_category``. A missing sheet or column fails the job. Empty and
    error cells become null. Timestamps are rounded to the second with no time zone conversion.

    On file systems that only Spark supports, each workbook is loaded in full instead of streamed.
    """
    fields = StructType.fromDDL(schema)
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="[!~]*.xlsx", recursiveFileLookup=True
    )
    can_stream = all(file.split(":")[0] in _SCHEMES for file in files.inputFiles())
    raw_df = files.select("path" if can_stream else ["path", "content"]).mapInArrow(
        partial(_read_sheets, sheet=sheet, names=fields.names),
        ", ".join(
            [
                *(f"{name} STRING" for name in quote_identifiers(fields.names)),
                "_day_shift INT",
            ]
        ),
    )
    return raw_df.selectExpr(
        *(f"{_build_cast_expr(field)} AS {quoted(field.name)}" for field in fields)
    )


def _build_cast_expr(field: StructField) -> str:
    column = quoted(field.name)
    sql_type = field.dataType.simpleString()
    if isinstance(field.dataType, DateType | TimestampNTZType | TimestampType):
        seconds_expr = f"BIGINT(floor((DOUBLE({column}) + _day_shift) * 86400 + 0.5D))"
        serial_date_expr = (
            f"TIMESTAMP_NTZ'1899-12-30' + {seconds_expr} * INTERVAL 1 SECOND"
        )
        iso_date_expr = f"CAST({column} AS TIMESTAMP_NTZ)"
        return f"CAST(IF({column} RLIKE '^[0-9]{{4}}-', {iso_date_expr}, {serial_date_expr}) AS {sql_type})"
    if isinstance(field.dataType, IntegralType):
        # Integers may be stored as 12.0 or 1.2E+3.
        return f"CAST(CAST({column} AS DECIMAL(20, 0)) AS {sql_type})"
    return f"CAST({column} AS {sql_type})"


def _read_sheets(
    files: Iterator[pa.RecordBatch], sheet: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for file in batch.to_pylist():
            with _open_workbook(**file) as source:
                yield from _read_sheet_cells(source, file["path"], sheet, names)


def _open_workbook(path: str, content: bytes | None = None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    scheme, location = path.split(":", 1)
    filesystem, fs_path = FileSystem.from_uri(
        f"{_SCHEMES[scheme]}:{quote(location, safe='/:@')}"
    )
    return filesystem.open_input_file(fs_path)


def _read_sheet_cells(
    source: BinaryIO, path: str, sheet: str, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(source) as archive:
        member, day_offset = _locate_sheet(archive, sheet, path)
        rows = _iter_sheet_rows(archive, member)
        if (header := next(filter(None, rows), None)) is None:
            return
        letters_by_header = {
            _normalize_header(title): letter for letter, title in header.items()
        }
        if missing_cols := [
            name for name in names if _normalize_header(name) not in letters_by_header
        ]:
            raise ValueError(
                f"Sheet {sheet} of {path} lacks the columns {missing_cols}"
            )
        selected_letters = [
            letters_by_header[_normalize_header(name)] for name in names
        ]
        for chunk in batched(rows, _BATCH_ROWS):
            columns = [
                pa.array([row.get(letter) for row in chunk], pa.string())
                for letter in selected_letters
            ]
            day_offsets = pa.array([day_offset] * len(chunk), pa.int32())
            yield pa.record_batch([*columns, day_offsets], [*names, "_day_shift"])


def _normalize_header(title: str) -> str:
    return re.sub(r"[\W_]+", "", title).lower()


def _locate_sheet(archive: zipfile.ZipFile, sheet: str, path: str) -> tuple[str, int]:
    """Return the sheet's archive member name and the day offset of the workbook's date system."""
    workbook_xml = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet_element = next(
        (
            e
            for e in workbook_xml.iterfind("{*}sheets/{*}sheet")
            if e.get("name") == sheet
        ),
        None,
    )
    if sheet_element is None:
        raise ValueError(f"{path} has no sheet {sheet}")
    relationship_id = next(
        value for key, value in sheet_element.items() if key.endswith("}id")
    )
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(
        e.get("Target") for e in relationships if e.get("Id") == relationship_id
    )
    uses_1904_dates = any(
        e.get("date1904") in ("1", "true")
        for e in workbook_xml.iterfind("{*}workbookPr")
    )
    return posixpath.join("xl", target).lstrip("/"), (
        _DAYS_TO_1904 if uses_1904_dates else 0
    )


def _iter_sheet_rows(archive: zipfile.ZipFile, member: str) -> Iterator[dict[str, str]]:
    """Yield each row as a dict of column letters to cell text, omitting empty and error cells."""
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_text(item, ns)
            for item, ns in _iter_elements(archive, "xl/sharedStrings.xml", "si")
        ]
    for row, ns in _iter_elements(archive, member, "row"):
        cells = {}
        column_letters = ""
        value_tag = f"{ns}v"
        for cell in row:
            column_letters = cell.get("r", "").rstrip(
                "0123456789"
            ) or _next_column_letters(column_letters)
            cell_type = cell.get("t")
            if cell_type == "inlineStr":
                text = "".join([_extract_text(item, ns) for item in cell])
            elif (text := cell.findtext(value_tag)) and cell_type == "s":
                text = shared_strings[int(text)]
            if text and cell_type != "e":
                cells[column_letters] = text
        yield cells


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream a member's ``tag`` elements with their namespace, clearing each to free memory."""
    suffix = "}" + tag
    with archive.open(member) as source:
        for _, element in ElementTree.iterparse(source):
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _extract_text(item: ElementTree.Element, ns: str) -> str:
    """Return the unescaped text of a string item, stored as plain text or rich text runs."""
    text = item.findtext(f"{ns}t") or "".join(
        t.text or "" for t in item.iterfind(f"{ns}r/{ns}t")
    )
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _next_column_letters(letters: str) -> str:
    """Return the next column's letters, for cells that have no explicit cell reference."""
    if not letters:
        return "A"
    if letters.endswith("Z"):
        return _next_column_letters(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)
