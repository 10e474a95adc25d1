"""Decodes xlsx files into rows of cell text, in parallel on the executors.

This is the only step of workbook ingestion that runs in Python. Null handling, casting, validation
and rejection are Spark expressions in `stafftally.sources.workbooks`.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from functools import cache
from itertools import islice
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stafftally.files import read_file, register_module_by_value

# Cell type codes used in `kinds`. NUMBER_1904 marks numbers in files using the 1904 date system.
TEXT = "t"
NUMBER = "n"
NUMBER_1904 = "m"
BOOLEAN = "b"
ABSENT = "-"

_SHEET_OUTLINE_TYPE = pa.struct(
    {
        "name": pa.string(),
        "headers": pa.list_(pa.string()),
        "frozen_columns": pa.int32(),
        "filter_range": pa.string(),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.string(),
        "sheets": pa.list_(_SHEET_OUTLINE_TYPE),
        "error": pa.string(),
    }
)
_INPUT_COLUMNS = ("file_bytes", "file_path", "header_row", "wanted")
_BATCH_ROWS = 10_000
_MAX_COLUMNS = 16_384
_MISSING_CELL = (None, ABSENT)
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _iter_child_elements(
    stream: IO[bytes], parent_path: str, document: Element
) -> Iterator[Element]:
    """Stream the children of the element at `parent_path`; add the remaining XML to `document`."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("top", {})
    parser = ElementTree.XMLParser(target=builder)
    chunk_bytes = 2**10
    parent = None
    while chunk := stream.read(chunk_bytes):
        parser.feed(chunk)
        chunk_bytes = min(4 * chunk_bytes, 2**15)
        parent = root.find(parent_path) if parent is None else parent
        if parent is not None:
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    document.extend(root)
    yield from root.iterfind(f"{parent_path}/*")


def _normalize_number_text(raw_text: str) -> str:
    """Normalize integers such as 7, 7.0 or 7E0 to plain digits; leave other numbers unchanged."""
    if raw_text.isdigit():
        return raw_text
    number = Decimal(raw_text)
    is_integer = (
        number.is_finite()
        and number.adjusted() < 309
        and number == number.to_integral()
    )
    return str(int(number)) if is_integer else raw_text


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"bad column {letters!r}")
    return number


class _Workbook:
    """An xlsx reader. Sheets are streamed; only the shared strings are cached in memory."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = self._targets("", "/officeDocument").values()
        workbook_xml = ElementTree.fromstring(self._archive.read(workbook_part))
        sheet_parts = self._targets(workbook_part, "/worksheet")
        self.sheets = {
            sheet.get("name"): sheet_parts[rel_id]
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id") and rel_id in sheet_parts
        }
        uses_1904_dates = any(
            p.get("date1904") in ("1", "true")
            for p in workbook_xml.iterfind("{*}workbookPr")
        )
        self._number_kind = NUMBER_1904 if uses_1904_dates else NUMBER
        namespace = workbook_xml.tag.removesuffix("workbook")
        self._value_tag, self._text_tag, self._run_tag = (
            namespace + tag for tag in "vtr"
        )
        self._column_number = cache(_column_number)
        self._strings = []
        self._unread_strings = (
            self._text(item)
            for part in self._targets(workbook_part, "/sharedStrings").values()
            for item in _iter_child_elements(
                self._archive.open(part), "{*}sst", Element("unused")
            )
        )

    def _targets(self, part: str, rel_type: str) -> dict[str, str]:
        """Return the target paths of `part`'s relationships of type `rel_type`, keyed by id."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/", folder, rel.get("Target"))
            )[1:]
            for rel in ElementTree.fromstring(rels_xml)
            if rel.get("Type").endswith(rel_type)
        }

    def _text(self, item: Element) -> str:
        """Return a string item's text, concatenating rich text runs and ignoring phonetic hints."""
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        if "_x" not in text:
            return text
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _shared_string(self, index: int) -> str:
        if index >= len(self._strings):
            self._strings += islice(
                self._unread_strings, index + 1 - len(self._strings)
            )
        return self._strings[index]

    def _cell(self, cell: Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self._value_tag)
        if not value:
            is_inline = cell_type == "inlineStr" and len(cell)
            return (self._text(cell[-1]), TEXT) if is_inline else _MISSING_CELL
        if cell_type == "n":
            return _normalize_number_text(value), self._number_kind
        if cell_type == "b":
            return str(value in ("1", "true")), BOOLEAN
        return self._shared_string(int(value)) if cell_type == "s" else value, TEXT

    def rows(self, outline: dict) -> Iterator[tuple[int, Element]]:
        """Yield a sheet's (row number, element) pairs, then add its view settings to `outline`."""
        row_no, sheet_xml = 0, Element("sheet")
        for row in _iter_child_elements(
            self._archive.open(self.sheets[outline["name"]]),
            "*/{*}sheetData",
            sheet_xml,
        ):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"bad row number {row_no}")
            yield row_no, row
        for pane in sheet_xml.iterfind(".//{*}pane[@state='frozen']"):
            outline["frozen_columns"] = int(float(pane.get("xSplit", 0))) % _MAX_COLUMNS
        for auto_filter in sheet_xml.iterfind("*/{*}autoFilter"):
            outline["filter_range"] = auto_filter.get("ref")

    def cells(self, row: Element, columns: Sequence[int] | None) -> list[tuple]:
        """Return (text, kind) for each of `columns`, defaulting to all up to the row's last cell."""
        cells_by_column, column = {}, 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            column = self._column_number(letters) if letters else column + 1
            cells_by_column[column] = cell
        if columns is None:
            columns = range(1, max(cells_by_column, default=0) + 1)
        return [
            (
                self._cell(cells_by_column[column])
                if column in cells_by_column
                else _MISSING_CELL
            )
            for column in columns
        ]


def _iter_sheet_rows(
    workbook: _Workbook,
    outline: dict,
    header_row: int,
    required_headers: Sequence[str] | None,
    with_rows: bool,
) -> Iterator[tuple]:
    """Yield the data rows below the header, or nothing if a required header is missing."""
    columns = None
    for row_no, row in workbook.rows(outline):
        if row_no == header_row:
            headers = [
                text if kind == TEXT else None
                for text, kind in workbook.cells(row, None)
            ]
            outline["headers"] = headers
            if required_headers and set(required_headers) <= set(headers):
                columns = [headers.index(header) + 1 for header in required_headers]
        elif row_no > header_row:
            if not with_rows or (required_headers and columns is None):
                return
            cells = workbook.cells(row, columns)
            kinds = "".join(kind for _, kind in cells)
            yield outline["name"], row_no, [
                text for text, _ in cells
            ], kinds, None, None


def _iter_file_rows(
    content: bytes,
    header_row: int,
    required_sheets: Mapping[str, Sequence[str]],
    with_rows: bool,
) -> Iterator[tuple]:
    """Yield a file's sheet rows, followed by a summary row.

    Parse errors are captured in the summary so that one bad file does not fail the task.
    """
    outlines = []
    try:
        workbook = _Workbook(content)
        for name in workbook.sheets:
            if name in required_sheets or not required_sheets:
                outlines.append({"name": name, "headers": []})
                yield from _iter_sheet_rows(
                    workbook,
                    outlines[-1],
                    header_row,
                    required_sheets.get(name),
                    with_rows,
                )
    except MemoryError:
        raise
    except Exception as error:
        yield None, None, None, None, None, f"{type(error).__name__}: {error}"
    else:
        yield None, None, None, None, outlines, None


def decode_workbooks(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode each file into its sheet rows and one summary row. Supports streaming DataFrames.

    Args:
        files: A DataFrame with file_bytes or a qualified file_path, header_row, and optionally
            `wanted`, a map from sheet name to required headers. Without `wanted`, all sheets and
            columns are read. Other columns are passed through.
        with_rows: If False, stop at each sheet's header and return only the summary rows.

    Returns:
        Sheet rows have sheet_name, sheet_row, `cells` in required header order, and `kinds` with
        one type code per cell. Summary rows have a null sheet_row and either `sheets` (name,
        headers by position, frozen_columns, filter_range) or an `error` if decoding failed.
    """
    passthrough_fields = [
        field for field in files.schema if field.name not in _INPUT_COLUMNS
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def iter_decoded_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for index in range(batch.num_rows):
            file = batch.slice(index, 1).drop_columns(passthrough_names).to_pylist()[0]
            required_sheets = dict(file.get("wanted") or ())
            content = (
                file["file_bytes"]
                if "file_bytes" in file
                else read_file(file["file_path"])
            )
            for row in _iter_file_rows(
                content, file["header_row"], required_sheets, with_rows
            ):
                yield index, *row

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_decoded_rows(batch)
            while chunk := list(islice(rows, _BATCH_ROWS)):
                file_indices, *values = zip(*chunk, strict=True)
                passthrough = [
                    batch[name].take(pa.array(file_indices))
                    for name in passthrough_names
                ]
                decoded = list(map(pa.array, values, _DECODED_SCHEMA.types))
                yield pa.record_batch(
                    passthrough + decoded,
                    names=passthrough_names + _DECODED_SCHEMA.names,
                )

    return files.mapInArrow(
        decode_batches,
        StructType(passthrough_fields + from_arrow_schema(_DECODED_SCHEMA).fields),
    )


register_module_by_value(__name__)
