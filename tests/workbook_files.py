"""Build and read xlsx files independently of the library under test to avoid masking its bugs."""

import io
import re
import zipfile
from collections import defaultdict
from xml.dom import minidom
from xml.sax.saxutils import escape

from stafftally import STANDARD_MODULES
from stafftally.sources.sheets import required_sheet_tables

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _relationships_xml(targets) -> str:
    relationships = "".join(
        f'<Relationship Id="link{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def _cell(address: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _rows_xml(rows) -> str:
    return "".join(
        f'<row r="{r}">{"".join(_cell(chr(65 + c) + str(r), v) for c, v in enumerate(row))}</row>'
        for r, row in enumerate(rows, 1)
    )


def build_workbook(
    sheets: dict, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an xlsx file from a mapping of sheet name to a list of rows or raw row XML."""
    parts = {
        name: f"worksheets/s{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="link{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [("worksheet", part) for part in parts.values()] + [
        ("sharedStrings", "/xl/sst.xml")
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", _relationships_xml([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", _relationships_xml(targets))
        archive.writestr(
            "xl/sst.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f"{properties}<sheets>{sheet_entries}</sheets></workbook>",
        )
        for name, rows in sheets.items():
            rows_xml = rows if isinstance(rows, str) else _rows_xml(rows)
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{parts[name]}", sheet_xml)
    return buffer.getvalue()


def build_workbook_set(rows_by_sheet: dict | None = None) -> list[tuple[str, bytes]]:
    """Build a tenant's eight workbooks as (file name, content) pairs.

    `rows_by_sheet` populates the staff, user and program sheets.
    """
    sheets_by_file = defaultdict(dict)
    for sheet in (
        sheet
        for table in required_sheet_tables(STANDARD_MODULES)
        for sheet in table.sheets
    ):
        rows = [] if sheet.module_no else (rows_by_sheet or {}).get(sheet.name, [])
        sheets_by_file[sheet.file_name][sheet.name] = [sheet.headers, *rows]
    return [(name, build_workbook(sheets)) for name, sheets in sheets_by_file.items()]


def get_xml_elements(content: bytes, part: str, tag: str) -> list:
    """Return the XML elements matching `tag` in one part of an xlsx archive."""
    xml = zipfile.ZipFile(io.BytesIO(content)).read(part)
    return minidom.parseString(xml).getElementsByTagName(tag)


def _text(element, tag: str) -> str:
    text = "".join(
        child.data
        for node in element.getElementsByTagName(tag)
        for child in node.childNodes
    )
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def read_workbook(content: bytes) -> dict | None:
    """Return cell values keyed by sheet name, row number and column number.

    Return None if the content is not a ZIP archive.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    parts, shared_strings = {}, []
    for rel in get_xml_elements(content, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = parts[rel.getAttribute("Id")] = (
            "xl/" + rel.getAttribute("Target").split("xl/")[-1]
        )
        if rel.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [
                _text(item, "t") for item in get_xml_elements(content, part, "si")
            ]
    parsers = {
        "s": lambda value: shared_strings[int(value)],
        "b": lambda value: value == "1",
    }
    workbook = {}
    for sheet in get_xml_elements(content, "xl/workbook.xml", "sheet"):
        rows = workbook[sheet.getAttribute("name")] = {}
        for cell in get_xml_elements(content, parts[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            column_no = sum(
                (ord(letter) - 64) * 26**i for i, letter in enumerate(letters[::-1])
            )
            cell_type = cell.getAttribute("t")
            if cell_type == "inlineStr":
                value = _text(cell, "t")
            else:
                value = parsers.get(cell_type, float)(_text(cell, "v"))
            rows.setdefault(int(row_no), {})[column_no] = value
    return workbook
