"""Writes xlsx files on the executors from sheet XML that Spark has rendered and sorted."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stafftally.files import replace_file, register_module_by_value

_OPEN_XML = "http://schemas.openxmlformats.org"
_RELATIONSHIP_TYPES = f"{_OPEN_XML}/officeDocument/2006/relationships"
_CONTENT_TYPES = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
NAMESPACE = f"{_OPEN_XML}/spreadsheetml/2006/main"

# The colours of a highlighted cell: light red fill, dark red font.
HIGHLIGHT_FILL = "FFC7CE"
HIGHLIGHT_FONT = "9C0006"

# Cell style 1 is the bold header, and conditional style 0 is the highlight.
_STYLES = f"""<styleSheet xmlns="{NAMESPACE}">
<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="2"><fill><patternFill patternType="none"/></fill>
<fill><patternFill patternType="gray125"/></fill></fills>
<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="0" fontId="1" fillId="0" borderId="0" xfId="0" applyFont="1"/></cellXfs>
<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>
<dxfs count="1"><dxf><font><color rgb="FF{HIGHLIGHT_FONT}"/></font>
<fill><patternFill><bgColor rgb="FF{HIGHLIGHT_FILL}"/></patternFill></fill></dxf></dxfs>
</styleSheet>"""

# Characters that XML forbids or normalizes; xlsx escapes them in the form _x001F_.
_ILLEGAL_XML_CHARS = re.compile(r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]")
_ILLEGAL_SHEET_NAME_CHARS = re.compile(r"[\x00-\x1f\U0000fffe\U0000ffff\[\]:*?/\\]")
_MAX_SHEET_NAME_LENGTH = 31
_COMPRESSION = {"compression": zipfile.ZIP_DEFLATED, "compresslevel": 3}


def sanitize_sheet_name(name: str) -> str:
    """Replace reserved characters and truncate to the xlsx limit of 31 UTF-16 code units."""
    encoded = _ILLEGAL_SHEET_NAME_CHARS.sub(" ", name).encode("utf-16-le")[
        : 2 * _MAX_SHEET_NAME_LENGTH
    ]
    return encoded.decode("utf-16-le", errors="ignore").strip("' ") or "Sheet"


def _relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    rels = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIP_TYPES}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_OPEN_XML}/package/2006/relationships">{rels}</Relationships>'


def _workbook_xml(sheets: Sequence[dict]) -> str:
    """Render workbook.xml, which lists the sheets and their autofilter ranges."""
    names = [sanitize_sheet_name(sheet["name"]) for sheet in sheets]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"the sheets of a workbook need different names, got {names}")
    sheets_xml, filters_xml = "", ""
    for i, (name, sheet) in enumerate(zip(names, sheets, strict=True)):
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i + 1}"/>'
        )
        filter_range = escape(
            "'{}'!{}".format(name.replace("'", "''"), sheet["filtered"])
        )
        filters_xml += (
            f'<definedName name="_xlnm._FilterDatabase" localSheetId="{i}" hidden="1">'
            f"{filter_range}</definedName>"
        )
    return (
        f'<workbook xmlns="{NAMESPACE}" xmlns:r="{_RELATIONSHIP_TYPES}">'
        f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets>"
        f"<definedNames>{filters_xml}</definedNames></workbook>"
    )


def _package_parts(sheets: Sequence[dict]) -> dict[str, str]:
    """Return the XML of all non-worksheet package parts, keyed by archive path."""
    parts = [
        ("worksheet", f"worksheets/sheet{n}.xml") for n in range(1, len(sheets) + 1)
    ]
    parts.append(("styles", "styles.xml"))
    overrides = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_CONTENT_TYPES}.{part_type}+xml"/>'
        for part_type, target in [("sheet.main", "workbook.xml"), *parts]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_OPEN_XML}/package/2006/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": _workbook_xml(sheets),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/styles.xml": _STYLES,
    }


def _write_archive(path: str, chunks: Iterable[tuple[dict, str]]) -> None:
    """Stream a workbook's sheets into its zip archive, keeping at most one batch in memory."""
    sheets = []
    with replace_file(path) as out, zipfile.ZipFile(
        out, "w", **_COMPRESSION
    ) as archive:
        for sheet, sheet_chunks in groupby(chunks, itemgetter(0)):
            sheets.append(sheet)
            part_path = f"xl/worksheets/sheet{len(sheets)}.xml"
            fragments = chain(
                [_XML_DECLARATION],
                map(itemgetter(1), sheet_chunks),
                [sheet["closing_xml"]],
            )
            with archive.open(part_path, "w", force_zip64=sheet["huge"]) as stream:
                for xml in fragments:
                    stream.write(
                        _ILLEGAL_XML_CHARS.sub(
                            lambda m: f"_x{ord(m[0]):04X}_", xml
                        ).encode()
                    )
        for part_path, xml in _package_parts(sheets).items():
            archive.writestr(part_path, _XML_DECLARATION + xml)


def _iter_sheet_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, str]]:
    """Yield (sheet metadata, concatenated XML) for each sheet in each batch."""
    sheet = None
    for batch in batches:
        sheet_starts = pc.indices_nonzero(batch["sheet"].is_valid()).to_pylist()
        for start, end in pairwise(sorted({0, *sheet_starts, batch.num_rows})):
            sheet = batch["sheet"][start].as_py() or sheet
            yield sheet, "".join(batch["xml"][start:end].to_pylist())


def write_xlsx_files(fragments_df: DataFrame) -> int:
    """Assemble XML fragments into xlsx files and return the number of files written.

    A file's fragments must be contiguous and sorted within one partition. Every row has `xml`.
    The first row of a sheet also has a `sheet` struct: path, number, name, `filtered` (the
    autofilter range), closing_xml and `huge` (true if the sheet may exceed 2 GB).
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(
            _iter_sheet_chunks(batches), lambda chunk: chunk[0]["path"]
        ):
            _write_archive(path, chunks)
            yield pa.record_batch({"path": [path]})

    return fragments_df.mapInArrow(write_partition, "path string").count()


register_module_by_value(__name__)
