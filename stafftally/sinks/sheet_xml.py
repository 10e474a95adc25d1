"""Spark expressions that render the parts of a formatted sheet as XML."""

from collections.abc import Mapping
from dataclasses import dataclass
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    least,
    lit,
    split,
    transform,
    zip_with,
)
from pyspark.sql.types import BooleanType, NumericType, StructType

from stafftally.functions.counting import quoted
from stafftally.sinks.xlsx import NAMESPACE

# Maximum column width allowed by the xlsx format.
MAX_COLUMN_WIDTH = 255

_TEXT_OPEN = 't="inlineStr"><is><t xml:space="preserve">'
_TEXT_CLOSE = "</t></is></c>"


@dataclass(frozen=True)
class SheetFormat:
    """Formatting options for a sheet. The header row is always bold, frozen and filterable.

    Attributes:
        headers: Mapping of column name to header text, in output order.
        frozen_columns: Number of leading columns to freeze.
        highlight: The column to highlight in red and the boolean column that triggers it.
    """

    headers: Mapping[str, str]
    frozen_columns: int = 0
    highlight: tuple[str, str] | None = None

    @property
    def letters(self) -> dict[str, str]:
        """Mapping of column name to Excel column letters."""
        return {
            name: _column_letters(number) for number, name in enumerate(self.headers, 1)
        }

    @property
    def header_range(self) -> str:
        """Absolute cell range of the header row, e.g. '$A$1:$F$1'."""
        return f"$A$1:${_column_letters(len(self.headers))}$1"


def _column_letters(column_number: int) -> str:
    quotient, remainder = divmod(column_number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def sheet_header_xml(sheet_format: SheetFormat) -> Column:
    """Render the sheet XML through the end of the header row, using the `widths` column."""
    num_frozen = sheet_format.frozen_columns
    pane_xml = (
        f'<pane xSplit="{num_frozen}" ySplit="1" topLeftCell="{_column_letters(num_frozen + 1)}2" '
        f'activePane="{"bottomRight" if num_frozen else "bottomLeft"}" state="frozen"/>'
    )
    views_xml = (
        f'<sheetViews><sheetView workbookViewId="0">{pane_xml}</sheetView></sheetViews>'
    )
    col_template = '<col min="%1$d" max="%1$d" width="%2$d" customWidth="1"/>'
    col_elements = transform(
        "widths",
        lambda width, i: format_string(
            col_template, i + 1, least(width, lit(MAX_COLUMN_WIDTH))
        ),
    )
    header_cells = "".join(
        f'<c r="{letters}1" s="1" {_TEXT_OPEN}{escape(sheet_format.headers[name])}{_TEXT_CLOSE}'
        for name, letters in sheet_format.letters.items()
    )
    return concat(
        lit(f'<worksheet xmlns="{NAMESPACE}">{views_xml}<cols>'),
        array_join(col_elements, ""),
        lit(f'</cols><sheetData><row r="1">{header_cells}</row>'),
    )


def sheet_footer_xml(sheet_format: SheetFormat) -> Column:
    """Render the sheet XML that follows the last row, using the `sheet_rows` column."""
    filter_range = sheet_format.header_range.replace("$", "")
    xml = f'</sheetData><autoFilter ref="{filter_range}"/>'
    if sheet_format.highlight:
        target_col, flag_col = (
            sheet_format.letters[name] for name in sheet_format.highlight
        )
        xml += (
            f'<conditionalFormatting sqref="{target_col}1:{target_col}%d">'
            f'<cfRule type="expression" dxfId="0" priority="1"><formula>${flag_col}1=TRUE</formula>'
            "</cfRule></conditionalFormatting>"
        )
    return format_string(xml + "</worksheet>", "sheet_rows")


def _xml_escape_sql(expr: str) -> str:
    """Build SQL that XML-escapes `expr`, also escaping text that resembles an `_xHHHH_` code."""
    expr = f"regexp_replace({expr}, '_(?=x[0-9A-Fa-f]{{4}})', '_x005F_')"
    for char in "&<>":
        expr = f"replace({expr}, '{char}', '{escape(char)}')"
    return expr


def row_xml(sheet_format: SheetFormat, schema: StructType) -> Column:
    """Render the data row at `sheet_row`. Text is written as inline strings, never as formulas."""
    cell_exprs = []
    for name in sheet_format.headers:
        data_type = schema[name].dataType
        quoted_name = quoted(name)
        if isinstance(data_type, BooleanType):
            cell_exprs.append(
                f"""concat('t="b"><v>', string(int({quoted_name})), '</v></c>')"""
            )
        elif isinstance(data_type, NumericType):
            cell_exprs.append(
                f"""concat('t="n"><v>', string({quoted_name}), '</v></c>')"""
            )
        else:
            escaped_expr = _xml_escape_sql(f"string({quoted_name})")
            cell_exprs.append(
                f"concat('{_TEXT_OPEN}', {escaped_expr}, '{_TEXT_CLOSE}')"
            )
    cells = zip_with(
        split(lit(" ".join(sheet_format.letters.values())), " "),
        F.expr(f"array({', '.join(cell_exprs)})"),
        lambda letters, body: concat(
            lit('<c r="'), letters, "sheet_row", lit('" '), body
        ),
    )
    return concat_ws("", lit('<row r="'), "sheet_row", lit('">'), cells, lit("</row>"))
