"""Build small xlsx files with synthetic data for tests."""

import io
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape

from fishplate.sources.schemas import WORKBOOKS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a custom number format with a literal "d".
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;yd&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell reference attribute."""


def workbook(
    rows: list[list], sheet: str = "Sheet1", shared: bool = True, properties: str = ""
) -> bytes:
    """Build an xlsx workbook with ``rows`` in its second sheet. None omits a cell and an empty list omits a row."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, date):
            return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        runs = "".join(
            f"<r><t>{escape(run, {chr(13): '&#13;'})}</t></r>"
            for run in (value[:1], value[1:])
        )
        if not shared:
            return f't="inlineStr"><is>{runs}</is>'
        shared_strings.append(f"<si>{runs}<rPh><t>reading aid</t></rPh></si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_no: int, values: list) -> str:
        cells = [
            f'<c r="{_column_letters(i)}{row_no}" {render_cell(v)}</c>'
            for i, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if values else ""

    rows_xml = "".join(
        render_row(row_no, values) for row_no, values in enumerate(rows, 1)
    )
    rel_types = {
        "notes.xml": "worksheet",
        "/xl/data.xml": "worksheet",
        "looks.xml": "styles",
        "text.xml": "sharedStrings",
    }
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_types[target]}" Target="{target}"/>'
        for i, target in enumerate(rel_types)
    )
    sheets_xml = f'<sheets><sheet name="Notes" r:id="r0"/><sheet name="{sheet}" r:id="r1"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{rels_xml}</Relationships>',
        "notes.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>',
        "data.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "looks.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        "text.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_workbook_record(
    workbook_id: int, file_name: str, day: int, content: bytes, dataset: str = "rail"
) -> dict:
    received_at = datetime(2012, 5, day)
    return dict(
        zip(WORKBOOKS.names, (workbook_id, file_name, dataset, received_at, content))
    )


def _column_letters(col_index: int) -> str:
    return (_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )
