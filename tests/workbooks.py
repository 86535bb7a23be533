"""Build minimal XLSX workbooks for tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def row(row_no: int, *values: object) -> str:
    """Return the XML for a row of inline strings and numbers. A ``None`` value omits its cell."""
    cells = [
        (
            f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{column}{row_no}"><v>{value}</v></c>'
        )
        for column, value in zip("ABCDEF", values, strict=False)
        if value is not None
    ]
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from sheet names and their row XML. Worksheet parts are numbered in reverse sheet order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1), strict=True))
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{"/xl/" * (n % 2)}worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
            )
        for name, n in sheet_ids.items():
            sheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{n}.xml", sheet_xml)
    return buffer.getvalue()
