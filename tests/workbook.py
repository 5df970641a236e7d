"""A minimal workbook writer for tests."""

import io
import zipfile
from xml.sax.saxutils import escape


def tiny_workbook(header, rows, date_columns=(), from_1904=False):
    """Bytes of a workbook; numbers in ``date_columns`` get a date style."""
    def cell(ref, v):
        if isinstance(v, (int, float)):
            style = ' s="1"' if header[ord(ref[0]) - 65] in date_columns else ""
            return f'<c r="{ref}"{style}><v>{v}</v></c>'
        return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'

    strings = sorted({v for r in [header, *rows] for v in r if isinstance(v, str)})
    body = "".join(
        f'<row r="{i}">' + "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate([header, *rows], 1))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts><numFmt numFmtId="170" formatCode="[Red]dd/mm/yyyy\\ hh:mm"/></numFmts>'
                                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()
