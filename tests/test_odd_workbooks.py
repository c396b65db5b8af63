"""Workbook variants that other programs write, and numbers with extreme exponents."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest

from cartonledger.functions.text import lenient_number

USUAL = "http://schemas.openxmlformats.org/"
NAMES = {"usual": (USUAL + "spreadsheetml/2006/main", USUAL + "officeDocument/2006/relationships"),
         "strict": ("http://purl.oclc.org/ooxml/spreadsheetml/main",
                    "http://purl.oclc.org/ooxml/officeDocument/relationships")}


def workbook(variant: str, sheets: str, rows: str) -> bytes:
    """A small made-up workbook with one tab."""
    main, rel = NAMES[variant]
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    link = '<Relationships xmlns="%s"><Relationship Id="r1" Type="%s" Target="%s"/></Relationships>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("_rels/.rels", link % (package, rel + "/officeDocument", "xl/workbook.xml"))
        zf.writestr("xl/_rels/workbook.xml.rels", link % (package, rel + "/worksheet", "s1.xml"))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}">{sheets}</workbook>')
        zf.writestr("xl/s1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


SHEETS = '<sheets><sheet name="Bars" sheetId="1" r:id="r1"/></sheets>'
ROWS = '<row><c><v>1</v></c><c r="D1"><v>2</v></c><c><v>3</v></c></row><row r="5"><c><v>4</v></c></row><row><c/></row>'


def test_extreme_exponents(spark):
    texts = ["1e-40000000", "1e40000000", "0e99999999999", "-5E-99999999999999", "12e1", "1e-3", "1e0000000002", "7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_number("t").alias("n")).collect()
    assert [None if r.n is None else float(r.n) for r in rows] == [0, None, 0, 0, 120, 0.001, 100, 7]
