"""The workbook reader decodes cells, sheets and row numbers and reports bad files."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa

from sitebook.plans import fleet
from sitebook.sources.store import TableStore

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx(sheets: dict[str, str], shared: list[str], styles: str = "") -> bytes:
    """A minimal workbook; sheet bodies are given as raw <sheetData> XML."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, n in enumerate(sheets, 1))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
                                       f'<sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{_PKG}">{rels}</Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_MAIN}">{styles}</styleSheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        for i, body in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        f'<worksheet xmlns="{_MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_folder_load_from_workbooks_writes_rows_and_bad_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/fleet/cost_items")
    body = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>Tyres</t></is></c>'
            '<c r="B2" t="inlineStr"><is><t>Repairs</t></is></c></row>')
    with open(f"{folder}/fleet/cost_items/lookup.xlsx", "wb") as fh:
        fh.write(_xlsx({"Sheet1": body}, ["Cost item", "Group"]))
    with open(f"{folder}/fleet/cost_items/broken.xlsx", "wb") as fh:
        fh.write(b"made-up bytes for the test, not a zip archive")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    summary = {r.layout: (r.files, r.quarantined, r.row_count)
               for r in fleet.run_workbook_folder_load(spark, folder, store).summary.collect()}
    assert summary["cost_items"] == (1, 0, 1)
    assert [r.file for r in store.read("fleet_undecodable").collect()] == \
        ["fleet/cost_items/broken.xlsx"]
    assert [tuple(r) for r in store.read("fleet_cost_items").collect()] == \
        [("fleet/cost_items/lookup.xlsx", 2, "Tyres", "Repairs")]


def _row(number: int, cells: list) -> str:
    """A row of text cells, number cells and date cells (as ``datetime.date``)."""
    out = []
    for cell in cells:
        if isinstance(cell, dt.date):
            out.append(f'<c s="1"><v>{(cell - dt.date(1899, 12, 30)).days}</v></c>')
        elif isinstance(cell, str):
            out.append(f'<c t="inlineStr"><is><t>{cell}</t></is></c>')
        else:
            out.append("<c/>" if cell is None else f"<c><v>{cell}</v></c>")
    return f'<row r="{number}">{"".join(out)}</row>'


def test_workbooks_without_rows_are_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/fleet/stock")
    with open(f"{folder}/fleet/stock/empty.xlsx", "wb") as out:
        out.write(_xlsx({"Sheet1": ""}, []))
    load = fleet.run_workbook_folder_load(spark, folder, TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert [tuple(r) for r in load.quarantine.collect()] == [("stock", "fleet/stock/empty.xlsx", "no rows")]
    stock = load.summary.where("layout = 'stock'").first()
    assert tuple(stock) == ("stock", 1, 1, 0, 0.0, None, None) and load.summary.count() == 9
