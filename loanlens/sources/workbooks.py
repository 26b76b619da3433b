"""Scanning a folder of spreadsheet workbooks (.xlsx) into one flat table.

Spark has no spreadsheet source, so workbooks are read as binary files and
each one is parsed in a Python task: the first sheet, header in row 1, with
the workbook's file name and the sheet row number kept on every row. Values
come out as text and are cast to the declared schema on the JVM side.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % NS["m"]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get("{%s}id" % NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(_M + "t")) for si in root.findall("m:si", NS)]


def parse_workbook(content: bytes) -> tuple[list[str], list[tuple[int, dict[int, str]]]]:
    """Header names and (row number, {column index: text}) of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    rows = []
    with z.open(_first_sheet_path(z)) as f:
        for _, el in ET.iterparse(f):
            if el.tag != _M + "row":
                continue
            r = int(el.get("r"))
            cells = {}
            for c in el.findall(_M + "c"):
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(_M + "t"))
                else:
                    v = c.find(_M + "v")
                    if v is None:
                        continue
                    text = strings[int(v.text)] if kind == "s" else v.text
                cells[_col_index(c.get("r"))] = text
            rows.append((r, cells))
            el.clear()
    if not rows:
        return [], []
    header = rows[0][1]
    names = [header.get(i) for i in range(max(header) + 1)] if header else []
    return names, rows[1:]


def scan_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every .xlsx in ``folder``: first sheet, header in row 1, typed by ``schema``.

    ``source_file`` (file name) and ``source_row`` (sheet row, header = 1) are
    filled from the workbook; a cell that cannot be cast becomes NULL.
    """
    from loanlens.session import ship_package

    ship_package(spark)
    columns = [f.name for f in schema.fields if f.name not in ("source_file", "source_row")]
    out_schema = ", ".join([f"`{c}` string" for c in columns] + ["source_file string", "source_row int"])

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                names, rows = parse_workbook(bytes(content))
                pos = {n: i for i, n in enumerate(names) if n is not None}
                name = path.rsplit("/", 1)[-1]
                for r, cells in rows:
                    rec = {c: cells.get(pos[c]) if c in pos else None for c in columns}
                    rec["source_file"], rec["source_row"] = name, r
                    out.append(rec)
            if out:
                yield pd.DataFrame(out, columns=columns + ["source_file", "source_row"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    text = files.select("path", "content").mapInPandas(parse, out_schema)
    typed = []
    for f in schema.fields:
        if f.name in ("source_file", "source_row"):
            typed.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            typed.append(F.col(f"`{f.name}`").alias(f.name))
        else:
            typed.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return text.select(*typed)
