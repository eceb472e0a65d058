"""Read place names from the Excel data dictionary included in a release.

Spark has no Excel data source. The workbook is a small ZIP of XML files, so a task parses it directly.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from examlake.schema import NAME_SHEET

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The sheet that lists municipalities: codes in column B, names in column C.
MUNICIPALITY_SHEET_TITLE = "MUNICÍPIOS"


def _text(element: ElementTree.Element) -> str:
    return "".join(run.text or "" for run in element.iterfind(".//{*}t"))


def _iter_sheet_rows(workbook: ZipFile, title: str) -> Iterator[dict[str, str | None]]:
    """Yield each row as a dict of column letter to cell text, or nothing if the sheet is missing."""

    def find_elements(part: str, tag: str) -> list[ElementTree.Element]:
        if part not in workbook.namelist():
            return []
        return ElementTree.fromstring(workbook.read(part)).findall(f".//{{*}}{tag}")

    sheets = {
        sheet.get("name"): sheet.attrib
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    rel_id = next(
        (value for key, value in sheets.get(title, {}).items() if key.endswith("}id")),
        None,
    )
    if rel_id is None:
        return
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        entry.get("Target") for entry in relationships if entry.get("Id") == rel_id
    )
    shared_strings = [
        _text(entry) for entry in find_elements("xl/sharedStrings.xml", "si")
    ]

    def get_cell_value(cell: ElementTree.Element) -> str | None:
        raw_value = cell.findtext("{*}v")
        return (
            shared_strings[int(raw_value)]
            if cell.get("t") == "s"
            else raw_value or _text(cell) or None
        )

    for row in find_elements(
        target[1:] if target.startswith("/") else f"xl/{target}", "row"
    ):
        yield {
            cell.get("r", "").rstrip("0123456789"): get_cell_value(cell) for cell in row
        }


def read_workbook_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the workbook's municipality sheet as `row_no`, `code_cell` and `name_cell`."""
    columns = [NAME_SHEET.order, *NAME_SHEET.fields]

    def parse_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (content for batch in batches for content in batch["content"]):
            rows = enumerate(
                _iter_sheet_rows(
                    ZipFile(io.BytesIO(content)), MUNICIPALITY_SHEET_TITLE
                ),
                start=1,
            )
            records = [
                (row_number, row.get("B"), row.get("C")) for row_number, row in rows
            ]
            yield pd.DataFrame(records, columns=columns)

    files_df = spark.read.format("binaryFile").load(str(path)).select("content")
    return files_df.mapInPandas(parse_workbooks, NAME_SHEET.ddl)
