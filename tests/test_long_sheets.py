"""Tests for chunked parsing of worksheets that are too large for a single task."""

import io
import tracemalloc
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from plantseries.sources.workbooks import (
    read_sheet_cells,
    unpack_workbooks,
    iter_workbook_parts,
)
from plantseries.storage.scratch import materialize
from tests.builders import at, make_df, collect_sorted_rows, workbook


def make_numbered_rows_xml(n_rows: int) -> str:
    return "".join(f"<row><c><v>{n}</v></c></row>" for n in range(n_rows))


def make_workbook_from_sheet_bytes(content: bytes) -> bytes:
    """Build a single-sheet workbook using the given bytes verbatim as the sheet XML."""
    buffer = io.BytesIO(workbook({"Long": ""}, without="worksheets/sheet1.xml"))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("xl/worksheets/sheet1.xml", content)
    return buffer.getvalue()


def extract_row_texts(workbook_bytes: bytes, part_chars: int) -> list[tuple[int, str]]:
    return [
        (row_no, "".join(row.itertext()))
        for part in iter_workbook_parts(workbook_bytes, part_chars)
        for row_no, row in enumerate(
            ElementTree.fromstring(part["xml"]).iterfind("{*}sheetData/*"),
            part["first_item"],
        )
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16"])
@pytest.mark.parametrize("n_rows", [0, 1, 9])
def test_handles_chunk_boundaries_inside_xml_tags_comments_and_text(encoding, n_rows):
    non_element_markup = (
        "<![CDATA[<x:row></x:sheetData>]]><!-- <x:row> --><?note <x:row> ?>"
    )
    rows = "".join(
        f'<x:row\nspans="1:2">é𝛑{n}{non_element_markup}</x:row>' for n in range(n_rows)
    )
    data = f"<x:sheetData>{rows}</x:sheetData>" if rows else "<x:sheetData />"
    anchors = "<x:controls>" + "<row>7</row>" * 9 + "</x:controls>"
    sheet = f'<x:worksheet xmlns:x="urn:main"><x:cols/>{data}{anchors}</x:worksheet>'
    workbook_bytes = make_workbook_from_sheet_bytes(
        f'<?xml version="1.0" encoding="{encoding}"?><!-- <a> -->{sheet}'.encode(
            encoding
        )
    )
    for part_chars in range(1, 300):
        assert extract_row_texts(workbook_bytes, part_chars) == [
            (n, f"é𝛑{n}<x:row></x:sheetData>") for n in range(n_rows)
        ]


def test_trailing_malformed_xml_rejects_entire_workbook():
    # The unclosed row is synthetic test data.
    workbook_bytes = workbook(
        {
            "Sound": make_numbered_rows_xml(50),
            "Broken": make_numbered_rows_xml(60_000) + "<row>",
        }
    )
    assert list(iter_workbook_parts(workbook_bytes, 100)) == [
        {"reason": "malformed_xml"}
    ]


def test_unpacking_peak_memory_does_not_grow_with_sheet_size():
    def measure_peak_bytes(n_rows: int) -> int:
        workbook_bytes = workbook(
            {"Long": f"<row><c><v>{'7' * 4000}</v></c></row>" * n_rows}
        )
        tracemalloc.start()
        try:
            assert (
                sum(
                    part["xml"].count("<row>")
                    for part in iter_workbook_parts(workbook_bytes)
                )
                == n_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(16_000) < 1.2 * measure_peak_bytes(2000) < 16 << 20


def test_million_row_sheet_is_parsed_across_multiple_tasks(spark):
    workbook_df = make_df(
        spark,
        "draft_workbooks",
        [(1, "long.xlsx", at(0), workbook({"Long": make_numbered_rows_xml(10**6)}))],
    )
    cells = read_sheet_cells(materialize(unpack_workbooks(workbook_df))).withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = [
        "count(*)",
        "count_if(cell_text = string(row_no) and col_no = 0)",
        "sum(row_no)",
    ]
    _, partition_sizes, match_counts, row_sums = zip(
        *collect_sorted_rows(cells.groupBy("task").agg(*map(F.expr, agg_exprs)))
    )
    assert (sum(partition_sizes), sum(match_counts), sum(row_sums)) == (
        10**6,
        10**6,
        sum(range(10**6)),
    )
    assert max(partition_sizes) < 300_000
