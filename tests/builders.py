"""Builders for small test inputs. Times are given as minutes after ``ORIGIN``."""

from __future__ import annotations

import csv
import io
import json
import random
import zipfile
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantseries.operators.ledger import LEDGER_SCHEMA
from plantseries.operators.signals import to_signal
from plantseries.schemas import TABLES
from plantseries.sinks.reports import latest_version_path

ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)
MINUTES_PER_DAY = 24 * 60
SERVER = "srv"
BAD_VALUE = None

CHANNELS_SCHEMA = """
    profile string, plant_name string, asset_name string, tag_name string, server_name string, cod timestamp,
    tag_role string, cell_pos int, tag_order int"""


def at(minutes: float) -> datetime:
    return ORIGIN + timedelta(minutes=minutes)


@contextmanager
def configured(spark, settings):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, schema: str, rows):
    """Build a DataFrame from tuples or dicts (missing keys are null). ``schema`` is DDL or an input table name."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df, *columns) -> list:
    """Collect the given columns as sorted tuples, or scalars for a single column, with timestamps as minutes."""

    def normalize(value):
        return (
            (value - ORIGIN) / timedelta(minutes=1)
            if isinstance(value, datetime)
            else value
        )

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(map(normalize, record.values())) for record in table.to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def samples(spark, series: dict[str, list[tuple]], first_id: int = 0):
    """Build raw samples from ``(minute, value)`` or ``(minute, value, arrival minute)``, with IDs in input order."""
    points = [
        (tag, *point) for tag, tag_points in series.items() for point in tag_points
    ]
    return make_df(
        spark,
        "tag_samples",
        [
            {
                "sample_id": first_id + index,
                "server_name": SERVER,
                "tag_name": tag,
                "ts": at(minute),
                "value_text" if isinstance(value, str) else "value_num": (
                    -1.0 if value is BAD_VALUE else value
                ),
                "is_good": value is not BAD_VALUE,
                "arrived_at": at(arrival[0] if arrival else minute),
            }
            for index, (tag, minute, value, *arrival) in enumerate(points)
        ],
    )


def signal(spark, series):
    return to_signal(samples(spark, series))


def make_random_series(
    seed: int, n_series: int = 25, span: tuple[int, int] = (-40, 160)
) -> dict[str, list[tuple]]:
    """Generate sparse and dense series with duplicate timestamps, bad samples, and repeated or non-finite values."""
    rng = random.Random(seed)

    def random_value():
        edge_cases = [
            BAD_VALUE,
            BAD_VALUE,
            float("nan"),
            float("inf"),
            0.0,
            5.0,
            5.0,
            5.0,
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.5
            else round(rng.uniform(-20, 20), 2)
        )

    return {
        f"T{index}": [
            (rng.randrange(*span), random_value())
            for _ in range(rng.choice([1, 2, 4, 12, 90]))
        ]
        for index in range(n_series)
    }


def catalog(spark, *tags: str, **types: str):
    """Build a tag catalog with sequential point IDs: ``tags`` as Float64, then the explicitly typed tags."""
    point_types = dict.fromkeys(tags, "Float64") | types
    return make_df(
        spark,
        "tag_catalog",
        [
            {
                "point_id": point_id,
                "server_name": SERVER,
                "tag_name": tag,
                "point_type": point_type,
            }
            for point_id, (tag, point_type) in enumerate(point_types.items())
        ],
    )


def channels(
    spark,
    tags,
    profile="solar",
    plant="Sun One",
    asset="",
    cod: float | None = 0,
    positions=None,
):
    """Build the channels for one plant or turbine. By default, each tag gets its own column."""
    cod_ts = None if cod is None else at(cod)
    return make_df(
        spark,
        CHANNELS_SCHEMA,
        [
            (
                profile,
                plant,
                asset,
                tag,
                SERVER,
                cod_ts,
                "state" if (profile, cell_pos) == ("wind", 0) else "measure",
                cell_pos,
                tag_order,
            )
            for tag_order, (tag, cell_pos) in enumerate(
                zip(tags, positions or range(len(tags)), strict=True), start=1
            )
        ],
    )


def ledger(
    spark,
    watermarks: dict[str, float],
    profile="solar",
    plant="Sun One",
    recorded: float = 0,
):
    return make_df(
        spark,
        LEDGER_SCHEMA,
        [
            (profile, plant, tag, at(minute), at(recorded))
            for tag, minute in watermarks.items()
        ],
    )


def staged_files(spark, *files: tuple):
    """Build solar file records from ``(file_id, first minute, last minute, tags)``, staged at their first minute."""
    return make_df(
        spark,
        "staged_files",
        [
            (
                file_id,
                "solar",
                "Sun One",
                None,
                f"{file_id}.zip",
                at(first),
                last and at(last),
                tags,
                100,
                at(first),
            )
            for file_id, first, last, tags in files
        ],
    )


def receipts(spark, *attempts: tuple, first_id: int = 0):
    """Build upload receipts from ``(file_id, delivered)`` or ``(file_id, delivered, minute)``."""
    return make_df(
        spark,
        "upload_receipts",
        [
            (
                first_id + index,
                file_id,
                1,
                at(minute[0] if minute else 0),
                delivered,
                None,
            )
            for index, (file_id, delivered, *minute) in enumerate(attempts)
        ],
    )


def page(page_id: int, body, **fields) -> dict:
    """Build a landed data page. A dict body defaults to status ``Good`` and is serialized as JSON."""
    text = json.dumps({"statusCode": "Good"} | body) if isinstance(body, dict) else body
    defaults = {
        "request_id": 1,
        "server_name": SERVER,
        "endpoint": "data",
        "aggregate_name": "TimeAverage2",
    }
    return (
        defaults
        | {"page_id": page_id, "fetched_at": at(page_id), "body_text": text}
        | fields
    )


def make_data_page(page_id: int, series: dict[str, list[tuple]], **fields) -> dict:
    data = {
        tag: [{"t": at(minute).isoformat(), "v": value} for minute, value in points]
        for tag, points in series.items()
    }
    return page(page_id, {"data": data}, **fields)


def make_sheet_xml(rows: list[list]) -> str:
    """Build worksheet row XML with inline strings, omitting cells that are ``None``."""

    def render_cell(row_no, col_no, text):
        address = f"{chr(ord('A') + col_no)}{row_no}"
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'

    row_elements = [
        f'<row r="{row_no}">{"".join(render_cell(row_no, n, text) for n, text in enumerate(row) if text is not None)}</row>'
        for row_no, row in enumerate(rows, start=1)
    ]
    return "".join(row_elements)


def workbook(
    sheets: dict[str, str], shared_strings: str = "", without: str | None = None
) -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""
    members = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{member}"/>'
        for name, member in members.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="{member}" Type="x/worksheet" Target="{member}"/>'
        for member in members.values()
    )
    relationships_xml += (
        '<Relationship Id="s" Type="x/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="urn:main" xmlns:r="urn:links"><sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": f'<sst xmlns="urn:main">{shared_strings}</sst>',
    }
    for name, xml in sheets.items():
        parts[members[name]] = (
            f'<worksheet xmlns="urn:main"><sheetData>{xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            if name != without:
                archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def cells(spark, rows: list[list], sheet="Channel_Tags", workbook_id=1):
    non_null_cells = [
        (i, j, text)
        for i, row in enumerate(rows)
        for j, text in enumerate(row)
        if text is not None
    ]
    return make_df(
        spark, "sheet_cells", [(workbook_id, sheet, *cell) for cell in non_null_cells]
    )


def read_csv_file(path: Path) -> list[list[str]]:
    """Read the rows of a plain or zipped CSV file, independently of the code under test."""
    content = path.read_bytes()
    if path.suffix == ".zip":
        with zipfile.ZipFile(path) as archive:
            (member,) = archive.infolist()
            assert (member.filename, member.compress_type) == (
                f"{path.stem}.csv",
                zipfile.ZIP_DEFLATED,
            )
            content = archive.read(member)
    return list(csv.reader(io.StringIO(content.decode("utf-8"), newline="")))


def read_report(spark, report_dir: Path) -> dict[str, list[list[str]]]:
    """Read the latest report version, mapping each subdirectory to its header and rows in part-file name order."""
    version_dir = Path(
        latest_version_path(spark, str(report_dir)).removeprefix("file:")
    )
    report = {}
    for part_file in sorted(version_dir.rglob("*.csv")):
        header, *rows = read_csv_file(part_file)
        report.setdefault(
            str(part_file.parent.relative_to(version_dir)), [header]
        ).extend(rows)
    return report
