"""Read Excel (.xlsx) workbooks into a DataFrame with one row per cell.

Python only streams the XML out of the ZIP archive and splits it at row boundaries, without loading a whole sheet into
memory. Spark parses the resulting parts, so a large sheet is processed in parallel.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import TextIO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantseries.operators.groups import with_row_number
from plantseries.session import repartition_for_parallelism
from plantseries.storage.files import register_pickle_by_value

register_pickle_by_value(__name__)

_PARTS_SCHEMA = "workbook_id bigint, file_name string, sheet_name string, first_item int, xml string, reason string"
_PART_CHARS = 1 << 20
_PARTS_PER_BATCH = 8
# Comments, CDATA and processing instructions, possibly truncated. In well-formed XML, any other "<" opens a tag.
_NON_ELEMENT_PATTERN = r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<\?.*?(?:\?>|\Z)"
_START_TAG_PATTERN = rf"(?s){_NON_ELEMENT_PATTERN}|<([^\s<>/!]+)"
_RICH_TEXT_TYPE = "struct<t: string, r: array<struct<t: string>>>"
_CELL_TYPE = f"struct<_r: string, _t: string, v: string, is: {_RICH_TEXT_TYPE}>"
_SHEET_SCHEMA = f"sheetData struct<row: array<struct<_r: int, c: array<{_CELL_TYPE}>>>>"
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}


def read_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's .xlsx files as a ``draft_workbooks`` table, assigning IDs in file name order."""
    # Skip names that start with a tilde, which are lock files for open workbooks.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "[^~]*.xlsx")
        .load(directory)
    )
    paths = files.select("path", F.lit(directory).alias("folder"))
    return files.join(
        with_row_number(paths, ["folder"], ["path"], "workbook_id"), "path"
    ).select(
        "workbook_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("file_bytes"),
    )


def unpack_workbooks(workbooks: DataFrame, part_chars: int = _PART_CHARS) -> DataFrame:
    """Split each workbook's sheets and shared strings into XML parts, returning one row per part.

    Each ``xml`` value is a standalone document of about ``part_chars`` characters, and ``first_item`` is the index of
    its first row or string. Shared string parts have a null ``sheet_name``.
    An invalid or incomplete workbook produces a single row with a rejection ``reason`` instead.
    """
    schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            {
                "workbook_id": workbook["workbook_id"],
                "file_name": workbook["file_name"],
                **part,
            }
            for batch in batches
            for workbook in batch.to_pylist()
            for part in iter_workbook_parts(workbook["file_bytes"], part_chars)
        )
        while records := list(islice(parts, _PARTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, schema)

    return workbooks.select("workbook_id", "file_name", "file_bytes").mapInArrow(
        unpack_batches, _PARTS_SCHEMA
    )


def iter_workbook_parts(
    content: bytes, part_chars: int = _PART_CHARS
) -> Iterator[dict]:
    """Yield one file's rows for ``unpack_workbooks``, validating the whole file first to avoid partial output."""
    if reason := _get_rejection_reason(content):
        yield {"reason": reason}
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for sheet_name, member in _iter_archive_members(archive):
            with _open_xml(archive, member) as xml:
                for first_item, part in _split_xml(
                    xml, sheet_name is not None, part_chars
                ):
                    yield {
                        "sheet_name": sheet_name,
                        "first_item": first_item,
                        "xml": part,
                    }


def read_sheet_cells(parts: DataFrame) -> DataFrame:
    """Parse the output of ``unpack_workbooks`` into non-empty cells with their zero-based position, text and kind."""
    parts = repartition_for_parallelism(
        parts, "workbook_id", "sheet_name", "first_item"
    )
    entries = F.from_xml("xml", f"si array<{_RICH_TEXT_TYPE}>", _XML_OPTIONS)["si"]
    shared_strings = (
        parts.where("sheet_name is null and xml is not null")
        .select(
            "workbook_id", "first_item", F.posexplode(entries).alias("place", "entry")
        )
        .withColumns(
            {
                "string_no": F.expr("first_item + place"),
                "shared_text": _concat_text_runs(F.col("entry")),
            }
        )
        .select("workbook_id", "string_no", "shared_text")
    )
    rows = F.from_xml("xml", _SHEET_SCHEMA, _XML_OPTIONS)["sheetData"]["row"]
    # Cells without a shared string get negative join keys that never match. Null keys would skew the join.
    string_no = F.expr("if(cell._t = 's', try_cast(cell.v as int), -1 - row_place)")
    cells = (
        parts.where("sheet_name is not null")
        .select(
            "workbook_id",
            "sheet_name",
            "first_item",
            F.posexplode(rows).alias("row_place", "row"),
        )
        .withColumn("row_place", F.col("first_item") + F.col("row_place"))
        .selectExpr(
            "* except (row)",
            "row._r as row_number",
            "posexplode(row.c) as (cell_place, cell)",
        )
        .withColumn("string_no", string_no)
        .join(shared_strings, ["workbook_id", "string_no"], "left")
    )
    cell_type = F.coalesce("cell._t", F.lit("n"))
    text = (
        F.when(cell_type == "s", F.col("shared_text"))
        .when(cell_type == "inlineStr", _concat_text_runs(F.col("cell.is")))
        .when(
            cell_type == "b",
            F.upper(F.col("cell.v").try_cast("boolean").cast("string")),
        )
        .when(cell_type != "e", F.col("cell.v"))
    )
    kind = (
        F.when(cell_type == "n", "number")
        .when(cell_type == "b", "boolean")
        .otherwise("text")
    )
    address_row = F.regexp_substr("cell._r", F.lit(r"\d+")).try_cast("int")
    return cells.select(
        "workbook_id",
        "sheet_name",
        F.coalesce(address_row - 1, F.col("row_number") - 1, "row_place").alias(
            "row_no"
        ),
        F.coalesce(
            _column_letters_to_index(F.regexp_substr("cell._r", F.lit("[A-Z]+"))),
            "cell_place",
        ).alias("col_no"),
        text.alias("cell_text"),
        kind.alias("cell_kind"),
    ).where("cell_text != ''")


def _concat_text_runs(rich_text: Column) -> Column:
    return F.concat_ws("", rich_text["t"], rich_text["r"]["t"])


def _column_letters_to_index(letters: Column) -> Column:
    """Convert up to three column letters to an index (A is 0, AA is 26). ``@`` precedes ``A``, so it pads as zero."""
    padded = F.lpad(letters, 3, "@")
    return (
        sum(
            (F.ascii(F.substring(padded, 3 - power, 1)) - ord("@")) * 26**power
            for power in range(3)
        )
        - 1
    )


def _get_rejection_reason(content: bytes) -> str | None:
    if not content:
        return "empty"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for _, member in _iter_archive_members(archive):
                parser = expat.ParserCreate()
                with _open_xml(archive, member) as xml:
                    while chunk := xml.read(_PART_CHARS):
                        parser.Parse(chunk)
                parser.Parse("", True)
    except KeyError:
        return "missing_part"
    except (ElementTree.ParseError, expat.ExpatError, UnicodeError):
        return "malformed_xml"
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        OSError,
        RuntimeError,
        ValueError,
    ):
        return "unreadable_zip"
    return None


def _iter_archive_members(archive: zipfile.ZipFile) -> Iterator[tuple[str | None, str]]:
    """Yield ``(sheet name, member path)`` for each sheet, then ``(None, member path)`` for the shared strings."""
    rels = {
        rel.get("Id"): rel.attrib
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }

    def resolve_target(rel: dict) -> str:
        return posixpath.normpath(posixpath.join("xl", rel["Target"])).lstrip("/")

    for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield attributes["name"], resolve_target(rels[attributes["id"]])
    yield from (
        (None, resolve_target(rel))
        for rel in rels.values()
        if rel["Type"].endswith("/sharedStrings")
    )


def _split_xml(
    xml: TextIO, is_sheet: bool, part_chars: int
) -> Iterator[tuple[int, str]]:
    """Split XML at row or shared string boundaries, keeping the enclosing tags in every part."""
    first_item, buffer = 0, xml.read(part_chars)
    # Grow the read size with the buffer to keep the runtime linear when one item is far larger than a part.
    while chunk := xml.read(max(part_chars, len(buffer) // 2)):
        offsets, closing_tags = _find_item_offsets(buffer, is_sheet)
        if len(offsets) > 1:
            yield first_item, buffer[: offsets[-1]] + closing_tags
            first_item = first_item + len(offsets) - 1
            buffer = buffer[: offsets[0]] + buffer[offsets[-1] :]
        buffer += chunk
    yield first_item, buffer


def _find_item_offsets(text: str, is_sheet: bool) -> tuple[list[int], str]:
    """Return the item start offsets in a document prefix, and the closing tags needed to end it between items."""
    container, item = ("sheetData", "row") if is_sheet else ("sst", "si")
    offsets, closing_tags = [], ""
    for tag in re.finditer(
        rf"(?s){_NON_ELEMENT_PATTERN}|<(/?)((?:[^\s<>/:]+:)?({container}|{item}))(\s*/|[\s>])",
        text,
    ):
        slash, qualified_name, local_name, suffix = tag.groups()
        if local_name == container:
            if slash or suffix.endswith("/"):
                break
            root = [
                tag_name
                for tag_name in re.findall(_START_TAG_PATTERN, text[: tag.start()])
                if tag_name
            ][:1]
            closing_tags = "".join(
                f"</{tag_name}>" for tag_name in (qualified_name, *root)
            )
        elif local_name == item and closing_tags and not slash:
            offsets.append(tag.start())
    return offsets, closing_tags


def _open_xml(archive: zipfile.ZipFile, member: str) -> TextIO:
    stream = archive.open(member)
    is_utf16 = stream.peek(2).startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    return io.TextIOWrapper(stream, "utf-16" if is_utf16 else "utf-8-sig", newline="")
