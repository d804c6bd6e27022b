"""Parse card sheets uploaded as .xlsx files. Files are distributed across tasks and unzipped on the executors."""

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from itertools import batched, chain, starmap
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

# Zero-based column indices of the cardholder ID, aging and declared salary on a card sheet.
CARD_SHEET_POSITIONS = {"cnic": 3, "ag": 18, "mth_basic_salary": 26}

_PARSED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        "cnic": pa.string(),
        "ag": pa.int32(),
        "mth_basic_salary": pa.int64(),
        "reason": pa.string(),
        "detail": pa.string(),
    }
)

_BATCH_ROWS = 10_000

Cell = str | Decimal | None


class _MissingSheetError(Exception):
    """Raised when a readable workbook has no sheet with the requested name."""


def read_workbook_folder(
    spark: SparkSession, directory: str, sheet_name: str
) -> DataFrame:
    """Read a directory of .xlsx files as input for ``parse_workbooks``, using a hash of each path as the ID."""
    return spark.read.load(
        directory, format="binaryFile", pathGlobFilter="*.xlsx"
    ).select(
        xxhash64("path").alias("workbook_id"),
        col("path").alias("file_name"),
        lit(sheet_name).alias("sheet_name"),
        col("content").alias("file_bytes"),
    )


def parse_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse workbooks into one row per card, skipping headers. A file that fails yields one row with a ``reason``."""
    input_df = workbooks_df.select(
        "workbook_id", "file_name", "sheet_name", "file_bytes"
    )
    return input_df.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SCHEMA))


def get_loaded_cards(parsed_df: DataFrame) -> DataFrame:
    """Return the card rows from successfully parsed workbooks."""
    return parsed_df.where(col("reason").isNull()).select(
        "workbook_id", "sheet_row", *CARD_SHEET_POSITIONS
    )


def get_rejected_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks to quarantine, with reason ``unreadable`` or ``missing_tab``."""
    return parsed_df.where(col("reason").isNotNull()).select(
        "workbook_id", "file_name", "reason", "detail"
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uploads = (
            [column[row_idx].as_py() for column in batch.columns]
            for row_idx in range(batch.num_rows)
        )
        for rows in batched(
            chain.from_iterable(starmap(_parse_upload, uploads)), _BATCH_ROWS
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_PARSED_SCHEMA)


def _parse_upload(
    workbook_id: int, file_name: str, sheet_name: str, content: bytes
) -> list[tuple]:
    """Return all rows of a workbook, or a single error row if any part of it fails to parse."""
    try:
        return [
            (workbook_id, file_name, *card, None, None)
            for card in _iter_card_rows(content, sheet_name)
        ]
    except _MissingSheetError:
        rejection = ("missing_tab", sheet_name)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt archive can raise zip, zlib, XML or numeric errors, none of which should abort the load.
        rejection = ("unreadable", repr(error))
    return [(workbook_id, file_name, None, None, None, None, *rejection)]


def _iter_card_rows(content: bytes, sheet_name: str) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive, sheet_name)
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_number = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = _to_integer(row.get("r", str(row_number + 1)), bits=32)
            cells = _cells_by_position(row)
            if row_number > 1 and cells:
                cnic, aging, salary = (
                    _parse_cell_value(cells.get(idx), shared_strings)
                    for idx in CARD_SHEET_POSITIONS.values()
                )
                yield row_number, _to_identifier(cnic), _to_integer(
                    aging, bits=32
                ), _to_integer(salary, bits=64)


def _find_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Return the archive paths of the named sheet and the shared strings table, if there is one."""
    sheets = {
        sheet.get("name"): dict(sheet.attrib)
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
    }
    if sheet_name not in sheets:
        raise _MissingSheetError
    rel_id = next(
        value for key, value in sheets[sheet_name].items() if key.endswith("}id")
    )
    parts_by_id, parts_by_type = {}, {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
            "/"
        )
        parts_by_id[rel.get("Id")] = parts_by_type[
            posixpath.basename(rel.get("Type"))
        ] = member
    return parts_by_id[rel_id], parts_by_type.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream XML elements with the given tag to avoid holding a large sheet's full tree in memory."""
    suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _cells_by_position(row: ElementTree.Element) -> dict[int, ElementTree.Element]:
    """Map zero-based column indices to cells. A cell without an A1 reference follows the previous cell."""
    cells, col_number = {}, 0
    for cell in row.iterfind("{*}c"):
        ref_col_number = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            ref_col_number = ref_col_number * 26 + ord(letter) - ord("A") + 1
        col_number = ref_col_number or col_number + 1
        cells[col_number - 1] = cell
    return cells


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_cell_value(
    cell: ElementTree.Element | None, shared_strings: list[str]
) -> Cell:
    """Parse a cell as a string or finite number. Return None for missing, boolean, date and error cells."""
    if cell is None:
        return None
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    inline_string = cell.find("{*}is")
    if cell_type == "inlineStr" and inline_string is not None:
        return _extract_text(inline_string)
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    if cell_type == "n" and raw_value:
        try:
            number = Decimal(raw_value)
        except InvalidOperation:
            return None
        return number if math.isfinite(number) else None
    return raw_value if cell_type == "str" else None


def _to_identifier(value: Cell) -> str | None:
    if isinstance(value, Decimal):
        return str(int(value)) if value == int(value) else None
    return value


def _to_integer(value: Cell, bits: int) -> int | None:
    if isinstance(value, str):
        value = Decimal(value) if re.fullmatch(r"-?[0-9]+", value) else None
    limit = 2 ** (bits - 1)
    return int(value) if value is not None and -limit - 1 < value < limit else None
