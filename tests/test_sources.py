import io
import zipfile

import pytest
from pyspark.sql import functions as F

from creditloom.operators.tables import select_columns, select_by_position
from creditloom.sources import workbooks
from creditloom.sources.delimited import COMMA, TAB
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import read_table, create_local_df
from tests.datasets import EDGE_CASE_STRINGS
from tests.helpers import settings, read_output, collect_sorted_tuples

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a synthetic XLSX workbook whose second sheet, "Cards", is stored under a non-standard part name."""
    sheets_xml = '<sheet name="Notes" r:id="a"/><sheet name="Cards" r:id="b"/>'
    rels = [
        ("a", "worksheet", "n.xml"),
        ("b", "worksheet", "/xl/tabs/cards.xml"),
        ("c", "sharedStrings", "s.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for rel_id, rel_type, part in rels
    )
    members = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{RELATIONSHIPS_NS}">{rels_xml}</Relationships>',
        "xl/tabs/cards.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/s.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_sheet_row(row_number: int, **cells: str) -> str:
    cells_xml = "".join(
        f'<c r="{column}{row_number}"{cell}</c>' for column, cell in cells.items()
    )
    return f'<row r="{row_number}">{cells_xml}</row>'


def value(raw_value: object, cell_type: str = "n") -> str:
    return f' t="{cell_type}"><v>{raw_value}</v>'


def text(content: str) -> str:
    return f' t="inlineStr"><is><t>{content}</t></is>'


def make_uploads(spark, *files):
    rows = [
        (workbook_id, "cards.xlsx", sheet_name, content)
        for workbook_id, (sheet_name, content) in enumerate(files)
    ]
    return create_local_df(
        spark,
        rows,
        "workbook_id bigint, file_name string, sheet_name string, file_bytes binary",
    )


def parse_uploads(spark, *files):
    return workbooks.parse_workbooks(make_uploads(spark, *files))


def test_workbook_cells_are_cast_by_column_position(spark):
    rows = [
        make_sheet_row(1, D=text("cnic")),
        make_sheet_row(2, D=value(0, "s"), S=value("-1.9"), AA=value("2.75E4")),
        make_sheet_row(4, D=value("4.2101E+12"), S=text("-02"), AA=text("12,500")),
        make_sheet_row(5, D=value("1.5"), S=value(2**31), AA=value(2**63 - 1)),
        make_sheet_row(6, D=text(""), S=text(" 1"), AA=text("9" * 5_000)),
        make_sheet_row(
            7, D=value(1, "b"), S=value("#N/A", "e"), AA=value("1E+999999999")
        ),
        make_sheet_row(8),
        make_sheet_row(9, A=value(1)),
        "<row><c/><c/><c/><c><v>7</v></c></row>",
    ]
    rich_text = (
        "<si><r><t>00123-</t></r><r><t>4 </t></r><rPh><t>reading aid</t></rPh></si>"
    )
    assert collect_sorted_tuples(
        workbooks.get_loaded_cards(
            parse_uploads(spark, ("Cards", make_workbook("".join(rows), rich_text)))
        )
    ) == [
        (0, 2, "00123-4 ", -1, 27_500),
        (0, 4, "4210100000000", -2, None),
        (0, 5, None, None, 2**63 - 1),
        (0, 6, "", None, None),
        (0, 7, None, None, None),
        (0, 9, None, None, None),
        (0, 10, "7", None, None),
    ]


def test_invalid_workbooks_are_rejected_without_failing_batch(spark):
    card_row = make_sheet_row(2, D=text("1"))
    valid = make_workbook(card_row)
    malformed_after_first_row = make_workbook(card_row + " " * 100_000 + "<row>")
    parsed_df = parse_uploads(
        spark,
        ("Cards", valid[:-30]),
        ("cards", valid),
        ("Cards", malformed_after_first_row),
        ("Cards", valid),
    )
    assert collect_sorted_tuples(workbooks.get_loaded_cards(parsed_df)) == [
        (3, 2, "1", None, None)
    ]
    rejected_df = workbooks.get_rejected_workbooks(parsed_df).select(
        "workbook_id", "reason"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (0, "unreadable"),
        (1, "missing_tab"),
        (2, "unreadable"),
    ]


def make_feed_line(
    last_field: str = "1", account_num: str = "007", num_fields: int = 34
) -> str:
    return "\t".join(
        [
            account_num,
            "NULL",
            '"IBG',
            " C",
            "NA",
            "",
            *["0"] * (num_fields - 7),
            last_field,
        ]
    )


@pytest.mark.parametrize("separator", [COMMA, TAB])
def test_edge_case_strings_round_trip_through_delimited_file(
    spark, tmp_path, separator
):
    strings = [*EDGE_CASE_STRINGS, "\0", "a\0b", "﻿a", '\\"', "\n", "x" * 100_000, None]
    df = create_local_df(
        spark,
        [(string, i, string) for i, string in enumerate(strings)],
        "a string, n int, b string",
    )
    assert collect_sorted_tuples(
        Outputs(spark, tmp_path).text("odd", df, separator)
    ) == collect_sorted_tuples(df)


def test_selects_columns_by_position_or_in_schema_order(spark):
    df = create_local_df(spark, [(1, 2, 3)], "a int, b int, c int")
    assert collect_sorted_tuples(
        select_by_position(df.toDF("x.y", "same", "same"), {"last": 2, "first": 0})
    ) == [(3, 1)]
    assert select_columns(df, ["c", "unknown", "a"]).columns == ["a", "c"]
    with pytest.raises(ValueError, match="unknown"):
        select_columns(df, ["c", "unknown"], strict=True)


def max_per_key(df):
    return df.groupBy("key").agg(F.max("value").alias("value"))
