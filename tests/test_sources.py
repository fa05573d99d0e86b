"""Tests for delimited text, workbook and database sources. All file contents are synthetic."""

import zipfile
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException
from assayer.jobs.passengers.files import read_passenger_files
from assayer.sources import workbooks
from assayer.sources.delimited import read_csv, read_headerless
from assayer.sources.literals import from_mapping
from assayer.sources.tables import read_table
from assayer.sources.workbooks import read_workbooks
from tests.support import collect_sorted_rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def write_workbook(path, rows, shared=(), properties=""):
    sheets = (
        '<sheets><sheet name="Other" r:id="a"/><sheet name="Orders" r:id="b"/></sheets>'
    )
    relationships = '<Relationship Id="a" Target="absent.xml"/><Relationship Id="b" Target="/xl/s.xml"/>'
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{properties}{sheets}</workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {MAIN_XMLNS}><si>{'</si><si>'.join(shared)}</si></sst>",
        )
        body = "".join(f"<row>{row}</row>" for row in rows)
        archive.writestr(
            "xl/s.xml",
            f"<worksheet {MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>",
        )


def inline_string_cells(*texts):
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)


def test_read_csv_handles_multiple_null_tokens_and_doubled_quotes(spark, tmp_path):
    lines = ["id;big;x;a.b;none", '1;3000000000;1.5;" a;""b""\nc";', "NA;-1;2;?;NA", ""]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path), ";", na_values=("", "NA", "?"), multiline=True)
    assert [data_type for _, data_type in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (None, -1, 2, None, None),
        (1, 3 * 10**9, 1.5, ' a;"b"\nc', None),
    ]
    with pytest.raises(Exception, match="CSV header"):
        swapped_schema = "big INT, id INT, x DOUBLE, `a.b` STRING, none STRING"
        read_csv(
            spark, str(tmp_path), ";", schema=swapped_schema, multiline=True
        ).collect()


def test_passenger_files_are_unioned_by_name(spark, tmp_path):
    common_header = (
        "pclass,full_name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\r\n"
    )
    (tmp_path / "train.csv").write_text(
        f'passenger_id,survived,{common_header}1,0,3,"A, Mr. B",male,NA,0,0,7,1,,S'
    )
    (tmp_path / "test.csv").write_text(
        f"passenger_id,{common_header}2,1,C,female,4,0,0,7,,NA,S"
    )
    passengers_df = read_passenger_files(
        spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    )
    assert collect_sorted_rows(
        passengers_df, "table_name", "survived", "pclass", "age", "cabin"
    ) == [
        ("TEST", None, 1, 4, None),
        ("TRAIN", 0, 3, None, None),
    ]


def test_read_headerless_trims_fields_and_rejects_short_lines(spark, tmp_path):
    (tmp_path / "a.data").write_text("1, a b ,\t2.5\n\n ?, NA, 1e3\n")
    schema = "n INT, text STRING, x DOUBLE"
    assert collect_sorted_rows(read_headerless(spark, str(tmp_path), schema)) == [
        (None, None, 1000),
        (1, "a b", 2.5),
    ]
    (tmp_path / "b.data").write_text("1, short\n")
    with pytest.raises(Exception, match="too few fields: 1, short"):
        read_headerless(spark, str(tmp_path), schema).collect()


def test_from_mapping_accepts_columnar_nested_and_tuple_keyed_dicts(spark):
    schema = "a STRING, b INT, x DOUBLE"
    expected = [("p", 1, 0.5), ("p", 2, 1.5)]
    assert (
        collect_sorted_rows(
            from_mapping(spark, {"x": [0.5, 1.5], "a": "pp", "b": [1, 2]}, schema)
        )
        == expected
    )
    assert (
        collect_sorted_rows(from_mapping(spark, {"p": {1: 0.5, 2: 1.5}}, schema))
        == expected
    )
    assert (
        collect_sorted_rows(from_mapping(spark, {("p", 1): 0.5, ("p", 2): 1.5}, schema))
        == expected
    )


def test_workbooks_with_different_formats_load_into_one_schema(spark, tmp_path):
    write_workbook(
        tmp_path / "a.xlsx",
        [
            '<c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AA1" t="s"><v>2</v></c>',
            '<c r="A2"><v>1.2E+3</v></c><c r="C2" t="s"><v>3</v></c><c r="AA2"><v>43831.75</v></c>',
            f'<c r="A3"><v>{2**62 + 1}</v></c><c r="C3" t="e"><v>#N/A</v></c>',
        ],
        shared=[
            *(
                f"<t>{header}</t>"
                for header in ("Row ID", "Sub-Category", "Order Date")
            ),
            "<r><t> a &amp; </t></r><r><t>b_x000D__x005F_x0041_</t></r>",
        ],
    )
    write_workbook(
        tmp_path / "b.xlsx",
        [
            inline_string_cells("order date", "row_id", "SUB CATEGORY"),
            "<c><v>0.99999999</v></c><c/>" + inline_string_cells("é"),
            '<c t="d"><v>2020-03-01T08:00:00</v></c><c><v>2.0</v></c>'
            + inline_string_cells(""),
        ],
        properties='<workbookPr date1904="1"/>',
    )
    (tmp_path / "~$a.xlsx").write_text("a lock file")
    schema = "row_id BIGINT, sub_category STRING, order_date TIMESTAMP_NTZ"
    assert collect_sorted_rows(
        read_workbooks(spark, str(tmp_path), "Orders", schema)
    ) == [
        (None, "é", datetime(1904, 1, 2)),
        (2, None, datetime(2020, 3, 1, 8)),
        (1200, " a & b\r_x0041_", datetime(2020, 1, 1, 18)),
        (2**62 + 1, None, None),
    ]
    with pytest.raises(PythonException, match="has no sheet Returns"):
        read_workbooks(spark, str(tmp_path), "Returns", schema).collect()
    with pytest.raises(PythonException, match="lacks the columns"):
        read_workbooks(spark, str(tmp_path), "Orders", "sales DOUBLE").collect()


def test_streamed_sheet_matches_in_memory_read(spark, tmp_path, monkeypatch, capsys):
    assert read_workbooks(spark, str(tmp_path), "Orders", "n INT").collect() == []
    rows = [inline_string_cells("N"), *(f"<c><v>{n}</v></c>" for n in range(12_000))]
    write_workbook(tmp_path / "50% of it + more.xlsx", rows)
    streamed_df = read_workbooks(spark, str(tmp_path), "Orders", "n INT")
    streamed_df.explain()
    assert "content" not in capsys.readouterr().out
    monkeypatch.setattr(workbooks, "_SCHEMES", {})
    in_memory_df = read_workbooks(spark, str(tmp_path), "Orders", "n INT")
    assert (
        collect_sorted_rows(streamed_df)
        == collect_sorted_rows(in_memory_df)
        == [(n,) for n in range(12_000)]
    )
