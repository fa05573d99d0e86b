"""Tests for reading multiline CSV files in splits. All file contents are synthetic."""

import csv
import random
import tracemalloc

import pyarrow as pa
import pytest

from assayer.jobs.sms.files import read_message_file
from assayer.session import build_session
from assayer.sources import records
from assayer.sources.delimited import read_numbered_csv
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\n\n",
    "\\",
    " ",
    "\t",
    "é",
    "😀",
    "\uffff",
    "\0",
    "a",
]


@pytest.mark.parametrize("piece_bytes", [7, 64, None])
def test_rows_are_independent_of_split_boundaries(spark, tmp_path, piece_bytes):
    rng = random.Random(piece_bytes or 0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 7))) for _ in range(30)
    ]
    texts += ['x\n98,ham,"looks like"\n99,spam,records\n' * 3, "NA", "", " padded "]
    path = tmp_path / "messages.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        rows = [(10 * i, "ham", text) for i, text in enumerate(texts)]
        csv.writer(file).writerows([("message_id", "msg_type", "msg_text"), *rows])
    expected = [
        (key, key // 10 + 1, msg_type, None if x == "NA" else x)
        for key, msg_type, x in rows
    ]
    assert (
        collect_sorted_rows(read_message_file(spark, str(path), piece_bytes))
        == expected
    )


def test_parallel_read_matches_single_task_read(spark, tmp_path):
    path = tmp_path / "large.csv"
    with path.open("w", newline="") as file:
        rows = [(i, f'line "{i}"\nof a text' * (1 + i % 3)) for i in range(30_000)]
        rows[77] = 77, "a text of many batches\n" * 25_000
        csv.writer(file, lineterminator="\n").writerows([("id", "text"), *rows])
    assert records._lines(spark, str(path), 500_000).rdd.getNumPartitions() > 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    reader = spark.read.options(header=True, multiLine=True, escape='"')
    unsplit_df = reader.csv(str(path), "id INT, text STRING")
    actual = collect_sorted_rows(
        read_numbered_csv(spark, str(path)), "id", "text", "record_no"
    )
    assert actual == [
        (key, text, key + 1) for key, text in collect_sorted_rows(unsplit_df)
    ]


def test_slice_segments_uses_less_python_memory_than_input_size():
    texts = pa.array([b'7;"a short\nrecord"\n' * 2000] * 100)
    tracemalloc.start()
    segments = records._slice_segments(texts, pa.array([False] * 100), outer=False)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < texts.nbytes
    expected = [
        {"place": i, "stretch": b'7;"a short\nrecord"\n'} for i in range(1, 2000)
    ]
    assert (
        len(segments) == 100 and segments[0].as_py() == segments[99].as_py() == expected
    )


def test_record_numbers_restart_per_file_and_skip_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\xef\xbb\xbf\n"n"|t\r\n\r\n1|"\n\n"\n\n\n2|b')
    (tmp_path / "b.csv").write_bytes(b"N|T\n3|\n\n")
    (tmp_path / "c.csv").write_bytes(b"n|t\n")
    actual = collect_sorted_rows(
        read_numbered_csv(spark, str(tmp_path), "|", piece_bytes=3)
    )
    assert [(n, t, file[-5:], record_no) for n, t, file, record_no in actual] == [
        (1, "\n\n", "a.csv", 1),
        (2, "b", "a.csv", 2),
        (3, None, "b.csv", 1),
    ]


@pytest.mark.parametrize("broken", ['2,5" nail\n3,6" nail', '2,"never closed', "2,b,c"])
def test_malformed_record_raises_with_file_and_record_number(spark, tmp_path, broken):
    (tmp_path / "a.csv").write_text(f"n,t\n1,a\n{broken}\n")
    with pytest.raises(Exception, match=r"Record 2 of .*a\.csv is malformed"):
        read_numbered_csv(spark, str(tmp_path), schema="n INT, t STRING").collect()


def test_reads_after_core_config_is_passed_to_active_session(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('note\n"two\nlines"\n')
    session = build_session(settings={"spark.executor.memory": "2g"})
    assert read_numbered_csv(session, str(tmp_path)).first().note == "two\nlines"
