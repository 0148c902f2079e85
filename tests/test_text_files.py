from __future__ import annotations

from dataclasses import replace

import pytest

from clickloom.queries.rides import TSV_LAYOUT
from clickloom.sources import libsvm
from clickloom.sources.lines import read_lines
from tests.helpers import assert_same_rows


def write_files(root, files: dict[str, str]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 1001)]
    input_dir = write_files(
        tmp_path / "a b+c",
        {"sub/long x+y%.txt": "\n".join(lines) + "\n", "short": "one\r\nt\rwo"},
    )
    expected = [
        ("sub/long x+y%.txt", line_no, text) for line_no, text in enumerate(lines, 1)
    ]
    assert_same_rows(
        read_lines(spark, input_dir),
        [*expected, ("short", 1, "one"), ("short", 2, "t\rwo")],
    )


def test_counts_libsvm_samples_per_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"x/a": "1 1:1 5:0\n# remark\n0\n1 6:1\n", "b": "\n"}
    )
    assert_same_rows(
        libsvm.count_samples_in_folder(spark, input_dir, width=5),
        [("x/a", 2, 2, 1), ("b", 0, 0, 0)],
    )


def test_folder_readers_include_hidden_and_empty_files(spark, tmp_path):
    names = [
        "a.txt",
        "_b.txt",
        ".c",
        "_d/e",
        "f/.g/h",
        "_day=1/i",
        "_metadata",
        "j._COPYING_",
    ]
    input_dir = write_files(
        tmp_path,
        dict.fromkeys(names, "1 1:1\r\nbad") | {"empty.txt": "", "_SUCCESS": "{}"},
    )
    assert_same_rows(
        libsvm.count_samples_in_folder(spark, input_dir, 5),
        [("empty.txt", 0, 0, 0), *((n, 1, 1, 1) for n in names)],
    )
    assert_same_rows(
        read_lines(spark, input_dir),
        [(n, *line) for n in names for line in [(1, "1 1:1"), (2, "bad")]],
    )


def test_libsvm_parser_matches_spark_reader_on_valid_input(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": "1 1:1.5 5:-2e1\n0 3:0\n-1\n"})
    expected_rows = (
        spark.read.format("libsvm").option("numFeatures", 5).load(input_dir).collect()
    )
    parsed_rows = libsvm.parse_samples(
        read_lines(spark, input_dir), width=5
    ).rows.collect()
    dense_rows = [
        (
            row.label,
            [dict(zip(row.indexes, row.values)).get(i, 0.0) for i in range(1, 6)],
        )
        for row in parsed_rows
    ]
    assert_same_rows(
        dense_rows,
        [(row.label, row.features.toArray().tolist()) for row in expected_rows],
    )
