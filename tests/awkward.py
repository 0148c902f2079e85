"""Variants of the smallest test dataset: one with synthetic edge-case rows and one with empty sample tables."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SAMPLE_TABLES = (
    "impressions",
    "tsv_lines",
    "libsvm_lines",
    "record_files",
    "encoded_samples",
    "score_log",
)
WEIGHT_TABLES = (
    "poi_vocabulary",
    "goods_vectors",
    "cate_vectors",
    "feature_vectors",
    "slot_vectors",
    "dense_layers",
)

TEXTS = [
    *(
        "",
        " ",
        "0",
        "poi",
        "null",
        "None",
        "-666.0",
        "-999",
        "10",
        "9",
        " padded ",
        "#remark",
        "a,b",
        "a_b",
    ),
    *(
        "tab\there",
        "\t",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash",
        'ends\\"',
        "\\",
    ),
    *(
        "line\nbreak",
        "\n",
        "return\rhere",
        "both\r\nends",
        "ends\r",
        "nul\0byte",
        "\0",
        "﻿mark",
    ),
    *("Café", "Café", "￮", "\U0001f695", " ", "x" * 5000),
]
HISTORIES = [
    *(
        None,
        "",
        "0",
        "00",
        "0,0",
        "1,,2",
        ",",
        "7,",
        " 7",
        "7\n",
        "-7",
        "+7",
        "1e3",
        "٧",
        "007,2000001",
    ),
    *(
        "9" * 18,
        "9" * 19,
        "bad," + ",".join(["5"] * 20),
        "bad," + ",".join(["5"] * 19),
        ",".join(["2000002"] * 3000),
    ),
]
NUMBERS = [None, math.nan, -999.0, -999.5, -5000.0, 0.0, 0.25, 1.0, 10.0, 500.0]
PROBABILITIES = [None, math.nan, -0.1, 0.0, 1e-9, 0.5, 1.0, 1.1] + [
    math.nextafter(step / num_steps, toward)
    for num_steps in (199, 999)
    for step in (1, 7, 100, 198)
    for toward in (0, step / num_steps, 1)
]
TSV_FILES = {
    "train/reordered.tsv": [
        "amount\tpoi\textra\tday_of_week\tage_level\tlabel\ttrace_id",
        *(
            f'{amount}\t"a b" \tx\t3\t3\t1\tt'
            for amount in ("1e-3", "-2E+2", "", "NaN", "1.", ".5", " 1", "1\r", "1d")
        ),
        *("\t\t\t\t\t\t", "", "1\ta\tx\t3\t3\t1", "1\ta\tx\t3\t3\t1\tt\t"),
    ],
    "train/repeated-column.tsv": [
        "trace_id\tlabel\tage_level\tday_of_week\tpoi\tamount\tpoi",
        "t\t1\t3\t3\ta\t1\ta",
    ],
    "train/lacking-column.tsv": [
        "trace_id\tlabel\tage_level\tday_of_week\tpoi",
        "t\t1\t3\t3\ta",
    ],
    "test/plain/nested.tsv": ["t\t1\t3\t3\ta\t1\t1\t1"] * 2,
    "plain/deep/first.tsv": ["t\t1\t3\t3\ta\t1\tunchecked\t"],
}
LIBSVM_FILES = {
    "only-comments": ["# one", "   ", "  # two"],
    "edges": [
        *(
            "1",
            "  -1.5e2   1:0   10000:2  ",
            "1 " + "0" * 30 + "7:1",
            "1 0:1",
            "1 10001:1",
            "1 " + "9" * 30 + ":1",
        ),
        *(
            "1 2:1 2:1",
            "1 3:1 2:1",
            "1\t2:1",
            "1 2:",
            "1 :2",
            "1 2:3:4",
            "x 1:1",
            "1 1:1 # remark",
            "1 ١:1",
            "\t",
        ),
        "0 " + " ".join(f"{index}:0.5" for index in range(1, 10001)),
    ],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    for name in SAMPLE_TABLES + WEIGHT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        template = table.slice(0, 1).to_pylist()[0]
        new_rows = pa.Table.from_pylist(
            [template | row for row in _build_edge_case_rows().get(name, [])],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, new_rows]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in SAMPLE_TABLES + WEIGHT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in SAMPLE_TABLES else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _build_edge_case_rows() -> dict[str, list[dict]]:
    overrides = [
        *({"poi": text, "day_of_week": text[:3]} for text in TEXTS),
        *({"hist_goods": history, "neg_cates": history} for history in HISTORIES),
        *(
            {"amount": number, "balance": number, "click_rate": number}
            for number in NUMBERS
        ),
        *(
            {"age_level": age, "gender": age, "goods_id": age, "label": age}
            for age in (None, -999, -1, 0, 7)
        ),
        {
            "poi": None,
            "day_of_week": None,
            "cate_id": None,
            "order_cnt": None,
            "passenger_id": -(1 << 63),
        },
    ]
    dates = ("20191004", "20191024")
    impressions = [
        row | {"dt": dt, "trace_id": f"odd-{i}"}
        for i, row in enumerate(overrides)
        for dt in dates
    ]
    # Add skew: one group of duplicates accounts for about a third of all impressions.
    impressions += [{"dt": "20191010", "trace_id": "copied"}] * 600
    samples = [
        {
            "hist_goods": [0] * 20,
            "hist_cates": [313] * 20,
            "neg_goods": [0] * 20,
            "neg_cates": [0] * 20,
        },
        {
            "hist_goods": [2000001, 0] * 10,
            "hist_cates": [0] * 20,
            "goods_id": 0,
            "cate_id": 0,
        },
        {
            "hist_goods": [-5] * 20,
            "goods_id": -999,
            "order_cnt": -999,
            "age_level": 7,
            "gender": 0,
        },
        {"feature_index": [0] * 50, "continuous_value": [-999.0, 0.0, 1.5, -999.0]},
        {"feature_index": [1 << 40] * 50, "label": None},
    ]
    scores = [
        {
            "run_name": "edges",
            "probability": probability,
            "label": label,
            "weight": weight,
        }
        for i, probability in enumerate(PROBABILITIES)
        for label, weight in (
            (i % 2, 1.5),
            (1, [None, math.nan, -1.0, 0.0][i % 4]),
            (None, 1.0),
            (2, 1.0),
        )
    ]
    return {
        "impressions": impressions,
        "encoded_samples": [
            row | {"sample_id": -i, "sample_set": "test"}
            for i, row in enumerate(samples, 1)
        ],
        "score_log": scores,
        "poi_vocabulary": [
            {"poi_id": 1000 + i, "poi": text}
            for i, text in enumerate([*TEXTS[::2], "0"])
        ],
        "tsv_lines": _build_line_rows(TSV_FILES),
        "libsvm_lines": _build_line_rows(LIBSVM_FILES),
    }


def _build_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
