"""Small synthetic tables with click labels drawn from a known model, plus edge-case rows typical of real logs.

Click probability is higher for even POI IDs, higher age levels, even goods IDs, and categories in the passenger's
history. This gives every model family a signal to learn, including one that only the interest networks can capture.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain_records import frame_records, serialize

TRAIN_COUNT, TEST_COUNT, COPIES = 1500, 400, 200

_HISTORIES = ("hist_goods", "hist_cates", "neg_goods", "neg_cates")
_TSV_COLUMNS = ("poi", "trace_id", "label", "amount", "age_level", "day_of_week")


def write_synthetic_tables(output_dir: Path, flip_test_labels: bool = False) -> str:
    """Write the same offers as raw impressions, TSV lines, TFRecord shards and encoded samples."""
    rng = random.Random(7)
    splits = {"train": [_generate_offer(rng, i) for i in range(TRAIN_COUNT)]}
    splits["test"] = [_generate_offer(rng, TRAIN_COUNT + i) for i in range(TEST_COUNT)]
    splits["train"] += [splits["train"][0]] * COPIES
    if flip_test_labels:
        splits["test"] = [
            offer | {"label": 1 - offer["label"]} for offer in splits["test"]
        ]
    builders = {
        "impressions": _build_impressions,
        "tsv_lines": _build_tsv_lines,
        "record_files": _build_record_files,
        "encoded_samples": _build_encoded_samples,
    }
    for table_name, build_rows in builders.items():
        rows = [
            row
            for sample_set, offers in splits.items()
            for row in build_rows(sample_set, offers)
        ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def _generate_offer(rng: random.Random, offer_id: int) -> dict:
    poi = rng.randrange(8)
    age = rng.randint(1, 6)
    goods = rng.randint(1, 12)
    history = rng.choices(range(1, 13), k=rng.randrange(4))
    logit = 2.0 * (poi % 2 == 0) + 0.6 * age + 2.0 * (goods % 2 == 0) - 4.5
    logit += _get_category(goods) in map(_get_category, history)
    label = int(rng.random() < 1 / (1 + math.exp(-logit)))
    return {
        "no": offer_id,
        "label": label,
        "place": poi,
        "age": age,
        "goods": goods,
        "history": history,
    }


def _get_category(goods: int) -> int:
    return goods % 3 + 1


def _ids(offer: dict) -> dict:
    goods = offer["goods"]
    ids = {"age_level": offer["age"], "gender": 1, "order_cnt": offer["no"] % 20}
    return ids | {
        "label": offer["label"],
        "goods_id": goods,
        "cate_id": _get_category(goods),
    }


def _build_histories(offer: dict) -> dict[str, list[int]]:
    return dict(
        zip(
            _HISTORIES,
            (offer["history"], [*map(_get_category, offer["history"])], [], []),
        )
    )


def _build_padded_histories(offer: dict) -> dict[str, list[int]]:
    return {
        name: [0] * (20 - len(ids)) + ids
        for name, ids in _build_histories(offer).items()
    }


def _build_sparse_features(offer: dict) -> dict[str, list]:
    indices = [offer["place"], 10 + offer["age"], 20 + offer["goods"], *range(100, 147)]
    return {"feature_index": indices, "feature_value": [1.0] * 3 + [0.0] * 47}


def _raw(offer: dict) -> dict:
    numeric_fields = {
        "amount": offer["no"] % 7 / 3,
        "click_rate": offer["no"] % 5 / 4,
        "balance": -1500.0 + offer["no"] % 11,
    }
    string_fields = {
        "trace_id": f"t{offer['no']}",
        "day_of_week": "3",
        "poi": f"place {offer['place']}",
    }
    histories = {
        name: ",".join(map(str, ids)) for name, ids in _build_histories(offer).items()
    }
    return (
        _ids(offer)
        | numeric_fields
        | string_fields
        | histories
        | {"surge": 1.0, "wait_time": math.nan}
    )


def _build_impressions(sample_set: str, offers: list[dict]) -> list[dict]:
    rows = [_raw(offer) for offer in offers]
    edge_cases = [
        dict.fromkeys(rows[0]) | {"trace_id": "all null", "label": 0},
        rows[0] | {"trace_id": "unlabelled", "label": None},
        rows[0]
        | {
            "trace_id": "unseen",
            "poi": f"only\tin {sample_set}",
            "age_level": 7,
            "goods_id": len(rows),
        },
        rows[0]
        | {
            "trace_id": "missing",
            "poi": "",
            "amount": math.nan,
            "balance": -999.0,
            "hist_goods": "0",
        },
        rows[0] | {"trace_id": "long history", "hist_goods": ",".join(["2"] * 3000)},
        rows[0] | {"trace_id": "broken history", "hist_goods": "1,,x"},
    ]
    return [
        row | {"dt": {"train": "20191010", "test": "20191020"}[sample_set]}
        for row in rows + edge_cases
    ]


def _build_tsv_lines(sample_set: str, offers: list[dict]) -> list[dict]:
    rows = [_raw(offer) | {"age_level": float(offer["age"])} for offer in offers]
    lines = [
        "\t".join(_TSV_COLUMNS),
        *("\t".join(str(row[name]) for name in _TSV_COLUMNS) for row in rows),
    ]
    lines += ["\tall empty\t\t\t\t", "a\tno label\t-999\t1\t3\t3"]
    lines += ["", lines[0], "a\ttoo short", "a\tno number\t1\tNaN\t3\t3"]
    return [
        {"file_path": f"{sample_set}/a.tsv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def _build_record_files(sample_set: str, offers: list[dict]) -> list[dict]:
    def serialize_deepfm_record(offer: dict) -> bytes:
        sparse_features = {
            name: [*map(float, values)]
            for name, values in _build_sparse_features(offer).items()
        }
        return serialize(
            trace_id=[b"t%d" % offer["no"]], label=[offer["label"]], **sparse_features
        )

    def serialize_din_record(offer: dict) -> bytes:
        lengths = {
            f"{name}_len": len(ids) for name, ids in _build_histories(offer).items()
        }
        scalars = _ids(offer) | lengths | {"amount": 0, "hash_passenger_id": 1}
        return serialize(
            **{name: [value] for name, value in scalars.items()},
            **_build_padded_histories(offer),
        )

    files = {}
    edge_cases = [offers[0] | {"goods": -999, "age": 7}, offers[0] | {"label": -999}]
    for model, serializer in (
        ("deepfm", serialize_deepfm_record),
        ("din", serialize_din_record),
    ):
        files[f"{model}/{sample_set}/a/part"] = frame_records(
            *map(serializer, offers + edge_cases), b"\xff", serialize(label=[1])
        )
        files[f"{model}/{sample_set}/cut off"] = frame_records(serializer(offers[0]))[
            :-1
        ]
        files[f"{model}/{sample_set}/_SUCCESS"] = b""
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


def _build_encoded_samples(sample_set: str, offers: list[dict]) -> list[dict]:
    edge_cases = [
        offers[0] | {"goods": -999, "age": 7, "history": [3, 0, 3]},
        offers[0] | {"label": None},
    ]
    first_id = {"train": 0, "test": 10**6}[sample_set]
    return [
        {
            "sample_id": sample_id,
            "sample_set": sample_set,
            "continuous_value": [0.5, 0.0, 1.0, sample_id % 3.0],
        }
        | _ids(offer)
        | _build_sparse_features(offer)
        | _build_padded_histories(offer)
        for sample_id, offer in enumerate(offers + edge_cases, first_id)
    ]
