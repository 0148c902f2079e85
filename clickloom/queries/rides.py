"""Configuration for the ride-offer dataset: date ranges, feature specs, file schemas and models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.categories import Crossed, Embedded, Hashed, Indexed, Listed
from clickloom.models.deepfm import DeepFM
from clickloom.models.din import Din, Interest
from clickloom.models.wide_deep import WideDeep
from clickloom.models.wide_din import WideDin
from clickloom.plans.encoders import (
    BucketedIndexEncoder,
    InterestEncoder,
    ScaledIndexEncoder,
    SoftmaxInterestEncoder,
    WideDeepEncoder,
)
from clickloom.plans.train import Recipe
from clickloom.sources.tables import read_table
from clickloom.sources.tfrecord import Feature
from clickloom.sources.tsv import TsvLayout
from clickloom.spec import Days, FeatureSpec
from clickloom.training import options
from clickloom.training.optimizers import Adam

TRAIN_DAYS = Days("20191004", "20191017")
TEST_DAYS = Days("20191018", "20191024")
SAMPLE_SETS = {"train": TRAIN_DAYS, "test": TEST_DAYS}

# Informative continuous columns; surge is constant and wait_time is not populated yet.
NON_CONSTANT_FIELDS = ("amount", "order_cnt", "click_rate", "balance")
CONTINUOUS = (*NON_CONSTANT_FIELDS, "surge", "wait_time")
CONTEXT = ("age_level", "gender", "day_of_week", "poi")
CANDIDATES = ("goods_id", "cate_id")
CATEGORICAL = (*CONTEXT, *CANDIDATES, "passenger_id")
HISTORIES = ("hist_goods", "hist_cates", "neg_goods", "neg_cates")
HISTORY_LENGTH = 20
FIELD_COUNT = 50

WIDE_DEEP_SPEC = FeatureSpec(
    continuous=(*NON_CONSTANT_FIELDS, "surge"),
    categorical=("age_level", "day_of_week", "poi"),
)
DEEPFM_SPEC = FeatureSpec(continuous=CONTINUOUS, categorical=(*CONTEXT, *CANDIDATES))
DIN_SPEC = FeatureSpec(
    continuous=NON_CONSTANT_FIELDS,
    categorical=CONTEXT,
    candidates=CANDIDATES,
    histories=HISTORIES[:2],
)
WIDE_DIN_SPEC = FeatureSpec(
    continuous=NON_CONSTANT_FIELDS,
    categorical=("age_level", "gender"),
    hashed={"passenger_id": 1_000_000},
    candidates=CANDIDATES,
    histories=HISTORIES,
)

_TSV_COLUMNS = ("trace_id", "label", "age_level", "day_of_week", "poi", "amount")
TSV_LAYOUT = TsvLayout(
    _TSV_COLUMNS,
    ("label", "amount"),
    {"plain/": (*_TSV_COLUMNS, "amount_original", "weight")},
)
LIBSVM_WIDTH = 10_000

DEEPFM_RECORD = (
    Feature("trace_id", "text"),
    Feature("feature_index", "float", FIELD_COUNT),
    Feature("feature_value", "float", FIELD_COUNT),
    Feature("label", "int"),
)
_HISTORY_FEATURES = [Feature(name, "int", HISTORY_LENGTH) for name in HISTORIES]
WIDE_DIN_RECORD = (
    *(
        Feature(name, "int")
        for name in (
            "label",
            "amount",
            "order_cnt",
            "hash_passenger_id",
            "age_level",
            "gender",
        )
    ),
    *(Feature(name, "int") for name in CANDIDATES),
    *_HISTORY_FEATURES,
    *(Feature(f"{name}_len", "int") for name in HISTORIES),
)
WIDE_DIN_SERVING_RECORD = (
    *(
        Feature(name, "int")
        for name in ("order_cnt", "age_level", "gender", *CANDIDATES)
    ),
    *_HISTORY_FEATURES,
)


def _build_wide_deep(age_levels: tuple) -> WideDeep:
    return WideDeep(
        wide=(
            Embedded("wide_age", Listed("age_level", age_levels)),
            Embedded("wide_day", Hashed("day_of_week", 7)),
            Embedded("wide_cross", Crossed(("day_of_week", "poi"), 5000)),
        ),
        numeric=("amount",),
        embedded=(Embedded("poi", Indexed("poi_id"), 30),),
    )


WIDE_DEEP = _build_wide_deep((-999, 1, 2, 3, 4, 5, 6))
WIDE_DEEP_ON_TEXT = _build_wide_deep(
    ("-999.0", "1.0", "2.0", "3.0", "4.0", "5.0", "6.0")
)

DEEPFM = DeepFM(FIELD_COUNT)

DIN = Din(
    item=Interest("hist_goods", "goods_id", "goods_vectors.din_vector", 16),
    category=Interest("hist_cates", "cate_id", "cate_vectors.din_vector", 16),
    field_count=FIELD_COUNT,
    continuous_count=4,
)

_AGE = Listed("age_level", (1, 2, 3, 4, 5, 6))
_GENDER = Listed("gender", (-1, 1))
_AGE_GENDER = Crossed((_AGE, _GENDER), 100)
WIDE_DIN = WideDin(
    wide=(_AGE, _GENDER, _AGE_GENDER),
    embedded=(
        Embedded("order_cnt", Listed("order_cnt", tuple(range(20)))),
        Embedded("age_level", _AGE),
        Embedded("gender", _GENDER),
        Embedded("age_gender", _AGE_GENDER, 10),
    ),
    interests=(
        Interest("hist_goods", "goods_id", "goods_vectors.hist_vector", 10),
        Interest("neg_goods", "goods_id", "goods_vectors.neg_vector", 10),
        Interest("hist_cates", "cate_id", "cate_vectors.hist_vector", 10),
        Interest("neg_cates", "cate_id", "cate_vectors.neg_vector", 10),
    ),
)

# A new service has little training data, so these jobs use small batches. The batch size is the same at every scale.
_SCHEDULE = {"batch_size": 64, "shard_rows": 32_768, "rounds": 16}
WIDE_DEEP_OPTIONS = replace(options.WIDE_DEEP, **_SCHEDULE)
DEEPFM_OPTIONS = replace(options.DEEPFM, **_SCHEDULE)
DIN_OPTIONS = replace(options.DIN, **_SCHEDULE)
WIDE_DIN_OPTIONS = replace(options.WIDE_DIN, optimizer=Adam(rate=0.002), **_SCHEDULE)

RECIPES = {
    "wide-deep": Recipe(
        WideDeepEncoder(
            replace(WIDE_DEEP_SPEC, continuous=WIDE_DEEP.numeric), embedded=("poi",)
        ),
        WIDE_DEEP,
        WIDE_DEEP_OPTIONS,
    ),
    "deepfm": Recipe(
        ScaledIndexEncoder(replace(DEEPFM_SPEC, continuous=NON_CONSTANT_FIELDS)),
        DEEPFM,
        replace(DEEPFM_OPTIONS, epochs=3),
    ),
    "deepfm-bucketed": Recipe(
        BucketedIndexEncoder(DEEPFM_SPEC),
        DEEPFM,
        replace(DEEPFM_OPTIONS, epochs=3),
    ),
    "din": Recipe(
        SoftmaxInterestEncoder(DIN_SPEC),
        replace(
            DIN,
            continuous_count=len(DIN_SPEC.continuous),
            side_columns=SoftmaxInterestEncoder.side_columns,
        ),
        DIN_OPTIONS,
    ),
    "wide-din": Recipe(
        InterestEncoder(
            replace(WIDE_DIN_SPEC, continuous=("order_cnt",), hashed={}),
            relative_error=0,
        ),
        WIDE_DIN,
        WIDE_DIN_OPTIONS,
    ),
}


def read_training_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impressions in the training date range, used to fit features."""
    return read_table(spark, data_dir, "impressions").where(TRAIN_DAYS.condition())


def read_shards_by_prefix(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Read the stored TFRecord files whose path starts with ``prefix``."""
    return read_table(spark, data_dir, "record_files").where(
        col("file_path").startswith(prefix)
    )
