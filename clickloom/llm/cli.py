"""Run a corpus operator on a Parquet table and write the result as Parquet. The output folder must not exist."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.llm import (
    decontamination,
    html_extraction,
    licenses,
    sharding,
    substring_dedup,
    tokenization,
    toxicity,
)
from clickloom.llm.language_id import LanguageModel
from clickloom.llm.near_duplicates import NearDuplicateDetector
from clickloom.llm.nearest import VoronoiJoin, quantize
from clickloom.runtime import scratch_space


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace each web page's HTML with its extracted main text."""
    return html_extraction.extract_main_text(pages)


def identify_languages(
    docs: DataFrame, examples: DataFrame, min_margin: float = 0.25
) -> DataFrame:
    """Identify each document's language using a model trained on examples with text and lang columns."""
    return LanguageModel.fit(examples).identify(docs, min_margin)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect license texts and license declarations in each document."""
    return licenses.scan_licenses(docs)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop toxic documents using a classifier trained on labels with doc_id and toxic columns."""
    return toxicity.ToxicityModel.fit(docs, labels).drop_toxic(docs, threshold)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return NearDuplicateDetector(shingle_words, threshold).drop(docs)


def remove_repeats(docs: DataFrame, window: int = substring_dedup.WINDOW) -> DataFrame:
    """Deduplicate word sequences across the corpus, keeping the first occurrence."""
    return substring_dedup.deduplicate_substrings(docs, window)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = decontamination.WINDOW_SIZE
) -> DataFrame:
    """Drop documents whose text overlaps a benchmark table with item_id and text columns."""
    return decontamination.decontaminate(docs, benchmark, window)


def find_nearest(embeddings: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """Find each query's top-k neighbors by quantized inner product. Both tables need vec_id and embedding columns."""
    columns = "vec_id", quantize(col("embedding")).alias("vector")
    return VoronoiJoin(top).search(
        queries.select(*columns), embeddings.select(*columns)
    )


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode text as token ids with a SentencePiece model."""
    return tokenization.encode(docs, model_file)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode token ids back into text with a SentencePiece model."""
    return tokenization.decode(encoded, model_file)


def shuffle(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random shard and slot."""
    return sharding.shuffle_into_shards(rows, shards, seed)


# A command's first parameter is the input table. The rest become CLI options, with DataFrames given as Parquet paths.
COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    extract_text,
    identify_languages,
    scan_licenses,
    drop_toxic,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    find_nearest,
    encode,
    decode,
    shuffle,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = SparkSession.builder.appName(f"clickloom {command.__name__}").getOrCreate()
    type_hints = get_type_hints(command)
    tables = {
        name: spark.read.parquet(path)
        for name, path in options.items()
        if type_hints[name] is DataFrame
    }
    with scratch_space(spark):
        command(spark.read.parquet(input_path), **options | tables).write.parquet(
            output_path
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a new folder")
        type_hints = get_type_hints(command)
        for name, param in list(inspect.signature(command).parameters.items())[1:]:
            flag = "--" + name.replace("_", "-")
            is_table = type_hints[name] is DataFrame
            if is_table:
                subparser.add_argument(
                    flag, required=True, help="a Parquet file or folder"
                )
            elif param.default is param.empty:
                subparser.add_argument(flag, type=type_hints[name], required=True)
            else:
                subparser.add_argument(
                    flag,
                    type=type_hints[name],
                    default=param.default,
                    help="by default %(default)s",
                )
    return parser
