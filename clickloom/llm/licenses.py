"""Licence detection by matching digests of normalized text, using only Spark SQL.

Normalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation, comment markers, list
numbers and copyright lines, and standardizes equivalent spellings. Any other change in wording prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from clickloom.llm.license_catalog import known_digests, known_licenses
from clickloom.llm.tasks import broadcast_if_small
from clickloom.runtime import checkpoint

WHOLE_TEXT_LINE_NO = 0

# Maps word prefixes to their canonical spelling.
_CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "modell": "model",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Wrapped licence text can also start a line with "copyright". In that case it is followed by one of these words.
_COPYRIGHT_PROSE_PATTERN = (
    "and|holders?|interest|laws?|licen[cs]e|notices?|on|or|owner(?:s|ship)?|statements?"
)
_COPYRIGHT_MARK_PATTERN = rf"copyright(?!\h+(?:{_COPYRIGHT_PROSE_PATTERN})\b)[\h:]+\S|copyright\(c\)|\(c\)\h*\d|©"
_GRANT_PATTERN = "distributed|licen[cs]ed|permission|redistribution|released"
_COPYRIGHT_PATTERN = (
    rf"(?:{_COPYRIGHT_MARK_PATTERN}).*?(?:$|\.\h+(?=(?:{_GRANT_PATTERN})\b))"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}[.)]|[a-z]\))(?=\h)"
_IGNORED_PATTERN = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
_PUNCTUATION_PATTERN = r"[^a-z \n\p{L}\p{N}]+"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's doc_id, text ``digest``, whole-text match (``text_license``) and ``licenses``.

    ``licenses`` is a sorted array holding the whole-text match or, if there is none, the line-level matches. Text that
    is null or empty after normalization has no digest and no licences. Rows are deduplicated by id and digest.
    """
    matches_by_doc = find_licenses(docs, catalog).groupBy(
        "doc_id", col("text_digest").alias("digest")
    )
    text_license = F.min(when(col("line_no") == WHOLE_TEXT_LINE_NO, col("license_id")))
    licenses = when(
        text_license.isNull(), sort_array(collect_set("license_id"))
    ).otherwise(array(text_license))
    return matches_by_doc.agg(
        text_license.alias("text_license"), licenses.alias("licenses")
    )


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the matches that :func:`scan_licenses` aggregates: doc_id, text_digest, line_no and license_id.

    Every input row produces a whole-text row with line number 0, whose licence is null if nothing matches. Individual
    lines, numbered from 1, produce a row only if they match a catalog entry on their own.

    Args:
        catalog: rows of ``license_id`` and ``text``. Defaults to :func:`known_licenses` and :func:`known_digests`.
            If several ids have the same normalized text, the smallest id is used.
    """
    if catalog is None:
        digest_lookup = digest_catalog(known_licenses(docs.sparkSession)).union(
            known_digests(docs.sparkSession)
        )
    else:
        digest_lookup = digest_catalog(catalog)
    digest_lookup = checkpoint(
        digest_lookup.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    )
    line_digests = transform(split("lines", "\n"), _digest)
    digests = posexplode_outer(
        concat(array("text_digest"), coalesce(line_digests, array()))
    )
    return (
        _normalize_text(docs, "doc_id")
        .select("doc_id", "text_digest", digests.alias("line_no", "digest"))
        .join(broadcast_if_small(digest_lookup), "digest", "left")
        .where((col("line_no") == WHOLE_TEXT_LINE_NO) | col("license_id").isNotNull())
        .select("doc_id", "text_digest", "line_no", "license_id")
    )


def digest_catalog(catalog: DataFrame) -> DataFrame:
    """Return each entry's ``license_id`` and the ``digest`` of its normalized ``text`` (null if that is empty)."""
    return _normalize_text(catalog, "license_id").select(
        "license_id", col("text_digest").alias("digest")
    )


def _normalize_text(df: DataFrame, key_col: str) -> DataFrame:
    """Return the key column, the normalized newline-separated ``lines`` and the whole text's ``text_digest``."""
    stripped_text = regexp_replace(
        _replace(_replace(lower("text"), "\r\n", "\n"), "\r", "\n"),
        _IGNORED_PATTERN,
        "",
    )
    words = regexp_replace(
        _replace(stripped_text, "&", " and "), _PUNCTUATION_PATTERN, " "
    )
    words_df = df.select(
        key_col, concat(lit(" "), _replace(words, "\n", "\n ")).alias("words")
    )

    words = col("words")
    canonical_words = reduce(
        lambda text, variant: _replace(
            text, f" {variant}", f" {_CANONICAL_SPELLINGS[variant]}"
        ),
        _CANONICAL_SPELLINGS,
        words,
    )
    words = when(
        words.rlike(f" (?:{'|'.join(_CANONICAL_SPELLINGS)})"), canonical_words
    ).otherwise(words)
    normalized_df = words_df.select(key_col, _replace(words, " ", "").alias("lines"))

    # Ignore "All rights reserved" as part of the copyright line, unless it is the entire text.
    whole_text = _replace(col("lines"), "\n", "")
    digest = coalesce(
        _digest(_replace(whole_text, "allrightsreserved", "")), _digest(whole_text)
    )
    return normalized_df.withColumn("text_digest", digest)


def _digest(wording: Column) -> Column:
    return sha2(nullif(wording, lit("")), 256)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
