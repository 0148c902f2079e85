from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm.language_id import LanguageModel
from clickloom.llm.recurrent import init_parameters, window_logits
from clickloom.llm.sampling import sample_per_label
from clickloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, ToxicityOptions
from tests.llm.corpora import (
    DOCS_SCHEMA,
    generate_words,
    text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SYLLABLES = {
    "aa": "ba de fi go hu ka",
    "bb": "ba de sch ung keit ö",
    "cc": "жи ла но ст ка ро",
}


def post(seed: int, inserted_words: list[str]) -> str:
    words = generate_words(seed, 20 + seed % 90)
    position = random.Random(seed).randrange(len(words))
    return text(words[:position], inserted_words, words[position:])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.5, param.shape)
        for name, param in init_parameters(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(4, 3, 2))
    mask = np.arange(4)[:, None] < [4, 2]
    weights = rng.normal(size=2)
    input_grad, gradients = window_logits(parameters, inputs, mask)[1](weights)
    for values, gradient in [
        (inputs, input_grad),
        *((parameters[name], gradients[name]) for name in parameters),
    ]:
        for index in np.ndindex(values.shape):
            baseline = window_logits(parameters, inputs, mask)[0] @ weights
            values[index] += 1e-7
            numerical_grad = (
                window_logits(parameters, inputs, mask)[0] @ weights - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)


def test_detects_unseen_insult_variants_at_any_position(table):
    # "zorgl" with any suffix is a synthetic insult.
    labelled = [(i, post(i, [f"zorgl{i}"] * (i % 5 == 0))) for i in range(300)]
    labels = table(
        LABELS_SCHEMA,
        *[(i, int(i % 5 == 0)) for i in range(300)],
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(table(DOCS_SCHEMA, *labelled, (2, None))), labels
    )

    long_doc = generate_words("book", 200_000)
    toxic = [post(i, [f"“ZORGL{i}”"]) for i in range(1000, 1050)] + [
        text(long_doc, ["zorglish"]),
        "zorgly",
    ]
    clean = [post(i, []) for i in range(2000, 2050)] + [
        text(long_doc),
        None,
        "",
        "",
        "?!",
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, *[(None, content) for content in toxic + clean])
    )
    filtered_df = model.drop_toxic(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and [row.text for row in filtered_df.collect()] == clean
    )
    assert [row.score for row in model.score(docs).collect()][-4:] == [0, 0, 0, 0]


def test_toxicity_model_learns_word_order():
    def build_posts(post_seeds):
        return pa.array(
            [
                post(seed, ["you", "grub"] if seed % 2 else ["grub", "you"])
                for seed in post_seeds
            ]
        )

    short_seeds = [seed for seed in range(9000) if seed % 90 < 10]
    model = ToxicityModel.train(
        build_posts(short_seeds[:800]),
        np.array(short_seeds[:800]) % 2,
        ToxicityOptions(),
    )
    predicted = (
        model.score_texts(build_posts(short_seeds[800:])).to_numpy()
        >= TOXICITY_THRESHOLD
    )
    assert np.mean(predicted == np.array(short_seeds[800:]) % 2) > 0.95


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_toxicity_score_is_zero_when_a_class_is_missing(table, labels):
    docs = table(DOCS_SCHEMA, (1, "some words"))
    model = ToxicityModel.fit(docs, table(LABELS_SCHEMA, *labels))
    assert (
        model.score(docs).collect() == [(1, 0.0)]
        and model.score(table(DOCS_SCHEMA)).isEmpty()
    )


def test_identifies_language_of_held_out_texts(table):
    labelled = [
        (text(generate_words(i, 200, vocab)), lang)
        for lang, vocab in SYLLABLES.items()
        for i in range(20)
    ]
    model = LanguageModel.fit(
        table(
            "text string, lang string",
            *labelled,
            (None, "dd"),
            ("12", "ee"),
            ("words", None),
        )
    )
    unseen = {
        text(generate_words(-n, n, vocab)): lang
        for lang, vocab in SYLLABLES.items()
        for n in (12, 80, 3000)
    }
    unseen[
        text(
            generate_words(0, 2000, SYLLABLES["aa"]),
            generate_words(1, 90_000, SYLLABLES["bb"]),
        ).upper()
    ] = "bb"
    unseen |= dict.fromkeys([None, "", "1 + 2"], "und")
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, *[(None, content) for content in [*unseen, "qqq wxyz"]])
    )
    *predictions, unknown_lang_row = model.identify(docs).collect()
    assert [(row.closest, row.language) for row in predictions] == [
        (lang, lang) for lang in unseen.values()
    ]
    assert all(0 <= row.margin <= 1 for row in predictions)
    assert (unknown_lang_row.closest, unknown_lang_row.language) == ("aa", "und")


def test_fit_with_zero_one_or_too_many_languages(table):
    docs = table(
        "doc_id long, text string, lang string",
        (1, "a", "aa"),
        (1, "a", "aa"),
        (2, "b", "bb"),
    )
    assert LanguageModel.fit(docs.limit(0)).identify(docs).first() == (
        1,
        "und",
        0.0,
        "und",
    )
    model = LanguageModel.fit(docs.where("doc_id = 1"))
    assert [row[1:] for row in model.identify(docs).collect()] == [
        ("aa", 1.0, "aa")
    ] * 3
    assert model.identify(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(docs, max_languages=1)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("label", col("id") < 7)
    samples = [
        sorted(sample_per_label(df.repartition(count), lit(2), 100).collect())
        for count in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 57
