from __future__ import annotations

import json
import math
from dataclasses import replace

import pytest

from clickloom.functions.quoting import double_literal, identifier, text_literal
from clickloom.queries import rides
from clickloom.settings import from_jsonable, apply_overrides, to_jsonable
from clickloom.training import options
from clickloom.training.optimizers import Adam, Ftrl


@pytest.mark.parametrize("name", rides.RECIPES)
def test_recipe_round_trips_through_json(name):
    assert (
        from_jsonable(json.loads(json.dumps(to_jsonable(rides.RECIPES[name]))))
        == rides.RECIPES[name]
    )


def test_overrides_preserve_unspecified_fields():
    def with_overrides(settings, overrides):
        return from_jsonable(apply_overrides(to_jsonable(settings), overrides))

    assert with_overrides(options.DEEPFM, {"optimizer": {"rate": 1}}) == replace(
        options.DEEPFM, optimizer=Adam(1, decay=0.1)
    )
    assert (
        with_overrides(options.DEEPFM, {"optimizer": {"@type": "Ftrl"}}).optimizer
        == Ftrl()
    )
    assert with_overrides(rides.WIDE_DIN_SPEC, {"hashed": {"poi": 5}}).hashed == {
        "poi": 5
    }


def test_deserialization_rejects_unknown_types():
    with pytest.raises(ValueError, match="unknown type"):
        from_jsonable({"@type": "Popen"})


def test_quoted_identifiers_and_literals_round_trip_through_spark(spark):
    text = "it's a \\ `name`"
    numbers = [0.1 + 0.2, 1e-7, -math.inf]
    expressions = [
        f"{text_literal(text)} AS {identifier(text)}",
        *map(double_literal, numbers),
    ]
    row = spark.range(1).selectExpr(*expressions).first()
    assert (row[text], *row[1:]) == (text, *numbers)
