"""Tests for quantile cut points against a sort-based reference implementation."""

import random
from datetime import date

import pytest

from pubweave.operators.quantiles import quantile_cuts
from tests.builders import make_df

COLUMN_NAMES = ["count", "value", "column"]
SCHEMA = "count double, value string, column date"


def reference_cut_points(values, parts):
    ordered = sorted(values, key=lambda value: (value is not None, value))
    return [ordered[i * len(ordered) // parts] for i in range(1, parts) if ordered]


@pytest.mark.parametrize("size, parts", [(0, 4), (1, 2), (5, 16), (900, 64), (901, 7)])
def test_cut_points_match_sort_based_reference(spark, many_tasks, size, parts):
    rng = random.Random(size)
    rows = [
        (
            rng.random(),
            rng.choice([None, "hot", f"site{rng.randrange(200)}"]),
            rng.choice([None, date(2020, 1, rng.randint(1, 31))]),
        )
        for _ in range(size)
    ]
    expected = {
        name: reference_cut_points([row[i] for row in rows], parts)
        for i, name in enumerate(COLUMN_NAMES)
    }
    assert quantile_cuts(make_df(spark, rows, SCHEMA), COLUMN_NAMES, parts) == expected


@pytest.mark.parametrize("columns, parts", [([], 4), (COLUMN_NAMES, 1)])
def test_rejects_empty_column_list_or_fewer_than_two_parts(spark, columns, parts):
    with pytest.raises(ValueError, match="at least two parts"):
        quantile_cuts(make_df(spark, [], SCHEMA), columns, parts)
