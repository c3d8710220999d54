"""Tests that histogram-based order statistics and medians exactly match a full sort."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.operators.order_statistics import RankedColumns, exact_medians

double_lists = st.lists(
    st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=30
)
bigint_lists = st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=30)


def assert_finds_every_rank(spark, values):
    ranked = RankedColumns(
        spark.createDataFrame(pa.table({"x": [*values, None]})), {"x": "x"}
    )
    assert ranked.count("x") == len(values)
    actual = ranked.values_at(("x", rank) for rank in range(1, len(values) + 1))
    assert list(actual.values()) == sorted(values)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(double_lists | bigint_lists)
def test_ranks_match_sort_for_arbitrary_values(spark, values):
    assert_finds_every_rank(spark, values)


@pytest.mark.parametrize(
    "values",
    [
        [2**62 + step for step in (0, 1, 2, 3, 2**20, 2**40, 2**50)],
        [-(2**63) + step for step in range(5)],
        [1 + step * 2.0**-52 for step in (0, 1, 2, 3, 2**20, 2**40)],
        [step * 5e-324 for step in (-2, -1, 0, 1, 200, 201, 202)],
    ],
    ids=["large ids", "least ids", "neighbouring doubles", "subnormal doubles"],
)
def test_ranks_match_sort_for_closely_spaced_values(spark, values):
    assert_finds_every_rank(spark, values)


def test_exact_medians_match_numpy_on_large_input(spark):
    columns = {
        "spread": "double(xxhash64(id)) / 1e9",
        "crowded": "1 + hash(id) * 1e-22",
        "tied": "IF(id % 3 = 0, 7D, double(id % 1000))",
        "two_heaps": "IF(id % 2 = 0, -1e300, 3e300)",
        "odd_count": "IF(id > 0, double(id), NULL)",
    }
    df = spark.range(200_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    table = df.toArrow()
    expected = {name: np.median(table[name].drop_null()) for name in columns} | {
        "empty": None
    }
    median_exprs = {name: name for name in columns} | {"empty": "double(NULL)"}
    assert exact_medians(df, median_exprs) == expected


def test_out_of_range_rank_raises_index_error(spark):
    with pytest.raises(IndexError):
        RankedColumns(spark.range(3), {"id": "id"}).values_at([("id", 4)])
