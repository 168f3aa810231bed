"""Test order-dependent operators against pandas on skewed tables where one key holds half of the rows."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, nullif
from modelyard.operators.joins import join_lookup, union_tagged, split_by_tag
from modelyard.operators.ordering import OrderedGroups, with_position
from modelyard.operators.skew import SLICE, measure_skew
from tests.comparison import assert_same_rows, collect_rows

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def events() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    keys = np.where(
        rng.random(NUM_ROWS) < 0.5, "hot", rng.integers(200, size=NUM_ROWS).astype(str)
    ).astype(object)
    keys[rng.random(NUM_ROWS) < 0.25] = None
    columns = {
        "key": keys,
        "kind": rng.integers(3, size=NUM_ROWS),
        "value": rng.integers(-50, 50, size=NUM_ROWS),
    }
    return pd.DataFrame(
        {"id": np.sort(rng.choice(10**12, NUM_ROWS, replace=False)), **columns}
    )


@pytest.fixture
def stored(table, events):
    return table(
        events.sample(frac=1, random_state=0).values.tolist(),
        "id long, key string, kind int, value long",
    )


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in pdf.itertuples(index=False)
    ]


def test_window_functions_match_pandas_across_hot_key_slices(stored, events):
    result_df = (
        OrderedGroups.of(stored, ["id"], ["key"])
        .position("position")
        .position("kind_position", ["kind"])
        .sum_before("total", "value")
        .max_before("record", "value")
        .previous("before", nullif("kind", lit(0)))
        .following("after", "value", ["kind"])
        .statistics(
            {"mean": (avg("value"), ["kind"])},
            distinct={"variety": ("value", ["kind"])},
        )
        .rows()
    )
    by_key = events.groupby("key", dropna=False)
    by_kind = events.groupby(["key", "kind"], dropna=False)
    expected = events.assign(
        position=by_key.cumcount(),
        kind_position=by_kind.cumcount(),
        total=by_key.value.cumsum() - events.value,
        record=by_key.value.transform(lambda values: values.cummax().shift()),
        before=by_key.kind.shift().replace(0, np.nan),
        after=by_kind.value.shift(-1),
        variety=by_kind.value.transform("nunique"),
        mean=by_kind.value.transform("mean"),
    )
    assert_same_rows(result_df.select(*expected.columns), pandas_to_rows(expected))


def test_hot_key_slice_size_is_bounded(stored):
    skew = measure_skew(stored, ["key"], ["id"])
    slice_sizes = (
        skew.with_slices(stored.where(skew.is_hot)).groupBy("key", SLICE).count()
    )
    assert skew.hot_groups == 2
    assert slice_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 8


def test_with_position_orders_by_code_point_and_microsecond_with_nulls_first(table):
    texts = [None, "", '"', "10", "2", "Z", "\\", "a", "я", "￮", "😀"]
    rows = [
        (text, datetime(2024, 3, 10, 2, 30, 0, microsecond))
        for text in texts
        for microsecond in range(20)
    ]
    numbered_df = with_position(
        table(rows[::-1], "text string, moment timestamp_ntz"), ["text", "moment"]
    )
    assert [row[:2] for row in collect_rows(numbered_df.orderBy("position"))] == rows


def test_join_lookup_handles_skewed_keys_without_broadcast(
    stored, events, without_broadcasts
):
    joined_df = join_lookup(stored, stored.groupBy("key").count(), ["key"])
    assert_same_rows(
        joined_df,
        pandas_to_rows(
            events.assign(
                count=events.groupby("key", dropna=False).id.transform("size")
            )
        ),
    )


def test_union_tagged_preserves_duplicates_and_is_reversible(table):
    union_df = union_tagged(
        {
            "train": table([(1, 5), (1, 5)], "x int, y int"),
            "test": table([(2,)], "x int"),
        }
    )
    assert [
        collect_rows(split_df) for split_df in split_by_tag(union_df, "train", "test")
    ] == [[(1, 5), (1, 5)], [(2, None)]]
