import random
from datetime import date, datetime, timedelta

import pytest

from starloom.operators.asof import join_as_of_day
from starloom.operators.skew import WINDOW_LIMIT
from starloom.operators.versions import (
    build_change_log,
    get_latest_version,
    classify_merge_outcomes,
    build_validity_intervals,
)
from tests.support import create_df, sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

# A limit of 1 makes every version history too long for a window, which exercises the fallback path.
parametrize_window_limit = pytest.mark.parametrize("window_limit", [WINDOW_LIMIT, 1])


@pytest.fixture
def versions(spark):
    first_key_rows = [
        (1, 1, "a"),
        (1, 2, "a"),
        (1, 3, "b"),
        (1, 3, "b"),
        (1, 4, "a"),
        (1, 5, None),
    ]
    return create_df(
        spark,
        "k int, at int, v string",
        [*first_key_rows, (2, 9, None), (3, 1, None), (3, 2, "c")],
    )


def test_latest_version_preserves_nulls(versions):
    assert collect_sorted(get_latest_version(versions, "k", "at")) == [
        (1, 5, None),
        (2, 9, None),
        (3, 2, "c"),
    ]


@parametrize_window_limit
def test_validity_intervals_start_only_at_changes(versions, window_limit):
    assert collect_sorted(
        build_validity_intervals(versions, "k", "at", window_limit)
    ) == [
        (1, 1, 1, 3, False, "a"),
        (1, 2, 3, 4, False, "b"),
        (1, 3, 4, 5, False, "a"),
        (1, 4, 5, None, True, None),
        (2, 1, 9, None, True, None),
        (3, 1, 1, 2, False, None),
        (3, 2, 2, None, True, "c"),
    ]


@parametrize_window_limit
def test_changes_to_and_from_null_are_logged(versions, window_limit):
    expected = [
        (1, 3, "v", "a", "b"),
        (1, 4, "v", "b", "a"),
        (1, 5, "v", "a", None),
        (3, 2, "v", None, "c"),
    ]
    assert (
        collect_sorted(build_change_log(versions, "k", "at", window_limit)) == expected
    )


def test_merge_outcomes_compare_all_except_ignored_columns(spark):
    stored_df = create_df(
        spark, "k int, at int, v string", [(1, 1, None), (2, 1, "a"), (3, 1, "a")]
    )
    batch_df = create_df(
        spark, "k int, at int, v string", [(1, 2, None), (2, 2, None), (4, 2, None)]
    )
    expected = [(1, "unchanged"), (2, "updated"), (4, "inserted")]
    assert (
        collect_sorted(classify_merge_outcomes(stored_df, batch_df, "k", ignore=["at"]))
        == expected
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = random.Random(2)
    timestamps = [
        datetime(2023, 11, 20) + timedelta(hours=hours)
        for hours in rng.sample(range(0, 6000, 6), 200)
    ]
    versions = [
        (rng.choice([1] * 30 + [2, 3]), ts, value)
        for value, ts in enumerate(timestamps)
    ]
    days = [
        None,
        *(date(2023, 10, 25) + timedelta(offset) for offset in range(0, 400, 3)),
    ]
    rows = [(key, day) for key in (None, 1, 2, 3, 4) for day in days]

    def find_version_as_of(key, day):
        candidates = [
            version[1:]
            for version in versions
            if day and version[0] == key and version[1].date() <= day
        ]
        return max(candidates, default=(None, None))

    duplicated_df = create_df(spark, "k int, at timestamp_ntz, v int", versions * 2)
    joined_df = join_as_of_day(
        create_df(spark, "k int, day date", rows), duplicated_df, "k", "day", "at"
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*row, *find_version_as_of(*row)) for row in rows
    )
