"""Test operators against brute-force reference implementations in plain Python."""

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lossbook.operators.components import connected_components
from lossbook.operators.ranking import stratified_sample, with_rank
from lossbook.operators.sequences import drop_consecutive_duplicates, running_totals
from lossbook.operators.timelines import join_as_of_day, merge_periods
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    make_df,
    get_physical_plan,
    collect_sorted,
    settings,
)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def day(number):
    return date(2024, 1, 1) + timedelta(number)


def make_skewed_steps():
    """Return (key, step) pairs in which only keys 0 and 1 are hot enough to be split into slices."""
    return [(key, step) for key in range(9) for step in range(6_000 if key < 2 else 40)]


@pytest.mark.parametrize("change_rate", [0, 0.002, 0.01, 0.5])
def test_drops_consecutive_duplicates_within_and_across_slices(
    spark, chance, change_rate
):
    rows, value = [], None
    for key, step in make_skewed_steps():
        value = (
            chance.choice(["a", "b", None]) if chance.random() < change_rate else value
        )
        rows.append((key, step, value))
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        run_starts = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        run_starts.append((key, None, None))
        expected += [
            (*start, *next_start[1:]) for start, next_start in pairwise(run_starts)
        ]
    input_rows = [(*row, 2) for row in rows] + [
        (key, step, "outdated", 1) for key, step, _ in rows[::9]
    ]
    steps_df = make_df(spark, input_rows, "key int, step int, value string, sent int")
    actual_df = drop_consecutive_duplicates(
        steps_df, "key", ["step"], tracked=["value"], tie_break=["sent"]
    )
    assert "rangepartitioning" in get_physical_plan(actual_df)
    assert collect_sorted(actual_df, "key", "step", "value", "next_run.*") == expected


def test_running_totals_within_and_across_slices(spark, chance):
    rows = [(key, step, chance.randint(-5, 9)) for key, step in make_skewed_steps()]
    totals = {0: 100, 1: 0, 2: -3, 3: 0}
    actual_df = running_totals(
        make_df(spark, rows, "key int, step int, value int"),
        make_df(spark, list(totals.items()), "key int, total int"),
        "key",
        ["step"],
        {"total": col("value")},
    )
    expected = []
    for key, step, value in rows:
        if key in totals:
            totals[key] += value
            expected.append((key, step, totals[key]))
    assert "_slice" in get_physical_plan(actual_df)
    assert collect_sorted(actual_df, "key", "step", "total") == expected


def test_as_of_join_handles_hot_key_and_nulls(spark, chance):
    keys = [0] * 6 + [None] * 3 + [1, 2, 3, 4]
    days = [None, *map(day, range(30))]
    rows = [
        (row_id, chance.choice(keys), chance.choice(days)) for row_id in range(20_000)
    ]
    timeline = [
        (key, day(offset)) for key in range(4) for offset in chance.sample(range(30), 5)
    ]
    actual_df = join_as_of_day(
        make_df(spark, rows, "id int, key int, day date"),
        make_df(spark, timeline, "key int, from_day date"),
        "key",
        "day",
        spread_by="id",
    )

    def get_effective_date(key, as_of_date):
        return max(
            (d for k, d in timeline if k == key and as_of_date and d <= as_of_date),
            default=None,
        )

    assert collect_sorted(actual_df) == [
        (*row, get_effective_date(*row[1:])) for row in rows
    ]


def test_out_of_order_period_merges_adjacent_periods(spark):
    periods = [(0, 100), (5, 6), (160, 170), (130, 130), (201, 201)]
    rows = [(1, day(start), day(end)) for start, end in periods]
    periods_df = make_df(spark, rows, "key int, start date, end date")
    merged_df = merge_periods(
        periods_df, "key", "start", "end", gap_days=30, totals=[F.count("*")]
    )
    assert collect_sorted(merged_df) == [
        (1, day(0), day(170), 4),
        (1, day(201), day(201), 1),
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_ranks_are_exact_despite_ties(spark, chance, size):
    rows = [(chance.choice([0, 0, 1, 2]), row_id) for row_id in range(size)]
    ranked_df, count = with_rank(
        make_df(spark, rows, "value int, id int"), ["value", "id"]
    )
    assert count == size
    assert collect_sorted(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted(rows), start=1)
    ]


def test_stratified_sample_is_exact_in_size_uniform_and_deterministic(spark):
    sizes = {"low": 30_001, "medium": 35, "high": 1, "other": 9}
    rates = {
        "low": Fraction(1, 100),
        "medium": Fraction(1, 5),
        "high": Fraction(1, 2),
        "no": 1,
    }
    df = make_df(
        spark, list(enumerate(Counter(sizes).elements())), "id long, band string"
    )
    sample = collect_sorted(stratified_sample(df, "band", "id", rates, seed=42))
    assert Counter(row[1:] for row in sample) == {
        ("low", 30_001 / 301): 301,
        ("medium", 5.0): 7,
        ("high", 1.0): 1,
    }
    low_quantiles = [
        row_id / sizes["low"] for row_id, band, _ in sample if band == "low"
    ]
    assert max(
        abs(quantile - i / 301) for i, quantile in enumerate(low_quantiles)
    ) < 2.5 / math.sqrt(301)
    assert (
        collect_sorted(
            stratified_sample(df.repartition(5), "band", "id", rates, seed=42)
        )
        == sample
    )
    assert collect_sorted(stratified_sample(df, "band", "id", rates, seed=43)) != sample


def test_connected_components_of_long_chains_stars_and_cycles(spark, chance):
    shuffled_chain = chance.sample(range(60), 60)
    ascending_chain = range(100, 140)
    star = range(200, 500)
    edges = [
        *pairwise(shuffled_chain),
        *pairwise(ascending_chain),
        *((499, leaf) for leaf in star),
    ]
    edges += [(600, 601), (601, 600), (700, 700)]
    components = [shuffled_chain, ascending_chain, star, [600, 601]]
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        collect_sorted(connected_components(make_df(spark, edges, "a long, b long")))
        == expected
    )


def reference_trimmed_outliers(amounts, max_passes):
    remaining, outliers = dict(enumerate(amounts)), []
    for pass_number in range(1, max_passes + 1):
        if len(set(remaining.values())) < 2:
            break
        mean = statistics.mean(remaining.values()).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
        stddev = statistics.stdev(remaining.values())
        for key, amount in list(remaining.items()):
            if (z_score := (amount - mean) / stddev) > 3:
                outliers.append(
                    (
                        key,
                        remaining.pop(key),
                        pass_number,
                        pytest.approx(float(z_score)),
                    )
                )
    return sorted(outliers)
