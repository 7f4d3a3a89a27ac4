"""Tests for correlations between charted series pairs: results and shuffle size."""

import random
import re

import numpy as np
import pytest

from seriesmill.operators.correlation import compute_pair_correlations
from seriesmill.schemas import VIEW_PICKS
from tests.helpers import create_df, observations, collect_sorted_rows


def generate_monthly_values(seed, n_months, last_year=2024):
    """Generate random values for the ``n_months`` up to the end of ``last_year``, oldest first."""
    rng = random.Random(seed)
    end = (last_year + 1) * 12
    return {
        f"{month // 12}-{month % 12 + 1:02d}-01": rng.randint(50, 150)
        for month in range(end - n_months, end)
    }


def get_shuffle_bytes(plan):
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plan
    )
    return sum(
        float(size) * {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}[unit]
        for size, unit in sizes
    )


def test_long_series_is_not_shuffled_once_per_pair(spark, capsys):
    long_ids, short_ids = (0, 1_000), range(1, 201)
    series = {key: generate_monthly_values(key, 1_000) for key in long_ids} | {
        key: generate_monthly_values(key, 4) for key in short_ids
    }
    picks = [
        (long_id + short_id, key)
        for long_id in long_ids
        for short_id in short_ids
        for key in (long_id, short_id)
    ]
    correlations_df = compute_pair_correlations(
        create_df(spark, picks, VIEW_PICKS), observations(spark, series)
    )
    assert [row.n_months for row in correlations_df.collect()] == [3] * 400

    correlations_df.explain("formatted")
    naive_shuffle_bytes = 400 * 1_000 * 8
    assert 0 < get_shuffle_bytes(capsys.readouterr().out) < naive_shuffle_bytes / 10


def test_empty_picks_return_no_pairs(spark):
    assert (
        collect_sorted_rows(
            compute_pair_correlations(
                create_df(spark, [], VIEW_PICKS),
                observations(spark, {1: generate_monthly_values(1, 3)}),
            )
        )
        == []
    )
