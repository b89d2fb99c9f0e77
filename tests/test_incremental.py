"""Tests that merges, refreshes and repairs are idempotent and independent of batching."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from stayframe.analytics import occupancy
from stayframe.plans import jobs, merges
from tests.comparing import collect_sorted_rows
from tests.datasets import day


def split_into_overlapping_batches(df):
    """Split rows by hash into two batches, with about a third of the rows in both."""
    bucket = pmod(xxhash64(*df.columns), lit(3))
    return [df.filter(bucket != 0), df.filter(bucket != 1)]


def test_revenue_restatement_is_zero_without_updates(spark, worked_dir):
    assert (
        collect_sorted_rows(
            jobs.revenue_restatement(spark, worked_dir), "revenue_change"
        )
        == [(0,)] * 4
    )
