"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Run over ``odd`` (nulls, repeated rows and keys) and the smallest scale.
"""

from __future__ import annotations

import pytest

from barlake.plans import connect, series, snowflake
from tests.oracle import assert_same
# Jobs whose reference fixes a parameter or a scale-specific value elsewhere.
SKIP = {"partition_stats"}


def test_partition_stats_counts(spark, odd):
    df = snowflake.partition_stats(spark, odd)
    assert_same(df, odd, snowflake.PARTITION_STATS_SQL, ["partition_name", "row_count"])
    assert all(r["total_bytes"] > 0 for r in df.collect())
