"""Physical plans: filters reach the Parquet scan, scans read only needed columns, partitions prune."""

from __future__ import annotations

from pyspark.sql import functions as F

from barlake.plans import landing, snowflake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_to_the_scan(spark, small):
    plan = plan_text(landing.target_day_filter(spark, small))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_projection_reads_one_column(spark, small):
    plan = plan_text(landing.distinct_symbols(spark, small))
    assert "ReadSchema: struct<ticker:string>" in plan


def test_year_partitions_are_pruned(spark, small):
    fact, _ = snowflake.load_fact_partitions(spark, small)
    df = spark.read.parquet(fact).where(F.col("partition_year") == 2024)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(partition_year" in plan
    assert df.where(F.year("transaction_time") != 2024).count() == 0


def test_time_range_reader_prunes_years(spark, small):
    import datetime as dt
    from barlake.operators.layout import read_time_range
    fact, _ = snowflake.load_fact_partitions(spark, small)
    df = read_time_range(spark, fact, "transaction_time", dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(partition_year" in plan and "PushedFilters" in plan
    assert df.where(F.month("transaction_time") != 3).count() == 0
    want = spark.read.parquet(fact).where((F.col("transaction_time") >= "2024-03-01")
                                          & (F.col("transaction_time") < "2024-04-01")).count()
    assert df.count() == want
