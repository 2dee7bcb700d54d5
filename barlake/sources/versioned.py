"""Tables refreshed by overwrite: each refresh writes a new version folder; readers take the newest.

A version counts only once Spark has committed it (its ``_SUCCESS`` marker
exists), so readers see either the old table or the new one, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.files import _fs


def write_version(df: DataFrame, base: str) -> str:
    path = f"{base}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version(spark: SparkSession, base: str) -> str:
    fs, root = _fs(spark, base)
    done = [s.getPath().toString() for s in fs.listStatus(root)
            if s.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                s.getPath(), "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no committed version under {base}")
    return max(done)


def read_current(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, base))
