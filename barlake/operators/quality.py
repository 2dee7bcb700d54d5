"""Constraint checks re-expressed as DataFrame jobs: keys, not-null, foreign keys, value checks.

Nothing is enforced on write; each rule is evaluated as a report.  Parent
key sets are joined as they are (dimensions are small, so adaptive execution
broadcasts them when their measured size allows, and shuffles otherwise).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    rule: str  # SQL predicate over ``column``; a null value passes

    def violated(self) -> Column:
        return F.coalesce(~F.expr(self.rule), F.lit(False))


def key_value(cols: list[str], schema: StructType) -> Column:
    """Printable key: parts joined by '|', timestamps as 'yyyy-MM-dd HH:mm:ss'; null if a part is null."""
    parts = []
    for c in cols:
        dtype = schema[c].dataType.typeName()
        parts.append(F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if dtype.startswith("timestamp")
                     else F.col(c).cast("string"))
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.concat_ws("|", *parts))


def duplicate_keys(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """(table_name, key_value, n_rows) for keys held by 2+ rows, plus one row counting null keys."""
    kv = key_value(key, df.schema)
    counts = df.select(kv.alias("key_value")).groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    out = counts.where(F.col("key_value").isNull() | (F.col("n_rows") >= 2))
    return out.select(F.lit(table).alias("table_name"), "key_value", "n_rows")


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Non-null foreign-key values with no parent row, and how many child rows hold each."""
    keys = parent.select(F.col(fk.parent_column).alias("_k")).distinct()
    vals = child.where(F.col(fk.column).isNotNull()).select(F.col(fk.column).cast("string").alias("_v"))
    missing = vals.join(keys, vals["_v"] == keys["_k"].cast("string"), "left_anti")
    return missing.groupBy("_v").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"),
        F.col("_v").alias("key_value"), "n_rows")


def failed_checks(df: DataFrame, table: str, key: list[str], checks: list[Check]) -> DataFrame:
    """Rows failing at least one check: key value and the failed columns in alphabetical order."""
    mine = sorted((c for c in checks if c.table == table), key=lambda c: c.column)
    if not mine:
        return df.sparkSession.createDataFrame([], "table_name string, key_value string, failed array<string>")
    failed = F.filter(F.array(*[F.when(c.violated(), F.lit(c.column)) for c in mine]),
                      lambda x: x.isNotNull())
    out = df.select(key_value(key, df.schema).alias("key_value"), failed.alias("failed"))
    return out.where(F.size("failed") > 0).select(F.lit(table).alias("table_name"), "key_value", "failed")


def annotate_rules(df: DataFrame, table: str, key: list[str], not_null: list[str],
                   fks: list[tuple[ForeignKey, DataFrame]], checks: list[Check]) -> DataFrame:
    """Each row with ``rules``: the names of every rule it breaks (empty when clean)."""
    kv = key_value(key, df.schema)
    # Keys held by several rows, found by a (map-side combined) count, then joined back: a key
    # shared by very many rows never gathers them in one task, and null keys never join.
    shared = (df.where(kv.isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*key, F.lit(True).alias("_shared")))
    out = df.join(shared, key, "left")
    out = out.withColumn("_pk", kv.isNull() | F.col("_shared").isNotNull()).drop("_shared")
    flags = [F.when(F.col("_pk"), F.lit("primary_key"))]
    flags += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in not_null]
    for i, (fk, parent) in enumerate(fks):
        keys = parent.select(F.col(fk.parent_column).alias(f"_fk{i}")).distinct()
        out = out.join(keys, out[fk.column] == keys[f"_fk{i}"], "left")
        flags.append(F.when(F.col(fk.column).isNotNull() & F.col(f"_fk{i}").isNull(),
                            F.lit(f"foreign_key:{fk.column}")))
    flags += [F.when(c.violated(), F.lit(f"check:{c.column}")) for c in checks if c.table == table]
    rules = F.filter(F.array(*flags), lambda x: x.isNotNull())
    drop = ["_pk"] + [f"_fk{i}" for i in range(len(fks))]
    return out.withColumn("rules", rules).withColumn("key_value", kv).drop(*drop)


def rule_names(table: str, not_null: list[str], fks: list[ForeignKey], checks: list[Check]) -> list[str]:
    return (["primary_key"] + [f"not_null:{c}" for c in not_null]
            + [f"foreign_key:{fk.column}" for fk in fks if fk.child == table]
            + [f"check:{c.column}" for c in checks if c.table == table])
