"""Jobs over the trade warehouse: validation, enrichment, partitioned loads and layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barlake.functions.calendar import calendar_columns
from barlake.functions.text import strip_ws
from barlake.operators import layout as L
from barlake.operators import quality as Q
from barlake.schemas import SNOWFLAKE_SCHEMAS
from barlake.session import work_dir
from barlake.sources.tables import read_table
from barlake.sources.standing import StandingTables
from barlake.sources.versioned import read_current, write_version

FACT = "fact_stock_market"
TABLES = ["fact_stock_market", "dim_stocks", "dim_companies", "dim_exchanges", "dim_countries"]

YEARS = [2023, 2024]  # trades of other years are outside the warehouse
TRADES_BY_YEAR = {FACT: "year(transaction_time)"}

# Primary keys of the warehouse tables present.
PRIMARY_KEYS = {
    "fact_stock_market": ["transaction_id", "transaction_time"],
    "dim_stocks": ["stock_id"],
    "dim_companies": ["company_id"],
    "dim_exchanges": ["exchange_id"],
    "dim_countries": ["country_id"],
}
# Foreign keys whose parent table is present.
FOREIGN_KEYS = [
    Q.ForeignKey("fact_stock_market", "stock_id", "dim_stocks", "stock_id"),
    Q.ForeignKey("fact_stock_market", "company_id", "dim_companies", "company_id"),
    Q.ForeignKey("fact_stock_market", "country_id", "dim_countries", "country_id"),
    Q.ForeignKey("fact_stock_market", "exchange_id", "dim_exchanges", "exchange_id"),
    Q.ForeignKey("dim_stocks", "company_id", "dim_companies", "company_id"),
    Q.ForeignKey("dim_stocks", "exchange_id", "dim_exchanges", "exchange_id"),
    Q.ForeignKey("dim_companies", "country_id", "dim_countries", "country_id"),
    Q.ForeignKey("dim_exchanges", "country_id", "dim_countries", "country_id"),
]
# Value checks of the schema on the tables present; a null value passes.
CHECKS = [
    Q.Check("dim_companies", "founded_year", "founded_year > 0"),
    Q.Check("dim_exchanges", "founded_year", "founded_year > 0"),
    Q.Check("dim_stocks", "market_cap", "market_cap >= 0"),
    Q.Check("fact_stock_market", "price", "price >= 0"),
    Q.Check("fact_stock_market", "volume", "volume >= 0"),
]


def not_null_columns(table: str) -> list[str]:
    """Columns declared NOT NULL: every key and id column (and the fact's trade time)."""
    return [f.name for f in SNOWFLAKE_SCHEMAS[table].fields if not f.nullable]


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in TABLES}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values held by several rows, and rows with a null key, per table."""
    t = tables(spark, root)
    return union_all([Q.duplicate_keys(t[n], n, PRIMARY_KEYS[n]) for n in TABLES])


KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'fact_stock_market' AS table_name,
         transaction_id || '|' || strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS key_value
  FROM fact_stock_market
  UNION ALL SELECT 'dim_stocks', stock_id FROM dim_stocks
  UNION ALL SELECT 'dim_companies', company_id FROM dim_companies
  UNION ALL SELECT 'dim_exchanges', exchange_id FROM dim_exchanges
  UNION ALL SELECT 'dim_countries', country_id FROM dim_countries)
SELECT table_name, key_value, count(*) AS n_rows FROM k GROUP BY ALL
HAVING key_value IS NULL OR count(*) >= 2"""


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values with no matching parent row, with the number of child rows holding each."""
    t = tables(spark, root)
    return union_all([Q.orphans(t[fk.child], t[fk.parent], fk) for fk in FOREIGN_KEYS])


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS fk_column, c.{fk.column} AS key_value, "
    f"count(*) AS n_rows FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
    f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL) GROUP BY 1, 2, 3"
    for fk in FOREIGN_KEYS)


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a value check, with the failed columns of each row."""
    t = tables(spark, root)
    return union_all([Q.failed_checks(t[n], n, PRIMARY_KEYS[n], CHECKS) for n in TABLES])


CHECK_VIOLATIONS_SQL = """
WITH r AS (
  SELECT 'fact_stock_market' AS table_name,
         transaction_id || '|' || strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS key_value,
         list_filter([CASE WHEN price < 0 THEN 'price' END, CASE WHEN volume < 0 THEN 'volume' END],
                     lambda x: x IS NOT NULL) AS failed
  FROM fact_stock_market
  UNION ALL SELECT 'dim_stocks', stock_id, list_filter([CASE WHEN market_cap < 0 THEN 'market_cap' END],
                                                       lambda x: x IS NOT NULL) FROM dim_stocks
  UNION ALL SELECT 'dim_companies', company_id,
         list_filter([CASE WHEN founded_year <= 0 THEN 'founded_year' END], lambda x: x IS NOT NULL)
  FROM dim_companies
  UNION ALL SELECT 'dim_exchanges', exchange_id,
         list_filter([CASE WHEN founded_year <= 0 THEN 'founded_year' END], lambda x: x IS NOT NULL)
  FROM dim_exchanges)
SELECT * FROM r WHERE len(failed) > 0"""


def snowflake_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and rule (zero counts included).

    Violating rows are kept whole, with their rules, in one side table for each table.
    """
    t = tables(spark, root)
    side = work_dir(spark, "snowflake_violations")
    annotated = []
    expected = []
    for name in TABLES:
        fks = [(fk, t[fk.parent]) for fk in FOREIGN_KEYS if fk.child == name]
        nn = not_null_columns(name)
        rows = Q.annotate_rules(t[name], name, PRIMARY_KEYS[name], nn, fks, CHECKS)
        rows.where(F.size("rules") > 0).write.parquet(f"{side}/{name}")
        annotated.append(spark.read.parquet(f"{side}/{name}").select(F.lit(name).alias("table_name"), "rules"))
        expected += [(name, r) for r in Q.rule_names(name, nn, FOREIGN_KEYS, CHECKS)]
    counts = (union_all(annotated).select("table_name", F.explode("rules").alias("rule"))
                   .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations")))
    rules = spark.createDataFrame(expected, "table_name string, rule string")
    return (rules.join(counts, ["table_name", "rule"], "left")
                 .select("table_name", "rule", F.coalesce("n_violations", F.lit(0)).alias("n_violations")))


def _quality_sql() -> str:
    """Reference SQL of the quality report, one count per table and rule."""
    def key_sql(table: str) -> str:
        cols = PRIMARY_KEYS[table]
        part = ", ".join(cols)
        nulls = " OR ".join(f"{c} IS NULL" for c in cols)
        return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, count(*) AS n_violations FROM "
                f"(SELECT {part}, count(*) OVER (PARTITION BY {part}) AS c FROM {table}) "
                f"WHERE {nulls} OR c > 1")
    parts = []
    for table in TABLES:
        parts.append(key_sql(table))
        parts += [f"SELECT '{table}', 'not_null:{c}', count(*) FROM {table} WHERE {c} IS NULL"
                  for c in not_null_columns(table)]
        parts += [f"SELECT '{table}', 'foreign_key:{fk.column}', count(*) FROM {table} c "
                  f"WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
                  f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
                  for fk in FOREIGN_KEYS if fk.child == table]
        parts += [f"SELECT '{table}', 'check:{c.column}', count(*) FROM {table} WHERE NOT ({c.rule})"
                  for c in CHECKS if c.table == table]
    return "\nUNION ALL\n".join(parts)


SNOWFLAKE_QUALITY_REPORT_SQL = _quality_sql()


TRADE = ["transaction_id", "transaction_time", "price", "volume", "transaction_type", "stock_id", "company_id",
         "exchange_id", "country_id"]


def trade_warehouse(spark: SparkSession, base: str) -> StandingTables:
    """The warehouse under ``base``: five tables, trades by year, and what was refused for each."""
    refused = {f"refused_{name}": StructType([*(StructField(f.name, f.dataType) for f in schema.fields),
                                              StructField("reasons", ArrayType(StringType()))])
               for name, schema in SNOWFLAKE_SCHEMAS.items()}
    return StandingTables(spark, base, SNOWFLAKE_SCHEMAS | refused, TRADES_BY_YEAR)


def snowflake_constrained_load(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load the warehouse so that all its constraints hold; returns the accepted trades.

    Tables load after those that they refer to, and foreign keys are checked
    against accepted rows only, so a refusal carries over to all rows that
    depend on it.  Refused rows are kept with their reasons.  All tables of
    ``base`` change at once: readers see the old warehouse until the new one is whole.
    """
    warehouse = trade_warehouse(spark, base or work_dir(spark, "trade_warehouse"))
    change, accepted = warehouse.change(), {}
    for name in reversed(TABLES):  # from countries to trades
        fks = [(fk, accepted[fk.parent]) for fk in FOREIGN_KEYS if fk.child == name]
        rows = Q.annotate_rules(read_table(spark, root, name).distinct(), name, PRIMARY_KEYS[name],
                                not_null_columns(name), fks, CHECKS)
        if name == FACT:
            outside = F.coalesce(~F.year("transaction_time").isin(YEARS), F.lit(False))
            rows = rows.withColumn("rules", F.when(outside, F.array_append("rules", F.lit("range:transaction_time")))
                                   .otherwise(F.col("rules")))
        path = work_dir(spark, f"checked_{name}")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        accepted[name] = change.replace(name, rows.where(F.size("rules") == 0))
        change.replace(f"refused_{name}", rows.where(F.size("rules") > 0).withColumnRenamed("rules", "reasons"))
    change.publish()
    return warehouse.read(FACT).select(*TRADE)


def _constrained_sql(select: str) -> str:
    """Reference SQL over the accepted rows, ``ok_<table>``: each table keeps rows that pass, given those before it."""
    parts = []
    for table in reversed(TABLES):
        key = ", ".join(PRIMARY_KEYS[table])
        tests = [f"{c} IS NOT NULL" for c in not_null_columns(table)]
        tests += [f"coalesce({c.rule}, true)" for c in CHECKS if c.table == table]
        tests += [f"{fk.column} IN (SELECT {fk.parent_column} FROM ok_{fk.parent})" for fk in FOREIGN_KEYS
                  if fk.child == table]
        if table == FACT:
            tests.append("year(transaction_time) IN (2023, 2024)")
        parts.append(f"ok_{table} AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS held FROM "
                     f"(SELECT DISTINCT * FROM {table})) WHERE held = 1 AND {' AND '.join(tests)})")
    return "WITH " + ",\n".join(parts) + "\n" + select


SNOWFLAKE_CONSTRAINED_LOAD_SQL = _constrained_sql(f"SELECT {', '.join(TRADE)} FROM ok_{FACT}")


def market_activity(trades: DataFrame, exchanges: DataFrame, countries: DataFrame) -> DataFrame:
    """Trades, volume bought and sold, and value traded per month and exchange, with the exchange's own country.

    Trades are added up before they meet their exchange, so the joins see a few rows per exchange.
    """
    kind = F.lower(strip_ws(F.col("transaction_type")))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    sums = trades.groupBy(F.trunc(F.to_date("transaction_time"), "month").alias("month"), "exchange_id").agg(
        F.count(F.lit(1)).alias("n_trades"), total(F.when(kind == "buy", F.col("volume"))).alias("buy_volume"),
        total(F.when(kind == "sell", F.col("volume"))).alias("sell_volume"),
        total(F.col("price") * F.col("volume")).cast("double").alias("traded_value"))
    places = exchanges.select("exchange_id", "exchange_name", "country_id").join(countries, "country_id", "left")
    return sums.join(places, "exchange_id", "left").select(
        "month", "exchange_id", "exchange_name", "country_name", "continent", "n_trades", "buy_volume", "sell_volume",
        "traded_value")


def market_activity_report(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Monthly activity per exchange, from the warehouse under ``base`` after a load that keeps all constraints."""
    base = base or work_dir(spark, "trade_warehouse")
    snowflake_constrained_load(spark, root, base)
    warehouse = trade_warehouse(spark, base)
    return market_activity(*(warehouse.read(t) for t in (FACT, "dim_exchanges", "dim_countries")))


MARKET_ACTIVITY_REPORT_SQL = _constrained_sql(r"""
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, exchange_id, exchange_name, n.country_name,
       n.continent, count(*) AS n_trades,
       CAST(coalesce(sum(volume) FILTER (WHERE lower(trim(transaction_type, E' \t\n\r')) = 'buy'), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(volume) FILTER (WHERE lower(trim(transaction_type, E' \t\n\r')) = 'sell'), 0) AS BIGINT) AS sell_volume,
       coalesce(sum(price * volume), 0) AS traded_value
FROM ok_fact_stock_market JOIN ok_dim_exchanges e USING (exchange_id)
LEFT JOIN ok_dim_countries n ON n.country_id = e.country_id GROUP BY 1, 2, 3, 4, 5""")


def snowflake_join(spark: SparkSession, root: str) -> DataFrame:
    """Every trade with its stock, company, exchange and country attributes (left joins by id)."""
    t = tables(spark, root)
    f = t[FACT].select("transaction_id", "transaction_time", "price", "volume", "stock_id",
                       "company_id", "exchange_id", "country_id")
    out = (f.join(t["dim_stocks"].select("stock_id", "stock_symbol", "market_cap"), "stock_id", "left")
            .join(t["dim_companies"].select("company_id", "company_name"), "company_id", "left")
            .join(t["dim_exchanges"].select("exchange_id", "exchange_name"), "exchange_id", "left")
            .join(t["dim_countries"].select("country_id", "country_name", "continent"), "country_id",
                  "left"))
    return out.select("transaction_id", "transaction_time", "price", "volume", "stock_id",
                      "stock_symbol", "market_cap", "company_name", "exchange_name", "country_name",
                      "continent")


SNOWFLAKE_JOIN_SQL = """
SELECT f.transaction_id, f.transaction_time, f.price, f.volume, f.stock_id, s.stock_symbol,
       s.market_cap, c.company_name, e.exchange_name, n.country_name, n.continent
FROM fact_stock_market f
LEFT JOIN dim_stocks s ON s.stock_id = f.stock_id
LEFT JOIN dim_companies c ON c.company_id = f.company_id
LEFT JOIN dim_exchanges e ON e.exchange_id = f.exchange_id
LEFT JOIN dim_countries n ON n.country_id = f.country_id"""


def load_fact_partitions(spark: SparkSession, root: str, years=(2023, 2024)) -> tuple[str, str]:
    """Write trades into yearly half-open partitions; returns (partitions path, rejects path)."""
    base = work_dir(spark, "fact_partitions")
    ranges = L.yearly_ranges(min(years), max(years))
    L.write_range_partitions(read_table(spark, root, FACT), "transaction_time", ranges,
                             f"{base}/fact", f"{base}/rejects")
    return f"{base}/fact", f"{base}/rejects"


def snowflake_partitioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Trades loaded into 2023 and 2024 partitions, read back; others are rejected."""
    fact, rejects = load_fact_partitions(spark, root)
    kept = spark.read.parquet(fact).select("transaction_id", "transaction_time",
                                           F.col("partition_year").cast("int").alias("partition_year"))
    bad = spark.read.parquet(rejects).select("transaction_id", "transaction_time",
                                             F.lit(None).cast("int").alias("partition_year"))
    return kept.unionByName(bad).withColumn("rejected", F.col("partition_year").isNull())


SNOWFLAKE_PARTITIONED_LOAD_SQL = """
SELECT transaction_id, transaction_time,
       CAST(CASE WHEN transaction_time >= TIMESTAMP '2023-01-01' AND transaction_time < TIMESTAMP '2024-01-01' THEN 2023
            WHEN transaction_time >= TIMESTAMP '2024-01-01' AND transaction_time < TIMESTAMP '2025-01-01' THEN 2024
       END AS INTEGER) AS partition_year,
       NOT (transaction_time >= TIMESTAMP '2023-01-01' AND transaction_time < TIMESTAMP '2025-01-01') AS rejected
FROM fact_stock_market"""


def range_partition_write(spark: SparkSession, root: str, first: int = 2015,
                          last: int = 2025) -> DataFrame:
    """Landing rows written into yearly partitions 2015..2025; rows outside go to a reject table."""
    base = work_dir(spark, "range_partition_write")
    rows = read_table(spark, root, "stock_data")
    L.write_range_partitions(rows, "datetime", L.yearly_ranges(first, last), f"{base}/parts",
                             f"{base}/rejects")
    kept = spark.read.parquet(f"{base}/parts").select(
        "id", F.col("partition_year").cast("int").alias("partition_year"))
    bad = spark.read.parquet(f"{base}/rejects").select("id", F.lit(None).cast("int").alias("partition_year"))
    return kept.unionByName(bad)


RANGE_PARTITION_WRITE_SQL = """
SELECT id, CAST(CASE WHEN year(datetime) BETWEEN 2015 AND 2025 THEN year(datetime) END AS INTEGER)
       AS partition_year
FROM stock_data"""


def stock_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("stock_id").agg(F.avg("price").alias("avg_price"),
                                        F.sum("volume").alias("total_volume"))


def stock_summary_view(spark: SparkSession, root: str) -> DataFrame:
    """Per-stock average price and total volume, saved as a table refreshed by a new version."""
    base = work_dir(spark, "stock_summary")
    write_version(stock_summary(read_table(spark, root, FACT)), base)
    return read_current(spark, base)


STOCK_SUMMARY_VIEW_SQL = """
SELECT stock_id, avg(price) AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume
FROM fact_stock_market GROUP BY 1"""


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """The trade fact laid out for filters on stock, time, price or volume; read back."""
    path = work_dir(spark, "fact_clustered")
    L.clustered_write(read_table(spark, root, FACT), path, ["stock_id", "transaction_time", "price", "volume"],
                      bloom=["stock_id"], least_files=256)
    return spark.read.parquet(path)


CLUSTERED_WRITE_SQL = "SELECT * FROM fact_stock_market"


PARTITION_STATS_SQL = """
SELECT 'fact_stock_market_' || year(transaction_time) AS partition_name, count(*) AS row_count
FROM fact_stock_market
WHERE transaction_time >= TIMESTAMP '2023-01-01' AND transaction_time < TIMESTAMP '2025-01-01'
GROUP BY 1"""


def partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count and stored bytes of each yearly partition of the trade fact."""
    fact, _ = load_fact_partitions(spark, root)
    stats = L.partition_stats(spark, fact, "partition_year")
    return stats.select(F.concat(F.lit("fact_stock_market_"), F.col("partition_year").cast("string"))
                        .alias("partition_name"), "row_count", "total_bytes")


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension: calendar attributes of every distinct trade time."""
    times = read_table(spark, root, FACT).select("transaction_time").where(
        F.col("transaction_time").isNotNull()).distinct()
    cols = calendar_columns(F.col("transaction_time"))
    return times.select("transaction_time", *[c.alias(n) for n, c in cols.items()])


CALENDAR_ATTRIBUTES_SQL = """
SELECT DISTINCT transaction_time, CAST(year(transaction_time) AS INTEGER) AS year,
       CAST(quarter(transaction_time) AS INTEGER) AS quarter, CAST(month(transaction_time) AS INTEGER) AS month,
       CAST(day(transaction_time) AS INTEGER) AS day, CAST(isodow(transaction_time) AS INTEGER) AS day_of_week,
       CAST(hour(transaction_time) AS INTEGER) AS hour, CAST(minute(transaction_time) AS INTEGER) AS minute,
       CAST(dayofyear(transaction_time) AS INTEGER) AS day_of_year,
       date_trunc('day', transaction_time) AS day_start
FROM fact_stock_market WHERE transaction_time IS NOT NULL"""
