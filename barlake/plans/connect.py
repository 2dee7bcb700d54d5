"""Jobs over polled connector messages of the date dimension (JSON, with or without envelope)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.records import connect_record
from barlake.operators import transforms as T
from barlake.session import work_dir
from barlake.sources.sinks import append_evolving, read_evolving
from barlake.sources.tables import read_table

ENVELOPE_TOPIC = "pg-dim_date"
PLAIN_TOPIC = "pg-dim_date-plain"


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Connector messages with their record map (payload of enveloped topics); null when unparseable."""
    msgs = read_table(spark, root, "connect_envelopes")
    return msgs.withColumn("record", connect_record(F.col("topic"), F.col("value"), [ENVELOPE_TOPIC]))


def date_columns(record) -> dict:
    return {"date_id": record["date_id"].try_cast("int"),
            "date": F.timestamp_millis(T.field_as_epoch_ms(record, "date")),
            "timeframe": record["timeframe"]}


def quarantine(msgs: DataFrame, path: str) -> None:
    """Write messages whose value does not parse, with the reason, for later inspection."""
    bad = msgs.where(F.col("record").isNull())
    bad.select("offset", "topic", "kafka_time", "value",
               F.lit("unparseable").alias("reason")).write.mode("append").parquet(path)


def envelope_codec(spark: SparkSession, root: str) -> DataFrame:
    """Unwrap every parseable message into a typed date-dimension row; quarantine the rest."""
    msgs = messages(spark, root)
    quarantine(msgs, work_dir(spark, "envelope_quarantine"))
    rec = F.col("record")
    return msgs.where(rec.isNotNull()).select(
        "offset", "topic", (F.col("topic") == ENVELOPE_TOPIC).alias("has_schema"),
        *[c.alias(n) for n, c in date_columns(rec).items()])


PARSED = """
WITH v AS (SELECT * FROM connect_envelopes WHERE json_valid(value)),
o AS (SELECT *, CASE WHEN topic = 'pg-dim_date' THEN json_extract(value, '$.payload')
                     ELSE CAST(value AS JSON) END AS rec
      FROM v WHERE json_type(CAST(value AS JSON)) = 'OBJECT'),
r AS (SELECT * FROM o WHERE rec IS NOT NULL AND json_type(rec) = 'OBJECT')"""

ENVELOPE_CODEC_SQL = PARSED + """
SELECT "offset", topic, topic = 'pg-dim_date' AS has_schema,
       CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT)) AS date,
       json_extract_string(rec, '$.timeframe') AS timeframe
FROM r"""


def connect_date_transform(spark: SparkSession, root: str) -> DataFrame:
    """Date rows moved back 9 hours and appended to a keyless, schema-evolving sink table."""
    msgs = messages(spark, root)
    base = work_dir(spark, "connect_date_transform")
    quarantine(msgs, f"{base}/quarantine")
    rec = F.col("record")
    typed = msgs.where(rec.isNotNull()).select(
        "offset", F.struct(*[c.alias(n) for n, c in date_columns(rec).items()]).alias("r"))
    shifted = typed.select("offset", T.shift_struct_time(F.col("r"), "date").alias("r"))
    append_evolving(shifted.select("offset", "r.*"), f"{base}/dim_date_sink")
    return read_evolving(spark, f"{base}/dim_date_sink").select("offset", "date_id", "date",
                                                                 "timeframe")


CONNECT_DATE_TRANSFORM_SQL = PARSED + """
SELECT "offset", CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT) - 32400000) AS date,
       json_extract_string(rec, '$.timeframe') AS timeframe
FROM r"""


def plain_records(spark: SparkSession, root: str) -> DataFrame:
    msgs = messages(spark, root)
    return msgs.where((F.col("topic") == PLAIN_TOPIC) & F.col("record").isNotNull())


def epoch_shift(spark: SparkSession, root: str, field: str = "date",
                amount: int = T.NINE_HOURS_MS) -> DataFrame:
    """Subtract ``amount`` ms from a field of schemaless records; absent fields pass through."""
    rec = F.col("record")
    after = T.epoch_shift(field, amount)(rec)
    return plain_records(spark, root).select(
        "offset", T.has_field(rec, field).alias("field_present"),
        T.field_as_epoch_ms(rec, field).alias("date_before"),
        T.field_as_epoch_ms(after, field).alias("date_after"))


EPOCH_SHIFT_SQL = PARSED + """
SELECT "offset", json_exists(rec, '$.date') AS field_present,
       CAST(json_extract_string(rec, '$.date') AS BIGINT) AS date_before,
       CAST(json_extract_string(rec, '$.date') AS BIGINT) - 32400000 AS date_after
FROM r WHERE topic = 'pg-dim_date-plain'"""


def struct_time_shift(spark: SparkSession, root: str) -> DataFrame:
    """Move the timestamp field of structured records back 9 hours, truncated to milliseconds."""
    msgs = messages(spark, root)
    rec = F.col("record")
    typed = msgs.where((F.col("topic") == ENVELOPE_TOPIC) & rec.isNotNull()).select(
        "offset", F.struct(*[c.alias(n) for n, c in date_columns(rec).items()]).alias("r"))
    return typed.select("offset", F.col("r.date_id").alias("date_id"),
                        F.col("r.date").alias("date_before"),
                        T.shift_struct_time(F.col("r"), "date")["date"].alias("date_after"),
                        F.col("r.timeframe").alias("timeframe"))


STRUCT_TIME_SHIFT_SQL = PARSED + """
SELECT "offset", CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT)) AS date_before,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT) - 32400000) AS date_after,
       json_extract_string(rec, '$.timeframe') AS timeframe
FROM r WHERE topic = 'pg-dim_date'"""


def field_replace(spark: SparkSession, root: str, field: str = "date") -> DataFrame:
    """Set a field of schemaless records to 9999999999999 wherever the key exists."""
    rec = F.col("record")
    after = T.field_replace(field)(rec)
    return plain_records(spark, root).select(
        "offset", T.has_field(rec, field).alias("field_present"),
        rec["date_id"].try_cast("int").alias("date_id"),
        T.field_as_epoch_ms(after, field).alias("date"), rec["timeframe"].alias("timeframe"))


FIELD_REPLACE_SQL = PARSED + """
SELECT "offset", json_exists(rec, '$.date') AS field_present,
       CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       CASE WHEN json_exists(rec, '$.date') THEN 9999999999999 END AS date,
       json_extract_string(rec, '$.timeframe') AS timeframe
FROM r WHERE topic = 'pg-dim_date-plain'"""


def timestamp_convert(spark: SparkSession, root: str, offset: str = "+09:00") -> DataFrame:
    """The date field as a UTC instant and as wall-clock time at a fixed UTC offset."""
    msgs = messages(spark, root)
    rec = F.col("record")
    instant = T.field_as_instant(rec, "date")
    return msgs.where(rec.isNotNull()).select(
        "offset", rec["date_id"].try_cast("int").alias("date_id"), instant.alias("date_utc"),
        T.to_local_wallclock(instant, offset).alias("date_local"))


TIMESTAMP_CONVERT_SQL = PARSED + """
SELECT "offset", CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT)) AS date_utc,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT) + 32400000) AS date_local
FROM r"""

# The transform chain applied by ``transform_chain``: shift back one hour, then make a timestamp.
DEFAULT_CHAIN = (("epoch_shift", {"field": "date", "amount": 3_600_000}),
                 ("timestamp_convert", {"field": "date"}))


def transform_chain(spark: SparkSession, root: str, config=DEFAULT_CHAIN) -> DataFrame:
    """Apply a configured chain of record transforms, keeping topic, offset and record time."""
    msgs = messages(spark, root)
    rec = F.col("record")
    out = T.chain(config)(rec)
    return msgs.where(rec.isNotNull()).select(
        "offset", "topic", "kafka_time", rec["date_id"].try_cast("int").alias("date_id"),
        T.field_as_instant(out, "date").alias("date"))


TRANSFORM_CHAIN_SQL = PARSED + """
SELECT "offset", topic, kafka_time, CAST(json_extract_string(rec, '$.date_id') AS INTEGER) AS date_id,
       epoch_ms(CAST(json_extract_string(rec, '$.date') AS BIGINT) - 3600000) AS date
FROM r"""
