"""JSON records: bar messages of the bar topic and Connect envelopes.

Messages are parsed once into ``map<string,string>`` so that an absent key
can be told apart from a JSON null, and numbers given as text still parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.text import norm_ticker, strip_ws

# Keys every bar message must carry (values may be null).
BAR_VALUE_KEYS = ("Open", "High", "Low", "Close", "Volume")

# Wall-clock bar time: 'yyyy-MM-dd HH:mm:ss', also with 'T' and fractional seconds; no zone.
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

BAR_COLUMNS = ("ticker", "datetime", "timeframe", "open", "high", "low", "close", "volume")

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("bad_json", "no_ticker", "no_time", "bad_time", "missing_field")

# Connect schema of the date dimension as written by the JSON converter with schemas enabled.
DATE_DIM_CONNECT_SCHEMA = (
    '{"type":"struct","fields":['
    '{"type":"int32","optional":false,"field":"date_id"},'
    '{"type":"int64","optional":false,"name":"org.apache.kafka.connect.data.Timestamp",'
    '"version":1,"field":"date"},'
    '{"type":"string","optional":false,"field":"timeframe"}],'
    '"optional":false,"name":"dim_date"}'
)


def json_object(text: Column) -> Column:
    """Parse text as a JSON object into a string map; anything else gives null."""
    return F.from_json(strip_ws(text), "map<string,string>")


NUMBER_PADDING = '" '


def json_double(v: Column) -> Column:
    """A JSON number or numeric string as double; NaN and unreadable text give null."""
    d = F.btrim(v, F.lit(NUMBER_PADDING)).try_cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def json_whole(v: Column) -> Column:
    """A whole number, also written as '1234.0'; anything else gives null."""
    s = F.btrim(v, F.lit(NUMBER_PADDING))
    d = s.try_cast("double")
    whole = F.when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.0e18), d.cast("bigint"))
    return F.coalesce(s.try_cast("bigint"), whole)


def parse_bar_time(v: Column) -> Column:
    t = strip_ws(v)
    return F.when(t.rlike(BAR_TIME_PATTERN), F.translate(t, "T", " ").try_cast("timestamp_ntz"))


def bar_checks(m: Column) -> dict[str, Column]:
    """First stage of decoding: normalised ticker, parsed time and key presence, each once."""
    has_all = F.lit(True)
    for key in BAR_VALUE_KEYS:
        has_all = has_all & F.map_contains_key(m, key)
    return {"_tk": norm_ticker(m["Ticker"]), "_ts": parse_bar_time(m["Datetime"]),
            "_no_time": m["Datetime"].isNull(), "_has_all": has_all}


def bar_reason(m: Column) -> Column:
    """Second stage: the reject reason from the first stage's columns (null when valid)."""
    tk = F.col("_tk")
    return (F.when(m.isNull(), "bad_json")
             .when(tk.isNull() | (tk == ""), "no_ticker")
             .when(F.col("_no_time"), "no_time")
             .when(F.col("_ts").isNull(), "bad_time")
             .when(~F.col("_has_all"), "missing_field"))


def bar_values(m: Column) -> dict[str, Column]:
    """Third stage: typed bar columns, null for rejected messages."""
    ok = F.col("reason").isNull()
    return {
        "ticker": F.when(ok, F.col("_tk")),
        "datetime": F.when(ok, F.col("_ts")),
        "timeframe": F.when(ok, m["Timeframe"]),
        "open": F.when(ok, json_double(m["Open"])),
        "high": F.when(ok, json_double(m["High"])),
        "low": F.when(ok, json_double(m["Low"])),
        "close": F.when(ok, json_double(m["Close"])),
        "volume": F.when(ok, json_whole(m["Volume"])),
    }


def encode_bar(ticker: Column, ts: Column, timeframe: Column, open_: Column, high: Column,
               low: Column, close: Column, volume: Column) -> Column:
    """Flat JSON bar message; Timeframe only when present, null prices kept as null."""
    base = [ticker.alias("Ticker"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("Datetime")]
    values = [open_.alias("Open"), high.alias("High"), low.alias("Low"), close.alias("Close"),
              volume.alias("Volume")]
    opts = {"ignoreNullFields": "false"}
    with_tf = F.to_json(F.struct(*base, timeframe.alias("Timeframe"), *values), opts)
    without_tf = F.to_json(F.struct(*base, *values), opts)
    return F.when(timeframe.isNull(), without_tf).otherwise(with_tf)


def connect_record(topic: Column, value: Column, envelope_topics: list[str]) -> Column:
    """The record map of a Connect message: the payload on enveloped topics, else the object."""
    top = json_object(value)
    return F.when(topic.isin(*envelope_topics), json_object(top["payload"])).otherwise(top)


def wrap_envelope(record: Column, schema_json: str = DATE_DIM_CONNECT_SCHEMA) -> Column:
    """JSON text ``{"schema": ..., "payload": record}`` as the converter writes it."""
    payload = F.to_json(record, {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), payload, F.lit("}"))
