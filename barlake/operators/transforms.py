"""Record transforms for connector messages, usable in batch and streaming plans.

A record is a ``map<string,string>`` parsed from a JSON object, so a transform
can tell an absent field from a null one, as schemaless connector records do.
Each transform maps a record column to a record column; a chain applies a
configured list of them in order.  Typed output is projected at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.calendar import epoch_ms_to_wallclock, wallclock_to_epoch_ms

NINE_HOURS_MS = 32_400_000
REPLACEMENT_EPOCH_MS = 9_999_999_999_999
# Text form of a timestamp inside a record: UTC wall clock to the millisecond.
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# ISO instant accepted in string fields by the timestamp converter.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"

Transform = Callable[[Column], Column]


def has_field(record: Column, field: str) -> Column:
    return F.map_contains_key(record, field)


def set_field(record: Column, field: str, value: Column) -> Column:
    """Record with ``field`` set to ``value`` (as text), other fields untouched."""
    return F.map_concat(F.map_filter(record, lambda k, v: k != field),
                        F.create_map(F.lit(field), value.cast("string")))


def field_as_epoch_ms(record: Column, field: str) -> Column:
    """A field holding epoch milliseconds (a JSON number) as long; other text gives null."""
    return F.trim(record[field]).try_cast("bigint")


def field_as_instant(record: Column, field: str) -> Column:
    """A field as a UTC instant: epoch ms, an ISO instant string, or converted record text."""
    text = F.trim(record[field])
    ms = text.try_cast("bigint")
    iso = F.when(text.rlike(ISO_INSTANT_PATTERN), F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"))
    plain = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"),
                   text.try_cast("timestamp_ntz"))
    wall = F.coalesce(iso, plain)
    return F.coalesce(F.timestamp_millis(ms), F.timestamp_millis(wallclock_to_epoch_ms(wall)))


def epoch_shift(field: str, amount: int) -> Transform:
    """Subtract ``amount`` ms from a numeric field; an absent field passes through, null stays null."""
    def apply(record: Column) -> Column:
        shifted = set_field(record, field, field_as_epoch_ms(record, field) - F.lit(amount))
        return F.when(has_field(record, field), shifted).otherwise(record)
    return apply


def field_replace(field: str, value: int = REPLACEMENT_EPOCH_MS) -> Transform:
    """Set ``field`` to a constant wherever the key exists, even with a null value."""
    def apply(record: Column) -> Column:
        return F.when(has_field(record, field), set_field(record, field, F.lit(value))).otherwise(record)
    return apply


def timestamp_convert(field: str) -> Transform:
    """Convert ``field`` to a timestamp (kept in the record as UTC text to the millisecond)."""
    def apply(record: Column) -> Column:
        ts = field_as_instant(record, field)
        text = F.date_format(epoch_ms_to_wallclock(F.unix_millis(ts)), RECORD_TIME_FORMAT)
        return F.when(has_field(record, field), set_field(record, field, text)).otherwise(record)
    return apply


TRANSFORMS: dict[str, Callable[..., Transform]] = {
    "epoch_shift": epoch_shift,
    "field_replace": field_replace,
    "timestamp_convert": timestamp_convert,
}


def chain(config: Sequence[tuple[str, dict]]) -> Transform:
    """Compose configured transforms, applied in the configured order."""
    steps = [TRANSFORMS[name](**params) for name, params in config]

    def apply(record: Column) -> Column:
        for step in steps:
            record = step(record)
        return record
    return apply


def shift_struct_time(rec: Column, field: str = "date", amount_ms: int = NINE_HOURS_MS) -> Column:
    """Struct record with a timestamp field moved back by ``amount_ms``, truncated to ms; nulls pass."""
    shifted = F.timestamp_millis(F.unix_millis(rec[field]) - F.lit(amount_ms))
    return rec.withField(field, shifted)


def to_local_wallclock(instant: Column, offset: str = "+09:00") -> Column:
    """Wall-clock time of an instant at a fixed UTC offset (a zone conversion, not a shift)."""
    utc_wall = epoch_ms_to_wallclock(F.unix_millis(instant))
    return F.convert_timezone(F.lit("UTC"), F.lit(offset), utc_wall)
