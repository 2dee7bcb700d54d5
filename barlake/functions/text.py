"""Text clean-up and number parsing for symbols, quotes and volumes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTF-8 byte-order mark as it appears at the start of exported CSV files.
BYTE_ORDER_MARK = "﻿"


WHITESPACE = " \t\n\r\f\v"


def strip_ws(c: Column) -> Column:
    """Trim all leading and trailing white space (not only blanks)."""
    return F.btrim(c, F.lit(WHITESPACE))


def norm_ticker(c: Column) -> Column:
    """Ticker symbol as compared everywhere: trimmed and upper-cased."""
    return F.upper(F.trim(c))


def symbol_from_list(c: Column) -> Column:
    """Symbol from a list line: byte-order mark removed, trimmed, upper-cased; blank gives null."""
    s = F.upper(strip_ws(F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")))
    return F.when(s != "", s)


def parse_price(c: Column) -> Column:
    """'1,234.50' -> 1234.5; empty, 'n/a' and other text -> null."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast("double")


def parse_percent(c: Column) -> Column:
    """'-1.5%' -> -1.5 (percent points, not a fraction)."""
    return F.regexp_replace(F.trim(c), "%", "").try_cast("double")


def parse_volume(c: Column) -> Column:
    """Volume text with thousands commas and an upper-case K or M suffix.

    '1.5M' -> 1500000, '2K' -> 2000, '1,200' -> 1200; '1B', '-', '' and null -> null.
    """
    s = F.regexp_replace(F.trim(c), ",", "")
    return (F.when(s.contains("M"), F.regexp_replace(s, "M", "").try_cast("double") * 1e6)
             .when(s.contains("K"), F.regexp_replace(s, "K", "").try_cast("double") * 1e3)
             .otherwise(s.try_cast("double")))
