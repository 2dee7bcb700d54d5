"""Rule-based quality filtering of texts, as one projection of built-in functions.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are or from at an not have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le les des et en un une du est que pour dans qui par sur pas au plus avec "
    "el los las y del se por con no su para es al lo como más o pero sus"
).split()


class Rule(NamedTuple):
    """A document fails when ``metric`` lies outside ``[low, high]`` and it has at least ``from_words`` words."""

    name: str
    metric: str
    low: float
    high: float
    from_words: int = 0


#: The verdict's thresholds.  Ratios are per word unless the name says otherwise.
RULES = (
    Rule("too_short", "n_words", 10, float("inf")),
    Rule("repeated_passages", "repeat_ratio", 0, 0.2),
    Rule("word_length", "mean_word_chars", 1.5, 20),
    Rule("symbols", "symbol_ratio", 0, 0.1),
    Rule("few_stop_words", "stop_ratio", 0.02, 1, from_words=100),
    Rule("repeated_lines", "dup_line_ratio", 0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first occurrence included."""
    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, i, e: F.coalesce(F.get(rows, i)["h"] == e["h"], F.lit(False))
        repeated = _let(pairs, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda e, i: same(rows, i - 1, e) | same(rows, i + 1, e)), lambda e: e["i"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(repeated, start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    any_twice = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
    return F.when(F.size(words) > WINDOW, _let(windows, any_twice)).otherwise(F.lit(0))


def text_metrics(text: Column) -> Column:
    """A struct of the counts that the rules use."""
    def from_words(words: Column, text: Column) -> Column:
        lines = _let(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
                     lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))
        stops = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        fixed = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_repeat_words": _repeat_words(words),
            "n_stop_words": F.size(stops),
        }
        return _let(lines, lambda x: F.struct(*[c.cast("long").alias(name) for name, c in {
            **fixed, "n_lines": x["n"], "n_dup_lines": x["n"] - x["different"]}.items()]))

    def split(trimmed: Column, text: Column) -> Column:
        return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+"))

    return _let(F.coalesce(text, F.lit("")),
                lambda t: _let(split(F.btrim(t, F.lit(SPACES)), t), lambda w: from_words(w, t)))


def failed_rules(metrics: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a document with these metrics breaks.

    The metrics are bound once, so that a filter on the result measures each text once.
    """
    return _let(metrics, lambda m: F.array_compact(F.array(*_broken(m, rules))))


def _broken(metrics: Column, rules: Sequence[Rule]) -> list[Column]:
    words = F.greatest(metrics["n_words"], F.lit(1))
    values = {
        "n_words": metrics["n_words"],
        "mean_word_chars": metrics["word_chars"] / words,
        "symbol_ratio": metrics["n_symbols"] / words,
        "repeat_ratio": metrics["n_repeat_words"] / words,
        "stop_ratio": metrics["n_stop_words"] / words,
        "dup_line_ratio": metrics["n_dup_lines"] / F.greatest(metrics["n_lines"], F.lit(1)),
    }
    return [F.when((metrics["n_words"] >= r.from_words) & ~values[r.metric].between(r.low, r.high), F.lit(r.name))
            for r in rules]


def score_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                  metrics: str = "metrics", failed: str = "failed_rules") -> DataFrame:
    """Add the metrics struct and the array of broken rules to every row.

    Columns already named like the two added ones are replaced.  An empty,
    blank or null text has no words and breaks ``too_short``.
    """
    measured = docs.withColumn(metrics, text_metrics(F.col(text)))
    return measured.withColumn(failed, failed_rules(F.col(metrics), rules))
