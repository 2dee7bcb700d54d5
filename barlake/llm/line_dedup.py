"""Removal of lines that many documents share, such as licence lines and menus.

Documents arrive in batches.  An index keeps how many documents hold each
line, as runs sorted by line hash.  A new batch first leaves out the lines that
the runs already know to be common, by an anti-join, and adds a run of its own.
Runs of one level are merged into one of the next, so few runs are ever open
and each count is rewritten only a few times.

Everything here is built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barlake.llm.tables import staged

_SPACE = " \t\n\x0b\x0c\r"
_HASH = ["high", "low"]
_ROW = ["row_high", "row_low"]


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z lower-cased."""
    line = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _hash128(names: list[str], *columns: Column) -> list[Column]:
    """Two independent 64-bit hashes."""
    return [F.xxhash64(*columns).alias(names[0]), F.xxhash64(F.lit(1), *columns).alias(names[1])]


class LineIndex:
    """How many documents hold each line, over all batches added so far.

    ``common_in``: documents from which on a line counts as common.
    ``fanout``: runs of one level that are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, common_in: int, fanout: int = 3):
        self.spark, self.common_in, self.fanout = spark, common_in, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents; each document belongs to one batch."""
        keys = docs.select(F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), line_key))).alias("key"))
        counted = keys.where("key <> ''").select(*_hash128(_HASH, F.col("key"))).groupBy(_HASH).agg(
            F.count("*").alias("docs"))
        for run in self._runs():
            counted = counted.join(run.where(F.col("docs") >= self.common_in), _HASH, "left_anti")
        self._put(counted, 0)

    def common(self) -> DataFrame:
        """Hashes of the lines found in enough documents."""
        return self._merged(self._runs()).where(F.col("docs") >= self.common_in).select(_HASH)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy(_HASH).agg(F.sum("docs").alias("docs"))

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions(_HASH), f"lines-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)


def drop_common_lines(docs: DataFrame, common_in: int = 10, batches: int = 4, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Remove lines found in at least ``common_in`` documents: ``doc_id, n_lines, n_dropped, kept``.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z.  Lines of white space alone always stay.  A common line
    goes everywhere, first occurrences included; the others stay, joined by line
    feeds.  Null and empty texts are one empty line.  Repeated rows count as
    documents of their own, and each gives a row, as do rows without an id.
    Other columns are ignored.  The documents are indexed in ``batches``.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    index = LineIndex(docs.sparkSession, common_in)
    for batch in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    row = _hash128(_ROW, F.coalesce("doc_id", F.lit(0)), F.col("text"))
    lines = docs.select(*row, F.posexplode(lines_of(F.col("text"))).alias("at", "line")).select(
        *_ROW, "at", *_hash128(_HASH, line_key(F.col("line"))))
    common = staged(index.common(), "common-lines")
    # Equal rows have equal places, so their lines may meet in one group.
    places = lines.join(common, _HASH, "left_semi").groupBy(_ROW).agg(F.sort_array(F.collect_set("at")).alias("at"))
    places = staged(places, "common-places")
    found = docs.select("*", *row).join(places, _ROW, "left").select(
        "doc_id", lines_of(F.col("text")).alias("lines"),
        F.coalesce("at", F.array().cast("array<int>")).alias("at"))
    # What stays lies between one dropped line and the next.
    before, after = F.concat(F.array(F.lit(-1)), "at"), F.concat("at", F.array(F.size("lines")))
    stretches = F.transform(F.arrays_zip(before.alias("a"), after.alias("b")),
                            lambda gap: F.slice("lines", gap["a"] + 2, gap["b"] - gap["a"] - 1))
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                        F.size("at").cast("long").alias("n_dropped"),
                        F.array_join(F.flatten(stretches), "\n").alias("kept"))
