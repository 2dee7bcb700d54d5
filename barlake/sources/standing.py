"""Tables that outlive a job, changed together or not at all.

A set of tables lives in one folder.  A change writes its data files first,
where no reader looks, and then publishes one small log entry that lists the
folders of every table.  Readers take the newest entry, so they see all of a
change or none of it, and a job that fails before publishing leaves nothing
behind but unused files.  Facts that must move with the data, such as how far a
source has been read, are saved in the same entry.

Large tables are sliced, by month for instance, so that a change can replace the
slices it touches and leave the files of all others alone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from barlake.sources.files import _fs, exists


class ConflictError(RuntimeError):
    """Another change was published first; start over from the tables as they are now."""


@dataclass
class Entry:
    """What the tables consist of after a change: folders by table and slice, and saved facts."""

    number: int = 0
    parts: dict[str, list[list[str]]] = field(default_factory=dict)
    saved: dict[str, object] = field(default_factory=dict)


class StandingTables:
    """The tables under ``base``, with their declared ``schemas`` (types or DDL).

    ``slices`` gives the tables that are kept in slices, each with the SQL
    expression that names a row's slice.  Tables exist from the start and are
    empty until a change fills them.
    """

    def __init__(self, spark: SparkSession, base: str, schemas: dict[str, StructType | str],
                 slices: dict[str, str] | None = None):
        self.spark, self.base, self.slices = spark, base.rstrip("/"), slices or {}
        self.schemas = {t: StructType.fromDDL(s) if isinstance(s, str) else s for t, s in schemas.items()}

    def current(self) -> Entry:
        """The newest published entry."""
        log = f"{self.base}/_log"
        if not exists(self.spark, log):
            return Entry()
        fs, path = _fs(self.spark, log)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        newest = max((n for n in names if n.endswith(".json") and n[0].isdigit()), default=None)
        if newest is None:
            return Entry()
        text = self.spark.read.text(f"{log}/{newest}", wholetext=True).first()[0]
        return Entry(**json.loads(text))

    def saved(self, name: str, default=None):
        """A fact that was saved with the last change, or one before it."""
        return self.current().saved.get(name, default)

    def read(self, table: str, slices: Iterable | None = None, entry: Entry | None = None) -> DataFrame:
        """The table as last published, or as of ``entry``; with ``slices``, only their rows."""
        wanted = None if slices is None else {str(s) for s in slices}
        folders = [folder for name, folder in (entry or self.current()).parts.get(table, [])
                   if wanted is None or name in wanted]
        schema = self.schemas[table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.base}/{f}" for f in folders])

    def change(self) -> "Change":
        return Change(self)

    def reset(self) -> None:
        """Empty all tables and forget what was saved.  Nothing else ever does."""
        now = self.current()
        self._publish(Entry(now.number + 1))

    def _publish(self, entry: Entry) -> None:
        log = f"{self.base}/_log"
        fs, draft = _fs(self.spark, f"{log}/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(entry.__dict__).encode()))
        out.close()
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log}/{entry.number:012d}.json")
        if fs.exists(target) or not fs.rename(draft, target):
            fs.delete(draft, False)
            raise ConflictError(f"entry {entry.number} of {self.base} was published by another job")


class Change:
    """One change to the tables.  Nothing is visible before ``publish``."""

    def __init__(self, tables: StandingTables):
        self.tables, self.start, self.id = tables, tables.current(), uuid.uuid4().hex[:12]
        self.parts = {name: list(parts) for name, parts in self.start.parts.items()}
        self.steps = 0

    def read(self, table: str, slices: Iterable | None = None) -> DataFrame:
        """The table as it was when the change began."""
        return self.tables.read(table, slices, self.start)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table; returns them, read from the written files."""
        new = self._write(table, rows)
        self.parts[table] = self.parts.get(table, []) + new
        return self.tables.read(table, entry=Entry(parts={table: new}))

    def replace(self, table: str, rows: DataFrame, slices: Iterable | None = None) -> DataFrame:
        """Put rows in the place of the table, or of the given slices; returns them, read from the written files."""
        new = self._write(table, rows)
        gone = None if slices is None else {str(s) for s in slices}
        kept = [part for part in self.parts.get(table, []) if gone is not None and part[0] not in gone]
        self.parts[table] = kept + new
        return self.tables.read(table, entry=Entry(parts={table: new}))

    def merge(self, table: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Put rows in the place of those with the same key and add the others; returns them as ``append`` does.

        The key must settle a row's slice and hold no nulls.  Only slices that
        receive rows are rewritten.
        """
        new = self._write(table, rows)
        written = self.tables.read(table, entry=Entry(parts={table: new}))
        touched = {name for name, _ in new}
        held = [part for part in self.parts.get(table, []) if part[0] in touched]
        if held:
            others = self.tables.read(table, entry=Entry(parts={table: held})).join(written.select(*key), key, "left_anti")
            new = new + self._write(table, others)
        self.parts[table] = [part for part in self.parts.get(table, []) if part[0] not in touched] + new
        return written

    def publish(self, **saved) -> Entry:
        """Make the change visible, together with the facts to save."""
        entry = Entry(self.start.number + 1, self.parts, self.start.saved | saved)
        self.tables._publish(entry)
        return entry

    def _write(self, table: str, rows: DataFrame) -> list[list[str]]:
        """Write the rows to new folders, one for each slice: pairs of slice and folder."""
        self.steps += 1
        folder = f"{table}/{self.id}-{self.steps}"
        path = f"{self.tables.base}/{folder}"
        rows = rows.select(*self.tables.schemas[table].fieldNames())
        if table not in self.tables.slices:
            rows.write.parquet(path)
            return [["", folder]]
        rows = rows.withColumn("_slice", F.expr(self.tables.slices[table]).cast("string"))
        rows.hint("rebalance", "_slice").write.partitionBy("_slice").parquet(path)
        fs, at = _fs(self.tables.spark, path)
        names = sorted(s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory())
        return [[name.split("=", 1)[1], f"{folder}/{name}"] for name in names]
