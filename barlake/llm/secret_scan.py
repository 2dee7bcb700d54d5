"""Secrets in texts: known token formats, and literals that reach sensitive names.

Three fixed formats are always reported.  Beyond them, source and
configuration syntax is read as name-literal pairs.  A name assigned from
another name takes over its literals, so ``x = "..."; password = x`` marks the
literal at ``x``.  A literal is reported when its name and its look together
score high enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from barlake.llm.tables import map_batches

KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_HEX_BYTE = np.isin(np.arange(256), list(b"0123456789abcdef"))

_QUOTED = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)"""
_NAME = re.compile(r"""(?<![\w.$-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|=(?!=)|:(?!/))[ \t]*+""")
_VALUE = re.compile(rf"""{_QUOTED}|[^\s"'`,;#(){{}}\[\]<>+]++""")
_ADDED = re.compile(rf"(?:[ \t]*+\+[ \t]*+(?:{_QUOTED}|[A-Za-z_][\w.]*+))*+")
_TERM = re.compile(rf"""{_QUOTED}|[^\s"'`+]++""")
_REFERENCE = re.compile(r"[${}]*+([A-Za-z_][\w.-]*+)[${}]*+")
_PARAMETER = re.compile(r"&[\w.%-]++=")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: Words of a name that make its value sensitive, with their weight.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3,
             "credential": 3, "credentials": 3, "auth": 2, "private": 1, "access": 1, "signing": 1, "api": 1,
             "client": 1, "key": 1, "encryption": 1, "bearer": 3}
#: Last words of names that describe a secret but do not hold one.
DESCRIBING = {"count", "length", "len", "size", "name", "url", "uri", "path", "type", "limit", "ttl", "field", "file"}
THRESHOLD = 4


class Secret(NamedTuple):
    """``value`` is where the secret itself starts; ``start`` includes its name."""

    kind: str
    start: int
    end: int
    value: int


def fixed_formats(text: str, may_have_hex: bool = True) -> list[Secret]:
    """The three fixed formats by start, then by kind."""
    found = []
    if "=" in text or ":" in text:
        found += [Secret("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [Secret("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 16]
    if may_have_hex:
        found += [Secret("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def name_score(name: str) -> int:
    """How strongly a variable or setting name says that its value is secret."""
    words = [w.lower() for w in _WORDS.findall(name)]
    return 0 if not words or words[-1] in DESCRIBING else sum(SENSITIVE.get(w, 0) for w in set(words))


def literal_score(literal: str) -> int:
    """How much a literal looks like a generated or chosen secret, from 0 to 3."""
    return _look(Counter(literal), len(literal), literal[:1] + literal[-1:], "${" in literal)


def _look(counts: Counter, length: int, ends: str, template: bool) -> int:
    """``literal_score`` from a literal's characters, its first and last one, and whether it has a placeholder."""
    if length < 8 or template or ends == "<>" or counts.keys() <= set("*xX.") or any(map(str.isspace, counts)):
        return 0
    bits = -math.fsum(n / length * math.log2(n / length) for n in counts.values())
    kinds = {"a" if "a" <= c <= "z" else "A" if "A" <= c <= "Z" else "0" if "0" <= c <= "9" else "" for c in counts}
    return (bits >= 2.5) + (len(kinds) >= 2) + (length >= 16 and bits >= 3)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Every name that gets a value, with the places of the value's terms.

    A value may hold further names, as in ``INFO: db_pwd=...``; they follow with their own values.
    """
    plain_end = 0
    strings: deque[tuple[int, int]] = deque()  # quoted terms not yet passed; a value inside one ends with it
    for m in _NAME.finditer(text):
        while strings and strings[0][1] <= m.start():
            strings.popleft()
        limit = strings[0][1] - 1 if strings and strings[0][0] <= m.start() else len(text)
        start, end = m.end(), plain_end
        if start >= plain_end:
            value = _VALUE.match(text, start, limit) if start < limit else None
            if not value:
                continue
            end = value.end()
        if text[start] not in "\"'`":
            plain_end = end
            if text[m.start() - 1: m.start()] in ("?", "&") and (after := _PARAMETER.search(text, start, end)):
                yield m[1], [(start, after.start())]  # a parameter of an address ends at the next one
                continue
        terms = [(start, end), *(t.span() for t in _TERM.finditer(text, end, _ADDED.match(text, end, limit).end()))]
        if limit == len(text):
            strings += [t for t in terms if text[t[0]] in "\"'`"]
        yield m[1], terms


def assigned_secrets(text: str) -> list[Secret]:
    """Literals that reach a sensitive name, directly or over other names."""
    if "=" not in text and ":" not in text:
        return []
    latest: dict[str, int] = {}  # a name's last assignment so far
    strength, sources, literals = [], [], []
    for target, terms in assignments(text):
        used, own = [], []
        for start, end in terms:
            if text[start] in "\"'`":
                own.append((start + 1, end - 1))
            elif (other := _REFERENCE.fullmatch(text, start, end)) and other[1] in latest:
                used.append(latest[other[1]])
            else:
                own.append((start, end))
        latest[target] = len(strength)
        strength.append(name_score(target))
        sources.append(used)
        literals.append(own)
    # An assignment is as sensitive as the most sensitive one that its value reaches; those all come later.
    for i in reversed(range(len(strength))):
        for j in sources[i]:
            strength[j] = max(strength[j], strength[i])
    by_end: dict[int, list[tuple[int, int]]] = {}
    for sensitive, own in zip(strength, literals):
        for start, end in own if sensitive >= 2 else ():
            by_end.setdefault(end, []).append((start, sensitive))
    # Literals with one end are read once, from the shortest on; the longest that counts covers the others.
    found = []
    for end, group in by_end.items():
        counts, done, longest, template = Counter(), end, None, text.rfind("${", min(group)[0], end)
        for start, sensitive in sorted(group, reverse=True):
            counts.update(text[start:done])
            done = start
            look = _look(counts, end - start, text[start] + text[end - 1], template >= start) if start < end else 0
            if look and sensitive + look >= THRESHOLD:
                longest = start
        if longest is not None:
            found.append(Secret("assign", longest, end, longest))
    return found


def scan(texts: Iterable[str | None]) -> list[tuple[list[Secret], list[Secret]]]:
    """For each text the secrets of fixed format, and all secrets.

    An assigned literal is not listed again where another secret's value covers all of it.
    """
    texts = [t or "" for t in texts]
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    run = _HEX_BYTE[np.frombuffer(b"\n".join(coded) + b"\n" * 32, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # afterwards true where 32 such bytes begin
        run = run[:-step] & run[step:]
    ends = np.cumsum([len(c) + 1 for c in coded])
    with_hex = set(np.searchsorted(ends, np.flatnonzero(run), "right").tolist())
    out = []
    for i, text in enumerate(texts):
        fixed = fixed_formats(text, i in with_hex)
        every, reach = list(fixed), 0
        both = [(s.value, -s.end, 0, s) for s in fixed] + [(s.value, -s.end, 1, s) for s in assigned_secrets(text)]
        for *_, assigned, secret in sorted(both):
            if assigned and secret.end > reach:
                every.append(secret)
            reach = max(reach, secret.end)
        out.append((fixed, sorted(every, key=lambda s: (s.start, KINDS.index(s.kind)))))
    return out


def masked(text: str | None, secrets: list[Secret]) -> str | None:
    """The text with every secret value replaced by ``MASK``; names stay."""
    if not secrets:
        return text
    parts, done = [], 0
    for s in sorted(secrets, key=lambda s: s.value):
        if s.value >= done:
            parts += [text[done: s.value], MASK]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the secrets in ``text`` masked.  Null texts stay null; other columns are untouched."""
    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        return pd.Series([masked(t, every) for t, (_, every) in zip(column, scan(column))], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document: ``doc_id``, ``fixed`` and ``secrets``, arrays of ``kind, start, end``.

    Positions count code points, the end is exclusive.  Null and empty texts
    have none; repeated rows are scanned each; other columns are ignored.
    """
    def run(batch: dict[str, list]) -> dict[str, list]:
        rows = [[[s._asdict() for s in part] for part in found] for found in scan(batch["text"])]
        return {"doc_id": batch["doc_id"], "fixed": [r[0] for r in rows], "secrets": [r[1] for r in rows]}

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run,
                       f"doc_id long, fixed {span}, secrets {span}")
