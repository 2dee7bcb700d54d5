"""Personal data in texts: email and IP addresses, card and phone numbers.

Spans in the standard written forms are found by rule and always stay, and so
are email addresses with a space behind the at sign.  A
character-level tagger, trained from labelled spans, adds other ways to write
them, such as national phone numbers.  It reads overlapping windows around
every digit and at sign; no span of these kinds is without one, so nothing
else needs reading.  Spans of all windows of a document are then reconciled:
the set without overlaps that has the highest total score wins.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

from barlake.llm.tables import map_batches, overlap_test
from barlake.llm.tagger import Weights, best_tags, train

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP, MARGIN = 80, 40, 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")
_SPACED = re.compile(r" ?@ [A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?<=[A-Za-z]{2})")
_BEHIND = re.compile(r" ?[^\s@]*+")
#: What a span found by the tagger may look like.
_LOOKS = {"email": re.compile(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]*\w"), "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
          "card": re.compile(r"[0-9][0-9 .-]+[0-9]"), "phone": re.compile(r"[+(0-9][0-9 ().-]+[0-9]")}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a span of this kind can be what it looks like."""
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in text.split("."))
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def standard_spans(text: str) -> list[Span]:
    """Spans in the standard forms, by kind, then by start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append(Span("email", start, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    if _SIGNS.search(text):
        for kind, form in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            found += [Span(kind, m.start(), m.end()) for m in form.finditer(text) if is_valid(kind, m[0])]
    return found


def spaced_addresses(text: str) -> list[Span]:
    """Email addresses with a space behind the at sign, of any length."""
    found, done = [], 0
    for m in _SPACED.finditer(text):
        start = done + len(text[done: m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append(Span("email", start, m.end()))
        done = m.end()
    return found


def _ids(text: str) -> np.ndarray:
    """Character ids: 1 to 95 for printable ASCII, 0 for padding, 96 line feed, 97 other."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes == 10, 96, 97))


CHARACTERS = 98


def _address_start(text: str, at: int) -> int:
    """Where the word before an at sign starts; one space may stand between them."""
    at -= text[at - 1: at] == " "
    while at and text[at - 1] != "@" and not text[at - 1].isspace():
        at -= 1
    return at


def windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit and at sign with some text around it.

    Around an at sign that includes the whole words before and behind it.
    """
    parts: list[tuple[int, int]] = []
    for m in _SIGNS.finditer(text):
        low, high = m.start() - MARGIN, m.end() + MARGIN
        if "@" in m[0]:
            low = min(low, _address_start(text, m.start()) - 2)
            high = max(high, _BEHIND.match(text, m.end()).end() + 2)
        while parts and low <= parts[-1][0]:
            high = max(high, parts.pop()[1])
        parts.append((low, high))
    out: list[int] = []
    for low, high in parts:
        if not out or low > out[-1] + WINDOW - OVERLAP:
            out.append(max(0, low))
        while out[-1] + WINDOW < min(len(text), high):
            out.append(out[-1] + WINDOW - OVERLAP)
    return out


def _cut(text: str, starts: list[int]) -> np.ndarray:
    out = np.zeros((len(starts), WINDOW), np.int64)
    for row, start in enumerate(starts):
        part = _ids(text[start: start + WINDOW])
        out[row, : len(part)] = part
    return out


def reconcile(spans: list[tuple[float, Span]]) -> list[Span]:
    """The spans without overlaps whose scores add up highest, by start."""
    spans = sorted(set(spans), key=lambda s: (s[1].end, s[1]))
    ends, best, chosen = [s.end for _, s in spans], [0.0], []
    for i, (score, span) in enumerate(spans):
        before = bisect_right(ends, span.start, hi=i)
        take = best[before] + score > best[i]
        chosen.append(before if take else -1)
        best.append(best[before] + score if take else best[i])
    out, i = [], len(spans)
    while i:
        if chosen[i - 1] >= 0:
            out.append(spans[i - 1][1])
            i = chosen[i - 1]
        else:
            i -= 1
    return out[::-1]


def _tagged(text: str, starts: list[int], tags: np.ndarray, margin: np.ndarray) -> list[tuple[float, Span]]:
    """Valid spans of all windows with their score.  A span cut by a window's end goes on in the next window."""
    found = []
    cut = None  # kind, start, end and score of the span that the last window's end cuts
    for row in np.flatnonzero(tags.any(1)).tolist():
        begin, line, last, cut = starts[row], tags[row].tolist(), cut, None
        i = 0
        while i < WINDOW:
            if not line[i]:
                i += 1
                continue
            kind, j = (line[i] - 1) // 2, i + 1
            while j < WINDOW and line[j] == 2 + 2 * kind:
                j += 1
            start, end, name = begin + i, min(begin + j, len(text)), KINDS[kind]
            ways = [(start, float(margin[row, i:j].sum()))] if i > 0 or begin == 0 else []
            if last and last[0] == kind and last[1] < start <= last[2] < end:
                ways.append((last[1], last[3] + float(margin[row, last[2] - begin: j].sum())))
            if j == WINDOW and end < len(text):
                cut = (kind, ways[-1][0], end, ways[-1][1]) if ways else None
            else:
                found += [(score, Span(name, at, end)) for at, score in ways
                          if _LOOKS[name].fullmatch(text, at, end) and is_valid(name, text[at:end])]
            i = j
    return found


def scan(texts: Iterable[str | None], weights: Weights) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans in standard form, and all spans; both by kind, then by start."""
    texts = [t or "" for t in texts]
    starts = [windows(t) for t in texts]
    out, bounds = [], np.cumsum([0, *map(len, starts)])
    cut = np.concatenate([_cut(t, s) for t, s in zip(texts, starts)]) if texts else np.empty((0, WINDOW), np.int64)
    parts = [best_tags(weights, cut[i: i + 512]) for i in range(0, len(cut), 512)]
    tags, margin = (np.concatenate(x) for x in zip(*parts)) if parts else (cut, cut)
    for i, text in enumerate(texts):
        fixed = standard_spans(text) if starts[i] else []
        part, taken = slice(bounds[i], bounds[i + 1]), overlap_test(fixed)
        spaced = [s for s in spaced_addresses(text) if not taken(s.start, s.end)]
        taken = overlap_test(fixed + spaced)
        free = [(score, s) for score, s in _tagged(text, starts[i], tags[part], margin[part])
                if not taken(s.start, s.end)]
        out.append((fixed, sorted(fixed + spaced + reconcile(free), key=lambda s: (KINDS.index(s.kind), s.start))))
    return out


def _variants(rng: np.random.Generator) -> tuple[str, str | None]:
    """A made-up piece of text with its kind, or without one where it is no personal data."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda n: "".join(chr(97 + c) for c in rng.integers(0, 26, n))
    a, b, c, d = number(3), number(3), number(4), number(2)
    card = number(15)
    card += next(x for x in "0123456789" if passes_luhn(card + x))
    gap = " -."[rng.integers(3)]
    local, domain = (".".join(word(int(n)) for n in rng.integers(3, 14, rng.integers(1, 4))) for _ in range(2))
    forms = [
        (f"({a}) {b}-{c}", "phone"), (f"{a}-{b}-{c}", "phone"), (f"{a}.{b}.{c}", "phone"), (f"+{d} {a} {b} {c}", "phone"),
        (f"00{d} {a} {b}{c}", "phone"), (f"+1 ({a}) {b}-{c}", "phone"),
        (gap.join(card[i: i + 4] for i in range(0, 16, 4)), "card"), (card, "card"),
        (".".join(map(str, rng.integers(0, 256, 4))), "ip"),
        (f"{word(6)}.{d}@{word(5)}{d[0]}.{word(7)}.com", "email"), (f"{word(4)} @ {word(6)}.org", "email"),
        (f"{local} @ {domain}.org", "email"), (f"{local} @ {word(7)}.com", "email"),
        (f"{number(4)}-{number(2)}-{number(2)}", None), (f"{d[0]}.{d[1]}", None), (f"{b},{a}.{d}", None),
        (number(int(rng.integers(1, 13))), None), (f"@{word(7)}", None), (f"{number(2)}:{number(2)}", None),
        ("".join("0123456789abcdef"[x] for x in rng.integers(0, 16, 40)), None),
        (f"AKIA{''.join('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[x] for x in rng.integers(0, 32, 16))}", None),
    ]
    return forms[rng.integers(len(forms))]


def labelled_windows(texts: list[str], count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``count`` training windows with their tags.

    Half are cut from the texts around digits and at signs, labelled by the
    standard forms.  The others get made-up variants put between their words.
    """
    rng, ids, tags = np.random.default_rng(seed), [], []
    texts = [t for t in texts if t] or ["a text without any number"]
    marked = [t for t in texts if _SIGNS.search(t)]
    for n in range(count):
        if n % 2 and marked:
            text = marked[rng.integers(len(marked))]
            starts = windows(text)
            begin = starts[rng.integers(len(starts))]
            spans = [(s.kind, s.start - begin, s.end - begin) for s in standard_spans(text)]
            piece = text[begin: begin + WINDOW]
        else:
            text = texts[rng.integers(len(texts))]
            begin = int(rng.integers(max(1, len(text) - WINDOW)))
            words, spans, piece = text[begin: begin + WINDOW].split(" "), [], ""
            put = set(rng.integers(0, len(words), 2).tolist())
            for i, w in enumerate(words):
                if i in put:
                    variant, kind = _variants(rng)
                    spans += [(kind, len(piece), len(piece) + len(variant))] if kind else []
                    piece += variant + " .,;\n"[rng.integers(5)]
                piece += w + " "
            piece = piece[:WINDOW]
            spans += [(s.kind, s.start, s.end) for s in standard_spans(piece)
                      if not any(s.start < e and b < s.end for _, b, e in spans)]
        row = np.zeros(WINDOW, np.int64)
        for kind, start, end in spans:
            if end > 0 and start < WINDOW:
                row[max(0, start): end] = 2 + 2 * KINDS.index(kind)
                if start >= 0:
                    row[start] -= 1
        ids.append(_cut(piece, [0])[0])
        tags.append(row)
    return np.stack(ids), np.stack(tags)


def train_tagger(docs: DataFrame, text: str = "text", sample: int = 400, count: int = 1600,
                 length: int = 20_000) -> Weights:
    """Train on ``count`` windows from ``sample`` documents, those with the smallest text hashes.

    At most ``length`` characters of each are looked at.  The bounds limit only
    what the tagger learns from; it then reads every document.
    """
    picked = docs.where(F.length(text) > 0).select(F.xxhash64(text).alias("code")).distinct().orderBy("code").limit(
        sample)
    codes = [r["code"] for r in picked.collect()]
    rows = docs.where(F.xxhash64(text).isin(codes)).select(F.substring(text, 1, length).alias("t")).distinct()
    return train(*labelled_windows(sorted(r["t"] for r in rows.collect()), count), CHARACTERS, len(KINDS))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       weights: Weights | None = None) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``standard`` and ``spans``, arrays of ``kind, start, end``.

    Positions count code points, the end is exclusive.  Without ``weights`` a
    tagger is trained on the table first.  Null and empty texts have no
    spans; repeated rows are read each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights or train_tagger(docs, text))

    def run(batch: dict[str, list]) -> dict[str, list]:
        rows = [[[s._asdict() for s in part] for part in found] for found in scan(batch["text"], model.value)]
        return {"doc_id": batch["doc_id"], "standard": [r[0] for r in rows], "spans": [r[1] for r in rows]}

    span = "array<struct<kind: string, start: long, end: long>>"
    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run,
                       f"doc_id long, standard {span}, spans {span}", rows=1024)
