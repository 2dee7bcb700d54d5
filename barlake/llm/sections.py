"""Token counts of documents, attributed to their sections.

A document is encoded once as a whole.  The character spans of its tokens are
then joined with those of its sections.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from barlake.llm.tables import map_batches
from barlake.llm.tokens import default_ranks, encode, read_ranks, token_lengths

RULES = ("first", "most")


def token_ends(text: str, ids: list[int], ranks: bytes) -> np.ndarray:
    """For each token the number of characters that are complete where it ends.

    A token that ends inside a character leaves that character to the token
    that completes it.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    begins = np.concatenate([(data & 0xC0) != 0x80, [True]])
    started = np.cumsum(begins)
    return started[np.cumsum(token_lengths(ranks)[ids])] - 1 if len(ids) else np.empty(0, np.int64)


def line_sections(text: str) -> np.ndarray:
    """Start of each line, in characters.  A line feed belongs to the line it ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.flatnonzero(codes == 10) + 1])
    return starts[starts < max(1, len(codes))]


def attribute(ends: np.ndarray, sections: np.ndarray, length: int, rule: str = "first") -> np.ndarray:
    """Tokens per section.  Each token counts once.

    ``first`` gives a token to the section of its first character; ``most`` to
    the section with most of its characters, the earlier one on a tie.
    """
    starts = np.concatenate([[0], ends[:-1]])
    own = np.searchsorted(sections, np.minimum(starts, max(0, length - 1)), "right") - 1
    if rule == "most":
        limits = np.append(sections[1:], length)
        for i in np.flatnonzero(ends > limits[own]).tolist():
            last = int(np.searchsorted(sections, ends[i] - 1, "right"))
            parts = np.arange(own[i], last)
            own[i] = parts[np.argmax(np.minimum(limits[parts], ends[i]) - np.maximum(sections[parts], starts[i]))]
    return np.bincount(own, minlength=len(sections))


def section_tokens(docs: DataFrame, ranks_path: str | None = None, rule: str = "first", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_sections, n_crossing, section_tokens`` of every row.

    Sections are lines.  ``section_tokens`` lists the tokens of each and adds
    up to ``n_tokens``; ``n_crossing`` counts tokens with characters of more
    than one section.  A null or empty text is one section without tokens;
    repeated rows are counted each; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def run(batch: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": batch["doc_id"], "n_tokens": [], "n_sections": [], "n_crossing": [], "section_tokens": []}
        for content in batch["text"]:
            content = content or ""
            ids, sections = encode(content, ranks.value), line_sections(content)
            ends = token_ends(content, ids, ranks.value)
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            crossing = np.searchsorted(sections, ends - 1, "right") > np.searchsorted(sections, starts, "right")
            out["n_tokens"].append(len(ids))
            out["n_sections"].append(len(sections))
            out["n_crossing"].append(int(crossing.sum()))
            counts = attribute(ends, sections, len(content), rule) if ids else np.zeros(len(sections), np.int64)
            out["section_tokens"].append(counts)
        return out

    return map_batches(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), run,
                       "doc_id long, n_tokens long, n_sections long, n_crossing long, section_tokens array<long>")
