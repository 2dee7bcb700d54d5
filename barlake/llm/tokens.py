"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

The rank file is read where the job starts and sent to the tasks, which each
build the encoder once.  Token ids equal those of encoding the text in one
piece, whatever its length.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, functions as F

from barlake.llm.tables import map_batches

#: How text is split before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
_SAFE = re.compile(r"[A-Za-z0-9] (?=[A-Za-z0-9])")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def token_lengths(ranks: bytes) -> np.ndarray:
    """Bytes of each token id."""
    coder = encoder(ranks)
    return np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)])


def pieces(text: str, size: int = CHUNK) -> list[str]:
    """Cut a long text before single spaces between two ASCII letters or digits.

    A word token starts with such a space and none spans it, so the pieces
    encode exactly like the whole.
    """
    out, start = [], 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        out.append(text[start: cut.start() + 1])
        start = cut.start() + 1
    return [*out, text[start:]]


def encode(text: str | None, ranks: bytes) -> list[int]:
    """Token ids of a text; none for null."""
    coder = encoder(ranks)
    return [i for piece in pieces(text or "") for i in coder.encode_ordinary(piece)]


def decode(ids: list[int], ranks: bytes) -> bytes:
    return encoder(ranks).decode_bytes(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every row's text.

    Null and empty texts have no ids; repeated rows are encoded each; other
    columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    return map_batches(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
        lambda batch: {"doc_id": batch["doc_id"], "ids": [encode(t, ranks.value) for t in batch["text"]]},
        "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``content``, the bytes behind ``ids``."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    return map_batches(
        tokens.select("doc_id", "ids"),
        lambda batch: {"doc_id": batch["doc_id"], "content": [decode(i or [], ranks.value) for i in batch["ids"]]},
        "doc_id long, content binary")
