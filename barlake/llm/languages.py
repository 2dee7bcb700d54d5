"""Language of web pages, from their text, their markup and their address.

Each kind of evidence gives every language a log-likelihood or a prior, and
Bayes' rule adds them up:

- the text, by letter triples, learnt from documents of known language;
- the language that the markup declares;
- the address suffix and the host, by how texts under them usually read.  Rare
  hosts lean on their suffix, rare suffixes on the whole table.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from barlake.llm.tables import map_batches, staged

BINS = 1 << 14
#: Chance that a declared language is right.
TRUST = 0.9
#: Pages' worth of weight that a prior gives to the level above it.
SMOOTHING = 5.0
#: Share of a text's log-likelihood that counts, as neighbouring triples repeat each other.
TEMPER = 0.25

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<[^<>]*>")
_ENTITY = re.compile(r"&#?\w+;")
_DECLARED = re.compile(r"""<html\b[^<>]*?\slang\s*=\s*["']?([A-Za-z]{2,3})""", re.IGNORECASE)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


class TextModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # (bin, language) log-likelihoods


def triples(text: str) -> np.ndarray:
    """Hash bins of the text's triples of lower-case characters; runs of non-letters count as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where(((codes >= 97) & (codes <= 122)) | (codes >= 192), codes, 32)
    codes = codes[(codes != 32) | (np.concatenate([[0], codes[:-1]]) != 32)]
    return ((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 2654435761 >> 7) % BINS if len(codes) > 2 else codes[:0]


def visible_text(html: str | None) -> str:
    """Page text without comments, scripts, styles, tags and entities."""
    return _ENTITY.sub(" ", _TAG.sub(" ", _HIDDEN.sub(" ", html or "")))


def train_text_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 500) -> TextModel:
    """Learn letter triples from up to ``sample`` documents of each language, those with the smallest hashes.

    Only this sample is bounded; the model then reads every page.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("code")).distinct()
    names = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    codes = [r["code"] for name in names
             for r in rows.where(F.col("lang") == name).orderBy("code").limit(sample).collect()]
    picked = docs.where(F.xxhash64(text).isin(codes)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batch: dict[str, list]) -> dict[str, list]:
        sums = {}
        for name, content in zip(batch["lang"], batch["text"]):
            if name is not None:
                sums[name] = sums.get(name, 0) + np.bincount(triples(content), minlength=BINS)
        return {"lang": list(sums), "counts": list(sums.values())}

    scores = np.full((BINS, len(names)), 0.2)
    for row in map_batches(picked, count, "lang string, counts array<long>", rows=4096).toLocalIterator():
        scores[:, names.index(row["lang"])] += row["counts"]
    return TextModel(names, np.log(scores / scores.sum(0)).astype(np.float32))


def identify_languages(pages: DataFrame, model: TextModel, page_id: str = "page_id", url: str = "url",
                       html: str = "html") -> DataFrame:
    """``page_id, language, probability, text_language, declared_language, host`` of every row.

    ``language`` has the highest posterior; ``probability`` is its value.
    ``text_language`` is the best by text alone.  Null and empty pages are
    judged by their host, a null or unreadable address by the whole table.  A
    model without languages leaves the declared one.
    Repeated rows count each; other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)
    names = model.languages

    def read(batch: dict[str, list]) -> dict[str, list]:
        languages, scores = sent.value
        texts, declared = [], []
        for page in batch["html"]:
            found = triples(visible_text(page))
            texts.append((scores[found].sum(0, dtype=np.float64) * TEMPER).tolist())
            m = _DECLARED.search(page or "")
            declared.append(m[1].lower() if m else None)
        return {"page_id": batch["page_id"], "url": batch["url"], "evidence": texts, "declared": declared}

    read_pages = map_batches(
        pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")),
        read, "page_id long, url string, evidence array<double>, declared string")
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    known = F.array(*[F.lit(n) for n in names])
    right, wrong = float(np.log(TRUST)), float(np.log((1 - TRUST) / max(1, len(names) - 1)))
    says = F.when(F.array_contains(known, F.col("declared")), F.transform(
        known, lambda n: F.when(n == F.col("declared"), right).otherwise(wrong))).otherwise(
        F.array_repeat(F.lit(0.0), len(names)))
    rows = staged(read_pages.withColumns({
        "host": F.when(host != "", host), "suffix": F.when(host != "", F.substring_index(host, ".", -1)),
        "likelihood": F.zip_with("evidence", says, lambda a, b: a + b)}).drop("url"), "page-evidence")

    # What pages look like by text and markup, in the whole table, under each suffix and on each host:
    # sums of posteriors with equal priors.
    places = range(len(names))
    added = lambda column: F.array(*[F.sum(F.get(column, F.lit(i))) for i in places]).cast("array<double>")
    rows = rows.withColumn("own", _posterior(F.col("likelihood")))
    hosts = rows.groupBy("suffix", "host").agg(F.count("*").alias("host_n"), added("own").alias("host_sums"))
    suffixes = hosts.groupBy(F.col("suffix").alias("of")).agg(
        F.sum("host_n").alias("suffix_n"), added("host_sums").alias("suffix_sums"))
    whole = Window.partitionBy()  # one row per suffix
    suffixes = suffixes.withColumns({"all_n": F.sum("suffix_n").over(whole), "all_sums": F.array(*[
        F.sum(F.get("suffix_sums", F.lit(i))).over(whole) for i in places]).cast("array<double>")})
    priors = hosts.withColumnRenamed("host", "at").join(suffixes, F.col("suffix").eqNullSafe(F.col("of"))).drop(
        "suffix", "of")
    # Each level leans on the one above it, and none counts the page itself.
    prior = F.array_repeat(F.lit(1.0 / max(1, len(names))), len(names))
    for level in ("all", "suffix", "host"):
        others = F.zip_with(f"{level}_sums", "own", lambda total, own: F.greatest(total - own, F.lit(0.0)))
        prior = _leaning(others, prior, F.col(f"{level}_n"))
    best = lambda values: F.get(known, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    judged = rows.join(priors, rows["host"].eqNullSafe(F.col("at"))).withColumn("prior", prior).withColumn(
        "posterior", _posterior(F.zip_with("likelihood", "prior", lambda a, p: a + F.log(p))))
    return judged.select(
        "page_id", F.coalesce(best(F.col("posterior")), F.col("declared")).alias("language"),
        F.array_max("posterior").alias("probability"),
        F.when(F.exists("evidence", lambda x: x != 0), best(F.col("evidence"))).alias("text_language"),
        F.col("declared").alias("declared_language"), "host")


def _leaning(seen: Column, above: Column, n: Column) -> Column:
    """Shares among ``n - 1`` other pages, smoothed towards the level above."""
    return F.zip_with(seen, above, lambda s, a: (s + SMOOTHING * a) / (n - 1 + SMOOTHING))


def _posterior(scores: Column) -> Column:
    """Log scores as chances that add up to one."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda x: F.exp(x - top))
    return F.transform(F.array(raised), lambda r: F.transform(
        r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))[0]
