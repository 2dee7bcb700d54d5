"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job takes ``(spark, tables_folder)``.  Long results, such as token ids
or spans, are returned as digests; the operators return them in full.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barlake.llm import (fingerprints, languages, line_dedup, mixing, near_dedup, periodic, personal_data, quality, repeats,
                         search, secret_scan, sections)
from barlake.llm.tables import map_batches
from barlake.llm.tokens import decode, default_ranks, encode, read_ranks
from barlake.sources.tables import read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers of every document.

    The counts and ``base_sha256`` cover spans in standard form; ``spans``
    also lists those that the tagger adds, and ``n_added`` counts them.
    """
    found = personal_data.find_personal_data(_documents(spark, root))
    return found.select("doc_id", *[_count("standard", k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(_listed("standard"), 256).alias("base_sha256"), _listed("spans").alias("spans"),
                        (F.size("spans") - F.size("standard")).cast("long").alias("n_added"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens of every document.

    The counts and ``base_sha256`` cover the fixed formats; ``spans`` also
    lists literals assigned to sensitive names, and ``n_added`` counts them.
    """
    found = secret_scan.find_secrets(_documents(spark, root))
    return found.select("doc_id", *[_count("fixed", k).alias(f"n_{k}") for k in secret_scan.KINDS],
                        F.sha2(_listed("fixed"), 256).alias("base_sha256"), _listed("secrets").alias("spans"),
                        (F.size("secrets") - F.size("fixed")).cast("long").alias("n_added"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document: three-word shingles, at least 85 % shared."""
    return near_dedup.near_duplicates(_documents(spark, root), near_dedup.Similarity(words=3, percent=85))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return sections.section_tokens(_documents(spark, root))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after an edit.

    The edit replaces the last third of a text by the beginning of the next
    document, in falling order of ids.
    """
    def compare(doc_id: int | None, text: str, following: str) -> dict:
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        own, changed, other = (fingerprints.sketch(t) for t in (text, edited, following))
        return {"doc_id": doc_id, "n_chars": len(text),
                "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": fingerprints.written(own), "edited_fingerprint": fingerprints.written(changed),
                "near_edited": fingerprints.likeness(own, changed), "near_next": fingerprints.likeness(own, other)}

    return fingerprints.with_next(
        _documents(spark, root), compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes from every document, sources weighing 5, 2, 1 in turn."""
    mix = mixing.mix_sources(_documents(spark, root))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def digest(batch: dict[str, list]) -> dict[str, list]:
        ids = [encode(t, ranks.value) for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "n_tokens": [len(i) for i in ids],
                "ids_sha256": [sha256(",".join(map(str, i)).encode()).hexdigest() for i in ids],
                "decoded_sha256": [sha256(decode(i, ranks.value)).hexdigest() for i in ids]}

    return map_batches(_documents(spark, root).select("doc_id", "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    scored = quality.score_quality(_documents(spark, root).select("doc_id", "text"))
    count = lambda name: F.col(f"metrics.{name}").alias(name)
    base = (F.col("metrics.n_words") < 10) | (100 * F.col("metrics.n_repeat_words") > 20 * F.col("metrics.n_words"))
    return scored.select(
        "doc_id", *map(count, ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base.alias("base_failed"), (~base & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with its probability and the evidence for it."""
    model = languages.train_text_model(_documents(spark, root))
    return languages.identify_languages(read_table(spark, root, "pages"), model)


def first_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes or more that occurred before."""
    def digest(doc_id: int, content: bytes, kept: bytes, spans: int) -> dict:
        return {"doc_id": doc_id, "n_bytes": len(content), "n_removed": len(content) - len(kept), "n_spans": spans,
                "kept_sha256": sha256(kept).hexdigest()}

    return repeats.remove_repeats(_documents(spark, root), digest,
                                  "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the lines that at least ten documents share."""
    rest = line_dedup.drop_common_lines(_documents(spark, root), common_in=10)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search.search(_documents(spark, root), read_table(spark, root, "benchmark"), top=10)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of the given documents: their number, the most repetitive one, and digests.

    The digests cover all runs, one ``start,length,period`` a line, and the text
    that is left with one period of each run.
    """
    found = periodic.periodic_runs(docs)
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
                       lambda best, run: F.when(best.isNotNull() & (run["length"] * best["period"]
                                                                    <= best["length"] * run["period"]), best)
                       .otherwise(run))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
