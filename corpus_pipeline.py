"""Prepare a corpus for training: filter, deduplicate, mask secrets, mix and encode.

Each stage takes ``(spark, docs, tables_folder)`` and works on all documents
that the one before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlake.llm.mixing import measured, mixing_plan, with_copies
from barlake.llm.near_dedup import near_duplicates
from barlake.llm.quality import failed_rules, text_metrics
from barlake.llm.secret_scan import mask_secrets
from barlake.llm.tables import staged
from barlake.llm.tokens import encode_documents
from barlake.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return docs.where(F.size(failed_rules(text_metrics(F.col("text")))) == 0)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one of each repeated row.

    Rows are told apart by id and text, so different texts may share an id or
    have none.  Written out, the rows to drop have a known size: Spark sends few
    of them to the texts, and shuffles the texts only for many.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    classes = near_duplicates(docs.select(row.alias("doc_id"), "text")).groupBy(
        F.col("doc_id").alias("row"), F.col("component_id").alias("class")).agg(F.count("*").alias("rows"))
    named = staged(classes.join(docs.select(row.alias("row"), "doc_id").distinct(), "row"), "classes")
    best = named.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("best"))
    verdicts = staged(named.join(best, "class").select("row", "rows", (F.col("row") == F.col("best")).alias("kept"))
                      .where("rows > 1 or not kept"), "verdicts")
    once = docs.join(verdicts, row == verdicts["row"], "left_anti")
    repeated = docs.join(verdicts.where("kept"), row == verdicts["row"], "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets inside the texts.  No document is dropped."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as the mix asks for: never, once or twice."""
    row = F.xxhash64(docs["doc_id"], docs["text"], docs["source"])
    rows = staged(measured(docs.select(row.alias("doc_id"), "source", "text")), "sizes")
    copies = with_copies(rows, mixing_plan(rows)).where("copies > 0").select("doc_id", "copies").distinct()
    copies = staged(copies, "copies")
    whole = F.struct(*[docs[c] for c in docs.columns])
    return docs.join(copies, row == copies["doc_id"]).select(
        F.explode(F.array_repeat(whole, copies["copies"].cast("int"))).alias("taken")).select("taken.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document taken."""
    return encode_documents(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
