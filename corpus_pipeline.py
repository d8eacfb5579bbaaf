"""Preparation of a text corpus for training, as stages over the ``documents`` table.

Every stage takes ``(spark, docs, tables)``, where ``tables`` is the folder of the stored tables, and
returns a DataFrame. Its result is stored before the next stage reads it, so each decision is
made once and a lost executor repeats one stage at most. All stages but the last return the columns
of ``documents``; further columns of ``docs`` are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.llm.benchmark_overlap import benchmark_overlap
from xrayflow.llm.near_duplicates import drop_near_duplicates
from xrayflow.llm.queries import TOXIC_FROM, held_out_of_training
from xrayflow.llm.secret_scan import find_secrets, redact
from xrayflow.llm.staging import store
from xrayflow.llm.toxicity import fit_toxicity, score_toxicity
from xrayflow.llm.word_bpe import decode_ids, encode_texts
from xrayflow.tables import read_table


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject. The held-out labels stay unseen, so that
    they can measure the result."""
    model = fit_toxicity(docs, read_table(spark, tables, "labels").where(~held_out_of_training()))
    return score_toxicity(docs, model, keep=DOCUMENT).where(F.col("score") < TOXIC_FROM).select(*DOCUMENT)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs.select(*DOCUMENT))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = benchmark_overlap(docs, read_table(spark, tables, "benchmark"))
    hit = store(found.where("n_hit > 0").select("text_key").distinct(), "benchmark-hit")
    # A null text has a null key, which matches nothing: it stays.
    return docs.select(*DOCUMENT, F.md5("text").alias("text_key")).join(hit, "text_key", "left_anti").drop("text_key")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = redact(find_secrets(docs.select(*DOCUMENT)))
    size = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", size).select(*DOCUMENT)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, token ids and the text that they decode to, for every document."""
    return decode_ids(encode_texts(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
