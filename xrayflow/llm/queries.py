"""Reports over the text tables: each reads whole tables from a folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.llm.benchmark_overlap import benchmark_overlap
from xrayflow.llm.fill_in_middle import fill_in_middle, restore
from xrayflow.llm.main_text import extract_main_text
from xrayflow.llm.near_duplicates import near_duplicates
from xrayflow.llm.personal_data import find_personal_data
from xrayflow.llm.repeated_passages import remove_repeats
from xrayflow.llm.secret_scan import find_secrets
from xrayflow.llm.sharding import shard_documents
from xrayflow.llm.text_columns import spell_spans
from xrayflow.llm.text_quality import judge_quality
from xrayflow.llm.token_counts import count_tokens
from xrayflow.llm.toxicity import fit_toxicity, score_toxicity
from xrayflow.llm.whitening import fit_whitening, whiten
from xrayflow.llm.word_bpe import decode_ids, encode_texts

# Longest text, in tokens, that fits one training sequence.
SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies of every document and whether the document stands for its group."""
    return near_duplicates(_table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, how many stand in a passage that occurred before, and a digest of the rest."""
    return remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it needs more than one training sequence."""
    counts = count_tokens(_table(spark, tables, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document and whether it is in line with its language and source."""
    return judge_quality(_table(spark, tables, "documents"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data in every document, with counts and a digest of those in fixed formats."""
    return find_personal_data(_table(spark, tables, "documents")).select(
        "doc_id", *[_count("base", kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(spell_spans("base"), 256).alias("base_sha256"), spell_spans("spans").alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Places of secrets in every document, with counts and a digest of those in known formats."""
    return find_secrets(_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", *[_count("known_spans", kind) for kind in ("assign", "access", "hex")],
        F.sha2(spell_spans("known_spans"), 256).alias("base_sha256"), spell_spans("spans").alias("spans"))


def document_benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, and a digest of the items met."""
    found = benchmark_overlap(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to."""
    coded = decode_ids(encode_texts(_table(spark, tables, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out_of_training(doc_id: str = "doc_id"):
    """A fixed quarter of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out labels."""
    docs = _table(spark, tables, "documents")
    model = fit_toxicity(docs, _table(spark, tables, "labels").where(~held_out_of_training()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out_of_training().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "hits")


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(_table(spark, tables, "pages"))


def fill_in_middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the fill-in-the-middle example of every document and of the text restored from it."""
    examples = fill_in_middle(_table(spark, tables, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document: shards hold equally many, and equal texts stay together."""
    return shard_documents(_table(spark, tables, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitened components of every usable embedding, with the variance that each one explains."""
    vectors = _table(spark, tables, "embeddings")
    model = fit_whitening(vectors)
    if not model:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("i", "whitened"), "deviation")
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    # Null where the exact value needs more than 64 bits, from some ten million vectors on.
                    F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "whitened",
                    F.element_at(shares, F.col("i") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
