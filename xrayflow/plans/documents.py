"""Jobs pairing stored documents with their tag rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.plans.common import DOCS_ROOT, output_folder, shard_counts, shard_file_column, shard_file_names, stage
from xrayflow.sources.record_source import write_records
from xrayflow.tables import read_table

TAG_COLUMNS = ["repo", "typo", "spec", "origin", "url"]


def _tag_versions(tags: DataFrame) -> DataFrame:
    """Per path: tag rows, distinct tag rows (nulls equal) and one version's values.

    Both aggregations combine on the map side first, so a path with very many tag rows is
    reduced to its distinct versions before any task receives it.
    """
    counted = tags.groupBy("path", *TAG_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.groupBy("path").agg(
        F.sum("_rows").alias("n_tag_rows"), F.count(F.lit(1)).alias("n_versions"),
        *[F.first(c).alias(c) for c in TAG_COLUMNS],
        F.collect_set(F.trim(F.lower(F.col("repo")))).alias("_repos"),
        F.max(F.col("repo").isNull().cast("int")).alias("_null_repo"),
        F.max(F.col("origin").isNull()).alias("_null_origin"))


def document_tag_audit(spark: SparkSession, tables: str, root: str = DOCS_ROOT) -> DataFrame:
    """Per path in files or tags: file present, tag rows, versions, repo consistency, null origin."""
    files = read_table(spark, tables, "document_files").select("path").distinct().withColumn("has_file", F.lit(True))
    tags = _tag_versions(read_table(spark, tables, "document_tags").select("path", *TAG_COLUMNS))
    folder = F.element_at(F.split(F.substring(F.col("path"), len(root) + 1, 1 << 30), "/", -1), 1)
    folder = F.when(F.col("path").startswith(root), folder)
    joined = files.join(tags, "path", "full_outer")
    repo_ok = F.when(F.col("n_tag_rows").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.coalesce(F.col("_null_repo"), F.lit(0)) == 0)
        & F.coalesce(F.forall("_repos", lambda r: r == folder), F.lit(False)))
    return joined.select("path", F.coalesce("has_file", F.lit(False)).alias("has_file"),
                         F.coalesce("n_tag_rows", F.lit(0)).cast("bigint").alias("n_tag_rows"),
                         F.coalesce("n_versions", F.lit(0)).cast("bigint").alias("n_versions"),
                         repo_ok.alias("repo_ok"),
                         F.coalesce("_null_origin", F.lit(False)).alias("null_origin"))


DOCUMENT_TAG_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT path FROM document_files),
t AS (SELECT path, count(*)::BIGINT AS n_tag_rows,
             bool_and(coalesce(lower(trim(repo)) = split_part(substr(path, length('file:/lake/docs/') + 1), '/', 1)
                               AND starts_with(path, 'file:/lake/docs/'), false)) AS repo_ok,
             bool_or(origin IS NULL) AS null_origin
      FROM document_tags GROUP BY path),
v AS (SELECT path, count(*)::BIGINT AS n_versions FROM (SELECT DISTINCT * FROM document_tags) GROUP BY path),
p AS (SELECT path FROM f UNION SELECT path FROM t)
SELECT p.path, f.path IS NOT NULL AS has_file, coalesce(t.n_tag_rows, 0) AS n_tag_rows,
       coalesce(v.n_versions, 0) AS n_versions, t.repo_ok, coalesce(t.null_origin, false) AS null_origin
FROM p LEFT JOIN f USING (path) LEFT JOIN t USING (path) LEFT JOIN v USING (path)
"""


def build_document_records(spark: SparkSession, tables: str, output: str | None = None,
                           name: str = "documents", shards="auto") -> DataFrame:
    """One document record per file with exactly one tag version; rejects with a reason.

    Writes ``records/{name}_all.tfrecord`` (bytes, four tags, URL as the file name feature;
    sharded by size with ``"auto"``),
    ``rejects`` (files and whole tag rows, with a reason) and returns the accepted rows.
    """
    out = output_folder(spark, output, "document_records")
    files = read_table(spark, tables, "document_files")
    tag_rows = read_table(spark, tables, "document_tags").select("path", *TAG_COLUMNS)
    joined = files.select("path", "length").join(_tag_versions(tag_rows), "path", "full_outer")
    reason = (F.when(F.col("length").isNull(), F.lit("no_file"))
              .when(F.col("n_versions").isNull(), F.lit("no_tags"))
              .when(F.col("n_versions") > 1, F.lit("conflicting_tags")))
    labelled = stage(joined.select("path", *TAG_COLUMNS, "length", reason.alias("reason")), f"{out}/stage")
    rejected = labelled.where(F.col("reason").isNotNull()).select("path", "reason")
    rejected.join(tag_rows, "path", "left").write.mode("overwrite").parquet(f"{out}/rejects")
    accepted = labelled.where(F.col("reason").isNull())
    counts = shard_counts(accepted.withColumn("split", F.lit("all")), ["all"], shards)
    target = shard_file_column(name, counts, split_col="split")
    with_bytes = accepted.join(files.select("path", "content"), "path")
    write_records(with_bytes.withColumn("split", F.lit("all")).select(target.alias("_file"),
                                  F.col("content").alias("image/encoded"),
                                  *[F.col(c).alias(f"image/class/{c}") for c in ("repo", "typo", "spec", "origin")],
                                  F.col("url").alias("image/filename"), "path"),
                  f"{out}/records", expected_files=shard_file_names(name, counts), order_by=["path"])
    return accepted.select("path", *TAG_COLUMNS, "length")


BUILD_DOCUMENT_RECORDS_SQL = """
WITH v AS (SELECT path, count(*) AS n_versions, any_value(repo) AS repo, any_value(typo) AS typo,
                  any_value(spec) AS spec, any_value(origin) AS origin, any_value(url) AS url
           FROM (SELECT DISTINCT * FROM document_tags) GROUP BY path)
SELECT f.path, v.repo, v.typo, v.spec, v.origin, v.url, f.length
FROM document_files f JOIN v USING (path) WHERE v.n_versions = 1
"""
