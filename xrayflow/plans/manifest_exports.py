"""Jobs over the CSV label manifests that sites deliver: the current labels and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.operators.csv_files import fields, records
from xrayflow.operators.ordering import earlier_rows
from xrayflow.plans.common import output_folder, stage
from xrayflow.tables import read_table

LABELS_HEADING, PATIENT_HEADING = "Finding Labels", "Patient ID"


def parse_exports(files: DataFrame) -> DataFrame:
    """One row per record of the CSV files ``(path, modified_at, content)``, or a ``reason`` to reject it.

    The first record names the columns; labels and patient are found by heading and the image is always
    the first column. ``missing_column`` rejects a whole file (one row without ``record_no``);
    ``field_count``, ``no_image_name`` and ``bad_patient_id`` reject a record, whose text is kept."""
    header = fields(F.col("records")[0])
    cut = (files.select("path", "modified_at", records(F.col("content")).alias("records"))
           .select("path", "modified_at", "records", F.when(F.size("records") > 0, header).alias("header"))
           .select("path", "modified_at", "records", F.size("header").alias("width"),
                   *[F.coalesce(F.array_position("header", F.lit(h)), F.lit(0)).cast("int").alias(name)
                     for name, h in (("labels_at", LABELS_HEADING), ("patient_at", PATIENT_HEADING))]))
    usable = (F.col("labels_at") > 0) & (F.col("patient_at") > 0)
    rejected = cut.where(~usable).select("path", "modified_at", F.lit(None).cast("int").alias("record_no"), F.lit(None).cast("string").alias("image_index"),
                                         F.lit(None).cast("string").alias("finding_labels"), F.lit(None).cast("bigint").alias("patient_id"),
                                         F.lit("missing_column").alias("reason"), F.lit(None).cast("string").alias("record"))
    rows = (cut.where(usable).select("*", F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
            .withColumn("fields", fields(F.col("record"))))
    at = lambda name: F.get(F.col("fields"), F.col(name) - 1)
    patient = F.when(at("patient_at").rlike("^[0-9]+\\z"), F.expr("try_cast(fields[patient_at - 1] AS BIGINT)"))
    reason = (F.when(F.size("fields") != F.col("width"), "field_count").when(F.col("fields")[0] == "", "no_image_name")
              .when(patient.isNull(), "bad_patient_id"))
    return rows.select("path", "modified_at", "record_no", F.col("fields")[0].alias("image_index"), at("labels_at").alias("finding_labels"),
                       patient.alias("patient_id"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("record")).alias("record")
                       ).unionByName(rejected)


def _newest(rows: DataFrame, *key: str) -> DataFrame:
    """The row of each key from the latest file, then the greater path, then the later record."""
    others = [c for c in ("modified_at", "path", "record_no", "image_index", "finding_labels", "patient_id") if c not in key]
    return rows.groupBy(*key).agg(F.max(F.struct(*others)).alias("r")).select(*key, *[f"r.{c}" for c in others])


def load_manifest_csv(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Load all delivered CSV manifests into one typed table, the newest export of an image winning.

    Writes ``manifest`` and ``rejects`` (path, record number and text, reason) and returns the manifest."""
    out = output_folder(spark, output, "manifest_csv")
    parsed = stage(parse_exports(read_table(spark, tables, "manifest_exports")), f"{out}/records")
    parsed.where("reason is not null").select("path", "record_no", "reason", "record").write.mode("overwrite").parquet(f"{out}/rejects")
    newest = _newest(parsed.where("reason is null"), "image_index")
    return stage(newest.select("image_index", "finding_labels", "patient_id", "path", "modified_at"), f"{out}/manifest")


def label_history(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The labels of each image over time: one row per period in which its exported labels stayed equal.

    ``valid_to`` is the start of the next period, null for the current one. The history depends on the
    files' own times, not on the order in which they arrive. Written to ``history`` and returned."""
    out = output_folder(spark, output, "label_history")
    parsed = parse_exports(read_table(spark, tables, "manifest_exports")).where("reason is null")
    exported = _newest(parsed, "image_index", "modified_at").select("image_index", "modified_at", "finding_labels", "path")
    changes = (earlier_rows(exported, ["image_index"], ["modified_at"], last=["finding_labels"])
               .where("_previous is null or _previous.finding_labels <> finding_labels").drop("_previous")
               .withColumn("_until", -F.unix_micros("modified_at")))
    periods = earlier_rows(changes, ["image_index"], ["_until"], last=["modified_at"])
    return stage(periods.select("image_index", F.col("modified_at").alias("valid_from"), F.col("_previous.modified_at").alias("valid_to"),
                                "finding_labels", "path"), f"{out}/history")


_RECORDS_SQL = """
WITH f AS (SELECT path, modified_at, regexp_extract_all(content || CASE WHEN content LIKE '%\n' THEN '' ELSE chr(10) END,
                                                       '((?:[^"\\n]|"[^"]*")*)\\n', 1) AS records FROM manifest_exports WHERE content <> ''),
r AS (SELECT path, modified_at, unnest(range(len(records))) AS record_no, unnest(list_transform(records, lambda r:
        list_transform(regexp_extract_all(regexp_replace(r, '\\r$', '') || ',', '((?:[^",]|"[^"]*")*),', 1), lambda f:
          CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END))) AS fields FROM f),
h AS (SELECT path, len(fields) AS width, list_position(fields, 'Finding Labels') AS labels_at,
             list_position(fields, 'Patient ID') AS patient_at FROM r WHERE record_no = 0),
a AS (SELECT r.path, r.modified_at, record_no, fields[1] AS image_index, fields[labels_at] AS finding_labels, fields[patient_at] AS patient
      FROM r JOIN h USING (path) WHERE record_no > 0 AND labels_at > 0 AND patient_at > 0 AND len(fields) = width AND fields[1] <> ''
        AND regexp_full_match(fields[patient_at], '[0-9]+'))
"""

LOAD_MANIFEST_CSV_SQL = _RECORDS_SQL + """
SELECT image_index, finding_labels, patient::BIGINT AS patient_id, path, modified_at FROM a
QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY modified_at DESC, path DESC, record_no DESC) = 1
"""

LABEL_HISTORY_SQL = _RECORDS_SQL + """
, e AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY image_index, modified_at ORDER BY path DESC, record_no DESC) = 1),
c AS (SELECT * FROM e QUALIFY lag(finding_labels) OVER (PARTITION BY image_index ORDER BY modified_at) IS DISTINCT FROM finding_labels)
SELECT image_index, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY image_index ORDER BY modified_at) AS valid_to,
       finding_labels, path FROM c
"""
