"""Settings shared by the table-level jobs: dataset roots and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xrayflow.session import new_work_dir

# Where the two image lakes keep their files, as stored in file listings.
BONE_ROOT = "file:/lake/xr-bone/"
CHEST_ROOT = "file:/lake/xr-chest/"
CHEST_IMAGES = "file:/lake/xr-chest/images/"
DOCS_ROOT = "file:/lake/docs/"
REPORTS_ROOT = "file:/lake/reports/"

# Path lists up to this many rows (checked with a bounded count) are broadcast to filter
# stored files without shuffling their bytes; longer lists take a shuffled join instead.
MAX_BROADCAST_PATHS = 500_000


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """The caller's output folder, or a new one below the checkpoint root."""
    return output.rstrip("/") if output else new_work_dir(spark, name)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so that several outputs share one scan and the
    lineage is cut at a stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def group_names(body_part_entries: list[tuple[int, str]]) -> list[str]:
    """Body-part groups in id order, from the names ``{GROUP}_{finding}`` of the 14 classes."""
    seen = []
    for _, name in sorted(body_part_entries):
        group = name.rsplit("_", 1)[0]
        if group not in seen:
            seen.append(group)
    return seen


def position_of(value, names: list[str]):
    """Zero-based index of ``value`` in ``names``, or null."""
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i).cast("bigint"))])
    return F.try_element_at(lookup, value)


# Target size of one record shard when the shard count is chosen from the data. A shard is written and read by
# one task, which takes time per record, so shards of small images are limited by their number.
TARGET_SHARD_BYTES = 256 << 20
TARGET_SHARD_RECORDS = 20_000


def shard_counts(df: DataFrame, splits: list[str], shards, size_col: str = "length",
                 split_col: str = "split", target_bytes: int = TARGET_SHARD_BYTES,
                 target_records: int = TARGET_SHARD_RECORDS) -> dict[str, int]:
    """Shards per split: the requested count, or for ``"auto"`` one per ``target_bytes`` of
    stored bytes or ``target_records`` rows, whichever gives more (one small aggregate, one row per split)."""
    if shards != "auto":
        return {s: int(shards) for s in splits}
    sizes = {r[0]: (r[1] or 0, r[2]) for r in df.groupBy(split_col).agg(F.sum(size_col), F.count(F.lit(1))).collect()}
    shards_of = lambda size, records: max(1, -(-int(size) // target_bytes), -(-records // target_records))
    return {s: shards_of(*sizes.get(s, (0, 0))) for s in splits}


def shard_file_column(name: str, counts: dict[str, int], key: str = "path", split_col: str = "split"):
    """Target file per row: ``{name}_{split}.tfrecord`` for a one-shard split, else
    ``{name}_{split}_{shard:05d}-of-{n:05d}.tfrecord`` with the shard from a hash of ``key``."""
    n = F.element_at(F.create_map(*[x for s, c in counts.items() for x in (F.lit(s), F.lit(c))]), F.col(split_col))
    shard = F.pmod(F.xxhash64(F.col(key)), n).cast("int")
    return (F.when(n == 1, F.concat(F.lit(f"{name}_"), F.col(split_col), F.lit(".tfrecord")))
            .otherwise(F.format_string(f"{name}_%s_%05d-of-%05d.tfrecord", F.col(split_col), shard, n)))


def shard_file_names(name: str, counts: dict[str, int]) -> list[str]:
    out = []
    for split, n in counts.items():
        out += [f"{name}_{split}.tfrecord"] if n == 1 else [f"{name}_{split}_{i:05d}-of-{n:05d}.tfrecord"
                                                            for i in range(n)]
    return out
