"""Table sinks: overwrite, merge by key, and idempotent per-batch appends.

Tables are plain Parquet folders on shared storage. Two layouts are used:

* **Snapshot tables** (``merge_by_key``) keep one sub-folder per committed
  version, ``version-000000000001`` and so on. A merge reads the newest complete
  version, replaces the rows whose key appears in the new rows, and writes the
  next version. Readers take the newest version that carries ``_SUCCESS``, so a
  half-written version is never seen and nothing is rewritten in place. Writing
  a version number that already exists is a no-op, which makes a replayed
  streaming micro-batch harmless.
* **Append tables** (``append_batch``) keep one sub-folder per batch id. A replay
  of the same batch overwrites the same sub-folder, so every input row lands
  exactly once.
* **Change tables** (``append_changes``) are append tables of keyed rows from a
  streaming aggregation; ``read_latest`` keeps the newest row per key.

A long-running stream leaves one folder per batch; ``compact`` folds them into
a snapshot folder that readers start from, so reads stay proportional to the
data rather than to the number of batches.

Output folders live under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for reliable state.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.ranking import latest_per_key

_VERSION = re.compile(r"^version-(\d{12})$")


#: Write options for tables whose rows take up to some megabytes each. Parquet otherwise holds at least 100 rows in memory
#: before it looks at their size, and readers load as many at once.
LARGE_ROWS = {"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    When the session names none and runs in local mode, a fresh temporary folder
    is made and set as the checkpoint folder. On a cluster an unset folder is an
    error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing tables")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``."""
    return f"{storage_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def _complete(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path + "/_SUCCESS")
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows.

    With ``partition_by`` the table is laid out in one folder per value, so
    readers filtering on those columns skip the other folders. Rows are gathered
    by those columns, large ones over several tasks, so each folder gets few files,
    and sorted
    by the partition columns inside each task first, so a task keeps one file
    open at a time instead of one per value.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_routed(df: DataFrame, path: str, route: str) -> None:
    """Write rows bound for several tables in one pass: one sub-folder per ``route`` value."""
    df.write.mode("overwrite").partitionBy(route).parquet(path)


def read_routed(spark: SparkSession, path: str, route: str, value: str, schema: StructType) -> DataFrame:
    """The table that ``write_routed`` stored for ``route = value`` (empty if no row went there)."""
    folder = f"{path}/{route}={value}"
    fs, jpath = file_system(spark, folder)
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def latest_version(spark: SparkSession, path: str) -> int:
    """Newest complete version number of a snapshot table, 0 when there is none."""
    versions = [
        int(m.group(1))
        for m in (_VERSION.match(n) for n in _children(spark, path))
        if m and _complete(spark, f"{path}/{m.group(0)}")
    ]
    return max(versions, default=0)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the newest complete version of a snapshot table (empty if none)."""
    version = latest_version(spark, path)
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version-{version:012d}")


def merge_by_key(
    df: DataFrame, path: str, keys: list[str], version: int | None = None
) -> DataFrame:
    """Upsert ``df`` into the snapshot table at ``path`` by ``keys``.

    Rows of the current version whose key appears in ``df`` are replaced, other
    rows are kept, and new keys are added. ``df`` must hold at most one row per
    key. With ``version`` given (a streaming batch id plus one), a version that
    is already committed is left alone. Returns the table after the merge.
    """
    spark = df.sparkSession
    current = latest_version(spark, path)
    if version is None:
        version = current + 1
    elif version <= current:
        return read_current(spark, path, df.schema)
    if current == 0:
        merged = df
    else:
        existing = spark.read.schema(df.schema).parquet(f"{path}/version-{current:012d}")
        kept = existing.join(df.select(*keys), keys, "left_anti")
        merged = kept.unionByName(df)
    target = f"{path}/version-{version:012d}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of an append table; rewriting the same batch id replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")


_BATCH = re.compile(r"^(batch|snapshot)-(\d{12})$")


def _committed(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """Newest complete snapshot id (-1 if none) and the complete batch ids after it."""
    found = [(m.group(1), int(m.group(2)), n) for n in _children(spark, path) if (m := _BATCH.match(n))]
    done = [(kind, bid) for kind, bid, n in found if _complete(spark, f"{path}/{n}")]
    snapshot = max((bid for kind, bid in done if kind == "snapshot"), default=-1)
    return snapshot, sorted(bid for kind, bid in done if kind == "batch" and bid > snapshot)


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest committed batch id of an append table, -1 if there is none."""
    snapshot, batches = _committed(spark, path)
    return batches[-1] if batches else snapshot


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed rows of an append table: the newest snapshot plus later batches."""
    snapshot, batches = _committed(spark, path)
    folders = ([f"{path}/snapshot-{snapshot:012d}"] if snapshot >= 0 else []) + [
        f"{path}/batch-{bid:012d}" for bid in batches
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def compact(
    spark: SparkSession, path: str, schema: StructType, fold: Callable[[DataFrame], DataFrame] | None = None
) -> int:
    """Fold an append table into ``snapshot-<last batch id>`` so later reads skip the old batches.

    ``fold`` reduces the rows (newest row per key, sums per key, ...) and must
    return them in ``schema``; without it the rows are copied into fewer files.
    Nothing is deleted: old batch folders stay until the owner removes them.
    Returns the snapshot's batch id, or -1 when there was nothing to fold.
    """
    snapshot, batches = _committed(spark, path)
    if not batches:
        return snapshot
    rows = read_appended(spark, path, schema)
    folded = fold(rows) if fold else rows
    folded.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{path}/snapshot-{batches[-1]:012d}")
    return batches[-1]


def append_changes(df: DataFrame, path: str, batch_id: int) -> None:
    """Append the changed rows of one streaming batch to a change table.

    Rows carry their batch id in ``_batch``; readers keep the newest row per key
    (``read_latest``). Only changed keys are written, so a batch costs its own
    size, not the size of the table.
    """
    append_batch(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), path, batch_id)


def with_batch(schema: StructType) -> StructType:
    """The columns of a change table's stored rows."""
    return StructType(list(schema.fields) + [StructField("_batch", LongType())])


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest row per key of a change table written by ``append_changes``."""
    changes = read_appended(spark, path, with_batch(schema))
    return latest_per_key(changes, keys, ["_batch"]).select(*schema.fieldNames())


def compact_changes(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> int:
    """Fold a change table to its newest row per key (see ``compact``)."""
    full = with_batch(schema)
    return compact(spark, path, full, lambda rows: latest_per_key(rows, keys, ["_batch"]))
