"""Session settings and the shared work folder.

Reports are plain DataFrame plans, so any SparkSession runs them. The settings
below are the ones the plans are tuned for: adaptive execution (runtime
partition coalescing, skew-join splitting, broadcast conversion from measured
sizes) and a UTC session zone so date functions never shift times.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are merged up to this size after each stage.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 1024 ** 3,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``.

    Sized so that a full shuffle of the input gives partitions of about
    ``target_bytes`` (sorted and spilled in a few passes by one task, and few
    enough reducers to keep shuffle bookkeeping small); adaptive execution
    merges the partitions of the far smaller shuffles that follow partial
    aggregation. 100 TB gives about 100,000 partitions.
    """
    return max(minimum, -(-int(input_bytes) // target_bytes))


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, written intermediate tables and job outputs without an
    explicit location live here. On a cluster the setting must point at shared
    storage; only a local session without it gets a fresh scratch folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        # A local session without the setting: checkpoint to a fresh scratch
        # folder (the setting itself cannot change once the session runs).
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        folder = spark.sparkContext.getCheckpointDir()
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder.rstrip("/")


#: Folders that :func:`run_folder` named inside the innermost :func:`dropping_work` block.
_work: ContextVar[list[str] | None] = ContextVar("work", default=None)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    folder = f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"
    if (work := _work.get()) is not None:
        work.append(folder)
    return folder


@contextmanager
def dropping_work(spark: SparkSession) -> Iterator[None]:
    """Delete the run folders that the block made once it ends.

    For a run of many jobs whose results are written elsewhere: their intermediate tables
    would otherwise pile up. Only folders named by :func:`run_folder` inside the block, in
    this thread, are deleted.
    """
    token = _work.set(made := [])
    try:
        yield
    finally:
        _work.reset(token)
        jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every query in the block as soon as it has ended.

    Spark otherwise keeps them until the driver happens to collect its garbage, so a run of
    many jobs fills the local disks. A DataFrame that runs twice shuffles twice.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Used where a plan reads the same intermediate twice and both reads must see
    identical rows (for example, partition ids after a range shuffle), and so a
    lost executor recomputes from the written rows, not from the raw input. Parquet
    takes a fraction of a checkpoint's disk, and later steps read only their columns.
    """
    folder = run_folder(df.sparkSession, "intermediate")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Bytes of a file that one task reads. Repetitive columns take 10 to 25 times as much memory as in Parquet.
SPLIT_BYTES = 16 * 1024 ** 2
#: Small shuffle partitions are merged up to this size. Compressed rows take up to 20 times as much memory where they are sorted twice.
SHUFFLE_BYTES = 8 * 1024 ** 2
#: A shuffle is dealt out to one partition for so many bytes of the table; whole rows take three times as much there.
TABLE_BYTES = 6 * 1024 ** 2
#: Beyond so many partitions, their number follows :func:`shuffle_partitions_for`, and large tasks spill.
MAX_FINE_PARTITIONS = 10_000


def _limit_bytes(spark: SparkSession, setting: str, most: int) -> None:
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting)) > most:
        spark.conf.set(setting, str(most))


def limit_splits(spark: SparkSession) -> None:
    """Let no task of ``spark`` read more than ``SPLIT_BYTES``; a smaller setting stays.

    Sorts and partial aggregates hold what their task reads, so their memory would grow
    with the table up to Spark's default of 128 MB of compressed columns.
    """
    _limit_bytes(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES)


def limit_shuffles(spark: SparkSession, path: str) -> None:
    """Deal shuffles of the table at ``path`` out to tasks of 8 to 20 MB, however large it is.

    A fixed number of partitions would grow with the table, and adaptive execution would merge
    small ones into larger tasks. A finer setting stays, so the largest table read counts.
    """
    _limit_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(folder))
    wanted = max(min(size // TABLE_BYTES, MAX_FINE_PARTITIONS), shuffle_partitions_for(size, minimum=1))
    # Only adaptive execution uses this number and merges what is too small; streams keep theirs.
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if wanted > int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(setting, str(wanted))


def spread_rows(table: DataFrame, path: str) -> DataFrame:
    """Deal the rows of the Parquet ``table`` at ``path`` out evenly if its row groups are too large for a task.

    One task reads a whole row group, whatever the split size, so the sorts and partial aggregates
    after it would hold all its rows. Up to 200 partitions are written row by row and take no
    memory. The largest file stands for all; tables with small row groups are returned as they are.
    """
    spark = table.sparkSession
    conf, parquet = spark.sparkContext._jsc.hadoopConfiguration(), spark._jvm.org.apache.parquet.hadoop
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(conf)
    files = [file for found in system.globStatus(folder) for file in system.listStatus(found.getPath())
             if file.isFile() and not file.getPath().getName().startswith(("_", "."))]
    largest = max(files, key=lambda file: file.getLen(), default=None)
    if largest is None or largest.getLen() <= SPLIT_BYTES:
        return table
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(largest.getPath(), conf))
    try:
        group = max((block.getCompressedSize() for block in reader.getFooter().getBlocks()), default=0)
    finally:
        reader.close()
    if group <= SPLIT_BYTES:
        return table
    size = sum(file.getLen() for file in files)
    partitions = max(min(-(-size // SPLIT_BYTES), 200), size // (4 * SPLIT_BYTES))
    # By place, not by value: copies of one row spread over all tasks.
    return table.withColumn("__place", F.monotonically_increasing_id()).repartition(partitions, "__place").drop("__place")


#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 2 * 1024 ** 2


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of ``BATCH_BYTES``; a smaller setting stays.

    Spark otherwise sends 10,000 rows at once. Of long texts, both sides then hold several
    copies of tens of megabytes, and executors keep that memory.
    """
    _limit_bytes(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
