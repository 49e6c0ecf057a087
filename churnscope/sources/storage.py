"""Where jobs write: stage tables, summaries, models and lineage cuts.

Output goes below one base folder taken from the session: the setting
`churnscope.output.dir` when present, else the Spark checkpoint folder
(`spark.checkpoint.dir`, a folder shared by the cluster). Each application
writes below its own `run-<application id>` folder, so overwriting a stage
table only ever replaces something written by the same run.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "churnscope.output.dir"
#: Options of formats that do not carry column names by themselves.
HEADER = {"csv": {"header": "true"}}
#: Stored bytes of the input tables for each shuffle partition, and shuffled bytes that one task reads at most.
INPUT_PER_PARTITION = 8 << 20
SHUFFLED_PER_TASK = 16 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the running context or from `spark.checkpoint.dir`. Only a
    local-mode session without any setting gets a fresh private folder; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnscope-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession) -> str:
    """Base folder of this application's outputs."""
    base = spark.conf.get(OUTPUT_SETTING, None) or checkpoint_dir(spark).rstrip("/") + "/churnscope-output"
    return f"{base.rstrip('/')}/run-{spark.sparkContext.applicationId}"


def state_dir(spark: SparkSession) -> str:
    """Base folder of what a later application goes on with: finished answers, stream checkpoints.

    With `churnscope.output.dir` set this folder is the same in every
    application; without it there is no lasting place, and the run's own folder
    is used.
    """
    base = spark.conf.get(OUTPUT_SETTING, None)
    return f"{base.rstrip('/')}/state" if base else f"{run_dir(spark)}/state"


def stage_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Path of stage table `name` below `out_dir` (or this run's folder)."""
    return f"{(out_dir or run_dir(spark)).rstrip('/')}/{name}"


def write_stage(df: DataFrame, name: str, out_dir: str | None = None, fmt: str = "parquet") -> str:
    """Write `df` as stage table `name` (overwrite) and return its path."""
    path = stage_path(df.sparkSession, name, out_dir)
    df.write.mode("overwrite").format(fmt).options(**HEADER.get(fmt, {})).save(path)
    return path


def read_stage(spark: SparkSession, path: str, columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stage table back; `columns` prunes the scan."""
    df = spark.read.format(fmt).options(**HEADER.get(fmt, {})).load(path)
    return df.select(*columns) if columns else df


def input_key(spark: SparkSession, data_dir: str) -> str:
    """Short key of an input folder and its present files, so that outputs of older files are not taken for current ones.

    Looks at the size, number of files and last change of every table, not at
    their content. A folder that cannot be listed is keyed by its name.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [data_dir]
    if files.exists(folder):
        for table in files.listStatus(folder):
            size = files.getContentSummary(table.getPath())
            parts.append(f"{table.getPath().getName()} {size.getLength()} {size.getFileCount()} {table.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:12]


def write_and_read(df: DataFrame, name: str, out_dir: str | None = None, data_dir: str | None = None) -> DataFrame:
    """Write a stage table and return a DataFrame over the written files (cuts the lineage).

    Without `out_dir` the table goes below this run's folder; `data_dir` then
    keys the name, so tables derived from different inputs in one run never
    replace each other.
    """
    if out_dir is None and data_dir is not None:
        name = f"{name}-{input_key(df.sparkSession, data_dir)}"
    path = write_stage(df, name, out_dir)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where later passes must see exactly the same rows and partition ids as
    an earlier pass (for example after a sampled range partitioning).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished write.

    Spark's file committer writes the `_SUCCESS` marker only after the whole
    job committed, so a folder left by a run that died part-way (or by an
    executor lost during the commit) is never taken for a finished table.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def read_or_write(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The finished parquet table at `path`, or `build()` written there first (replacing any unfinished attempt)."""
    if not is_complete(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged(spark: SparkSession, name: str, data_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage table `name` derived from the tables in `data_dir`: built and written once per run, then read back.

    Several jobs of one run that start from the same derived relation (for
    example every causal estimator from the per-person causal base) then scan
    the written table instead of re-running the joins and aggregations that
    produce it, and each of them sees exactly the same rows.
    """
    return read_or_write(spark, f"{run_dir(spark)}/stages/{name}-{input_key(spark, data_dir)}", build)


@contextmanager
def sized_shuffles(spark: SparkSession, data_dir: str, tables: list[str]) -> Iterator[None]:
    """Jobs in this block get shuffle partitions in proportion to the stored size of `tables`.

    A task then sorts about the same amount however large the tables are, so
    it stays in memory instead of spilling to disk. Settings that already ask
    for smaller partitions are kept, and all are put back at the end.
    """
    partitions, advisory = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k, None) for k in (partitions, advisory)}
    jvm = spark.sparkContext._jvm
    stored = 0
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        stored += files.getContentSummary(path).getLength() if files.exists(path) else 0
    needed = -(-stored // INPUT_PER_PARTITION)
    if needed > int(before[partitions] or 200):
        spark.conf.set(partitions, str(needed))
    asked = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before[advisory] or "64m")
    spark.conf.set(advisory, str(min(SHUFFLED_PER_TASK, asked)))
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def write_summary(df: DataFrame, name: str, out_dir: str | None = None) -> str:
    """Write a report-sized result (a summary row, a small table, nested structs) as JSON lines; returns the path.

    Partitions are written as they are (no funnel into one task), so the same
    call stays safe if a summary turns out larger than expected.
    """
    path = stage_path(df.sparkSession, name, out_dir)
    df.write.mode("overwrite").json(path)
    return path


def read_summary(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a JSON summary back: JSON lines by default, or whole-file JSON documents with `multi_line`."""
    return spark.read.option("multiLine", multi_line).json(path)
