"""Reading the named Parquet tables of a tables folder, and where jobs keep their own state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The Parquet tables a tables folder holds, one ``<name>.parquet`` each.
TABLES = ("feed_events", "feed_frames", "topic_log", "employee", "metric_samples", "metric_rules")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet``, as the files are split."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_for_parsing(spark: SparkSession, tables_dir: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """``read_table`` for jobs with heavy work per row (JSON, regular expressions): a table that fits
    into one split is dealt to all cores first, larger ones are left as they are.

    The deal moves at most one split's bytes, whatever the cluster's size.
    """
    location = f"{tables_dir.rstrip('/')}/{name}{suffix}"
    df, path = spark.read.parquet(location), spark._jvm.org.apache.hadoop.fs.Path(location)
    held = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return df.repartition(spark.sparkContext.defaultParallelism) if held <= split else df


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file (not a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(path: str, single_file: bool = True) -> str:
    """A path the file stream source accepts for a single file or a folder of files.

    The streaming file source rejects a plain file as its base path, so the path of a single
    file is turned into an equivalent one-match glob on its last character.
    """
    p = path.rstrip("/")
    if not single_file or any(ch in p for ch in "*?[{"):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """Streaming read of a table: files present now, then files that arrive later."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path, is_file(spark, path)))


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's ``spark.checkpoint.dir``.

    On a cluster this names storage every executor can reach, and it must be set. Only a
    local-mode session (one machine) without the setting gets a fresh local folder, recorded
    in the session so that later jobs of the session share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventide-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the state root for one run of ``job`` (never reused, never removed)."""
    return f"{state_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"
