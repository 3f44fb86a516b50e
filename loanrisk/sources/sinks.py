"""Parquet sinks and stored-stage bookkeeping on any Hadoop file system.

A stage output counts as complete only when its job commit wrote the
``_SUCCESS`` marker. Each attempt writes to its own folder, so a partly written
attempt is never read and never has to be removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.session import work_dir

SUCCESS_MARKER = "_SUCCESS"


def write_parquet(
    df: DataFrame, path: str, num_files: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as a Parquet folder; ``num_files`` repartitions (round robin)
    so upstream stages keep their parallelism."""
    if num_files is not None:
        df = df.repartition(num_files)
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The result no longer depends on the jobs that made it, so a lost executor
    costs a reread and not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed output (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small marker file; fails if a file of that name already exists.

    The file is filled under a hidden name and then renamed, so a stop in between
    leaves no empty or partial marker.
    """
    fs, jpath = _fs(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}-{uuid.uuid4().hex}")
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(jpath) or not fs.rename(hidden, jpath):
        raise FileExistsError(path)


def list_markers(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the marker files in ``path``; empty and hidden ones do not count."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    files = [(s.getPath().getName(), s.getLen()) for s in fs.listStatus(jpath)]
    return sorted(name for name, size in files if size and not name.startswith("."))


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of a small marker file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Changes whenever an input file is added, removed or rewritten, so stored
    outputs keyed by it are never reused for different inputs. Spark reads and
    combines the file facts; the contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime")
    row = files.select(each.alias("h")).agg(F.count("h"), F.bit_xor("h"), F.sum(F.pmod("h", F.lit(1 << 31)))).first()
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:16]


def completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first committed attempt folder of a stage, if any."""
    for name in list_children(spark, stage_dir):
        candidate = f"{stage_dir.rstrip('/')}/{name}"
        if name.startswith("attempt-") and is_complete(spark, candidate):
            return candidate
    return None


def new_attempt(stage_dir: str) -> str:
    """A fresh attempt folder for a stage output."""
    return f"{stage_dir.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
