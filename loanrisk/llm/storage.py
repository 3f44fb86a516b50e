"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.session import table_path, work_dir

# Words of 64 bits in the bitmap that keeps most other documents from being moved.
BITMAP_WORDS = 1 << 20


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The result no longer depends on the jobs that made it, so a lost executor
    costs a reread instead of a recomputation, and values such as row ids stay
    the same for every later use.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in the one column of ``ids``.

    Every task gets a bitmap of hashed ids. Its size does not depend on the number of ids:
    with very many of them it only holds back fewer documents.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    marks = ids.select(place(ids[0]).alias("place")).select((F.col("place") / 64).cast("long").alias("word"), bit.alias("bit"))
    marks = marks.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    placed = docs.withColumn("place", place("doc_id")).withColumn("word", (F.col("place") / 64).cast("long"))
    return placed.join(F.broadcast(marks), "word").where(bit.bitwiseAND(F.col("bits")) != 0).select(docs.columns)


def labelled(docs: DataFrame, labels: DataFrame, words: int = BITMAP_WORDS) -> DataFrame:
    """``docs`` joined on doc_id with ``labels`` (doc_id and a value, 1 or 0), moving few texts.

    Every task gets bitmaps of hashed ids, at most ``words`` words each, that tell the value.
    A document is joined by its id, which moves its text, only if documents with another value
    or none share its place, or if it has several labels.
    """
    value = next(c for c in labels.columns if c != "doc_id")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * words))
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    word = (F.col("place") / 64).cast("long")
    # Only ids are dealt here. kind: the value, -1 without a label, 2 with several.
    known = labels.groupBy("doc_id").agg(F.when(F.count("*") == 1, F.min(value)).otherwise(2).alias("kind"))
    kinds = docs.select("doc_id").join(known, "doc_id", "left").select(place.alias("place"), F.coalesce("kind", F.lit(-1)).alias("kind"))
    kinds = kinds.groupBy("place").agg(F.min("kind").alias("low"), F.max("kind").alias("high")).where("high >= 0")
    sure = F.col("low") == F.col("high")
    of = lambda condition: F.bit_or(F.when(condition, bit).otherwise(0)).alias
    marks = kinds.groupBy(word.alias("word")).agg(
        of(sure & (F.col("low") == 0))("zeros"), of(sure & (F.col("low") == 1))("ones"), of(~sure | (F.col("low") == 2))("others")
    )
    placed = docs.withColumn("place", place).withColumn("word", word).join(F.broadcast(store(marks, "label-marks")), "word")
    has = lambda column: bit.bitwiseAND(F.col(column)) != 0
    told = placed.where(has("zeros") | has("ones")).select(*docs.columns, has("ones").cast(labels.schema[value].dataType).alias(value))
    return told.unionByName(placed.where(has("others")).select(docs.columns).join(labels, "doc_id"))
