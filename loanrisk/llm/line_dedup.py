"""Deletion of repeated runs of lines, with Spark functions only.

Each document is a sequence of line ids. Prefix doubling ranks every suffix by its
first 1, 2, 4, ... lines; ordering by rank gives the suffix array, in which the
suffixes that share a prefix of n lines form an interval. The first suffix of an
interval by document and line keeps its lines, and the lines of the others go.

A run counts once it has ``min_words`` words. For each line the shortest run from
there on that has so many words is looked up, and the shortest one that ends there, so
that the depth of the array never exceeds ``min_words`` lines. Longer repeated runs are
unions of such short ones: the runs from a line on leave out only last lines with too
few words of their own, and the runs that end at these cover them.
Lines that occur once end every run, so only repeated lines are ranked, and of these
only the ones that lie in a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

# Names a document: its id, and a hash of its text in case an id occurs twice.
DOC = ["doc_id", "version"]


def _ranked(groups: DataFrame, key: list[str]) -> DataFrame:
    """The keys that occur more than once, with a rank that follows their order.

    Stored before use: the ranks must not change when a task runs again.
    """
    repeated = groups.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    return store(repeated.orderBy(key).select(*key, F.monotonically_increasing_id().alias("rank")), "ranks")


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place among these lines, its number in the
    text, its id and its number of words."""
    lines = F.transform(
        F.split("text", "\n"), lambda s, i: F.struct(i.alias("line"), F.btrim(s, F.lit(" \t\r")).alias("s"))
    )
    rows = docs.where("doc_id is not null").select(*DOC, F.posexplode(F.filter(lines, lambda x: x["s"] != "")).alias("place", "x"))
    return rows.select(
        *DOC,
        "place",
        "x.line",
        F.xxhash64("x.s").alias("id"),
        F.xxhash64(F.lit(1), "x.s").alias("id2"),
        F.size(F.array_remove(F.split("x.s", " "), "")).alias("words"),
    )


def _in_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines that lie in a run of ``min_words`` words without a gap.

    Adds ``run``, the lines from here on that make up so many words, and ``back``, the
    lines up to here that do; null where a gap or an end of the text comes before.
    ``back`` is also null where it names the same lines as the ``run`` of their first one.
    """
    by_place = Window.partitionBy(DOC).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(DOC).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(DOC).orderBy("after").rangeBetween(1 - min_words, 0)
    return (
        lines.repartition(*DOC)
        .dropDuplicates([*DOC, "place"])
        .withColumn("after", F.sum("words").over(by_place))
        .withColumn("before", F.col("after") - F.col("words"))
        .withColumns({"n": F.count("*").over(ahead), "last": F.max("place").over(ahead), "sum": F.sum("words").over(ahead)})
        .withColumn("run", F.expr(f"if(sum >= {min_words} and last = place + n - 1, int(n), null)"))
        .withColumns({"n": F.count("*").over(behind), "first": F.min("place").over(behind), "sum": F.sum("words").over(behind)})
        .withColumn("back", F.expr(f"if(sum - words >= {min_words} and first = place - n + 1, int(n), null)"))
        .withColumn("covered", F.max(F.expr("place + run")).over(by_place))
        .where("covered > place or back is not null")
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines (doc_id, version, line) that belong to a later copy of a run of ``min_words`` words."""
    lines = store(_lines(docs), "lines")
    ranks = _ranked(lines, ["id", "id2"])
    suffixes = store(
        _in_runs(lines.join(ranks, ["id", "id2"]), min_words).select(
            *DOC, "place", "line", "run", "back", F.array("rank").alias("ranks")
        ),
        "suffixes",
    )
    deepest = suffixes.agg(F.max(F.greatest("run", "back"))).first()[0] or 1
    level = 0
    while 2 << level <= deepest:
        ahead = Window.partitionBy(DOC).orderBy("place").rangeBetween(1 << level, 1 << level)
        pairs = suffixes.withColumns(
            {"here": F.get("ranks", F.lit(level)), "next": F.first(F.get("ranks", F.lit(level))).over(ahead)}
        )
        ranks = _ranked(pairs.where("here is not null and next is not null"), ["here", "next"])
        suffixes = store(
            pairs.join(ranks, ["here", "next"], "left").select(
                *DOC, "place", "line", "run", "back", F.array_append("ranks", F.col("rank")).alias("ranks")
            ),
            "suffixes",
        )
        level += 1

    # Two overlapping prefixes of 2**level lines, from the first line on and up to
    # the last one, fix all lines of a run: they name its interval.
    level = F.floor(F.log2("run")).cast("int")
    ranks = suffixes.select(*DOC, "place", "ranks")
    ahead = suffixes.where("run is not null").select(*DOC, "place", "run", "ranks")
    behind = suffixes.where("back is not null").select(*DOC, F.expr("place - back + 1 AS place"), F.col("back").alias("run"))
    runs = ahead.unionByName(behind.join(ranks, [*DOC, "place"])).withColumns(
        {"level": level, "last": F.col("place") + F.col("run") - F.pow(F.lit(2), level).cast("int")}
    )
    tails = ranks.select(*DOC, F.col("place").alias("last"), F.col("ranks").alias("tail"))
    runs = runs.join(tails, [*DOC, "last"]).select(
        *DOC, "place", "run", F.get("ranks", "level").alias("head"), F.get("tail", "level").alias("tail")
    )
    runs = store(runs.where("head is not null and tail is not null"), "runs")
    interval = ["run", "head", "tail"]
    first = runs.groupBy(interval).agg(F.min(F.struct(*DOC, "place")).alias("first"))
    copies = runs.join(first, interval).where("struct(doc_id, version, place) > first")
    places = copies.select(*DOC, F.explode(F.expr("sequence(place, place + run - 1)")).alias("place")).distinct()
    return places.join(suffixes.select(*DOC, "place", "line"), [*DOC, "place"]).select(*DOC, "line")


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without the later copies of repeated runs of lines.

    A run is a sequence of lines with a word in one document; it is repeated when
    the same lines, apart from white space at their ends, follow each other elsewhere
    too, in another document or the same one. Spaces separate words. The copy with the
    smallest doc_id and line stays. Returns doc_id, n_lines, n_deleted and text, one row
    per row of ``docs``. A null text stays null with no lines; a row without doc_id,
    shorter texts and runs stay as they are. Equal rows count as one document, rows with
    equal doc_id and different texts as several. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string")).withColumn("version", F.xxhash64("text"))
    deleted = repeated_lines(docs, min_words).groupBy(DOC).agg(F.collect_set("line").alias("deleted"))
    split = F.split("text", "\n")

    def kept(lines):
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("deleted"))
        return F.transform(numbers, lambda i: F.get(lines, i))

    return docs.join(deleted, DOC, "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted")).alias("n_deleted"),
        F.when(F.col("deleted").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(F.array(split), kept)[0], "\n"))
        .alias("text"),
    )
