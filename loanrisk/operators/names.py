"""Groups of differently written and misspelt names of one institution.

Names are compared in a form with only their letters and digits, in upper case. Two names
belong together when the edit distance of these forms is at most a tenth of the longer one's
length. The search compares few pairs and misses none: a form of length m may have
d = m // 10 edits, so when it is cut into d + 1 pieces, every form within that distance holds
at least one piece unchanged, no more than d places from where it stood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.components import connected_components
from loanrisk.sources.sinks import stored

# A form may differ in one character for every so many of the longer form.
CHARACTERS_PER_EDIT = 10


def compared_form(name: Column | str) -> Column:
    """The name in upper case with its letters and digits only."""
    return F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]", "")


def similar_pairs(forms: DataFrame) -> DataFrame:
    """All pairs of different ``forms`` (column form) within their edit distance: columns a, b.

    ``a`` is no longer than ``b``.
    """
    edits = f"CAST(size DIV {CHARACTERS_PER_EDIT} AS INT)"
    pieces = f"""transform(sequence(0, {edits}), i -> struct(
        i AS piece, i * size DIV ({edits} + 1) AS start, (i + 1) * size DIV ({edits} + 1) AS end))"""
    sized = forms.select("form", F.length("form").alias("length"))

    whole = sized.select(F.col("form").alias("b"), F.col("length").alias("size"))
    whole = whole.withColumn("p", F.explode(F.expr(pieces)))
    whole = whole.select("b", "size", "p.piece", F.expr("substring(b, CAST(p.start + 1 AS INT), CAST(p.end - p.start AS INT))").alias("text"))

    # The shorter form looks for the pieces of every length that it may match.
    longest = F.floor(F.col("length") * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int")
    seeking = sized.select(F.col("form").alias("a"), "length", F.explode(F.sequence("length", longest)).alias("size"))
    seeking = seeking.withColumn("edits", F.expr(edits)).where("size - length <= edits")
    seeking = seeking.withColumn("p", F.explode(F.expr(pieces)))
    seeking = seeking.withColumn("at", F.explode(F.expr("sequence(p.start - edits, p.start + edits)")))
    seeking = seeking.where("at >= 0 AND at + p.end - p.start <= length")
    seeking = seeking.select("a", "size", "edits", "p.piece", F.expr("substring(a, CAST(at + 1 AS INT), CAST(p.end - p.start AS INT))").alias("text"))

    met = seeking.join(whole, ["size", "piece", "text"]).where("a <> b").select("a", "b", "edits").distinct()
    return met.where(F.levenshtein("a", "b") <= F.col("edits")).select("a", "b")


def name_groups(names: DataFrame) -> DataFrame:
    """Group the distinct non-null values of ``names`` (column name, one row per record).

    Returns name, records (how often it occurs) and group_name: the name of its group with the
    most records, ties to the smallest. Links carry over. Names without a letter or digit are
    one group.
    """
    counted = names.where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("records"))
    counted = stored(counted.withColumn("form", compared_form("name")), "names")
    roots = connected_components(similar_pairs(counted.select("form").distinct()))
    grouped = counted.join(roots.withColumnRenamed("node", "form"), "form", "left")
    grouped = grouped.withColumn("group", F.coalesce("root", "form"))
    chosen = grouped.groupBy("group").agg(F.min(F.struct(-F.col("records"), "name"))["name"].alias("group_name"))
    return grouped.join(chosen, "group").select("name", "records", "group_name")
