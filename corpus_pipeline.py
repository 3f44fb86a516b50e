"""From raw documents to a training set: five stages over one corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns doc_id, text, lang, source and n_chars; the last one returns where each
document lies in the token files. Every stage's result is stored before the next one
reads it, so a restart or a lost executor never repeats an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import leaked_items
from loanrisk.llm.jobs import tokenized
from loanrisk.llm.language_id import UNKNOWN, fit_languages, predict_languages
from loanrisk.llm.mixing import mix_sources, mixed_texts, numbered
from loanrisk.llm.near_dedup import near_duplicate_groups
from loanrisk.llm.storage import read_table, store


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language as predicted; documents without a letter go.

    If no document has a language to learn from, all others stay, as of unknown language.
    """
    model = fit_languages(docs)
    # Columns go by number meanwhile: any name may be among them, also those of the prediction.
    names = [c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)]
    found = predict_languages(docs.toDF(*names), model, keep=tuple(names))
    has_letter = F.col("lang_pred") != UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}")
    columns = (F.col("lang_pred" if c == "lang" else name).alias(c) for c, name in zip(docs.columns, names))
    return found.where(has_letter).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    leaks = leaked_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a text holds the words the mix takes from it."""
    docs = numbered(docs)
    mixed = mixed_texts(docs, mix_sources(docs))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents into token files and return their places there."""
    return tokenized(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
