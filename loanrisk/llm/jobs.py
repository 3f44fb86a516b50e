"""One job per operator: functions of (spark, tables_dir) over the stored tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import leaked_items
from loanrisk.llm.hard_negatives import hard_negatives
from loanrisk.llm.html_text import extract_text
from loanrisk.llm.importance import resample
from loanrisk.llm.language_id import fit_languages, predict_languages
from loanrisk.llm.line_dedup import delete_repeated_lines
from loanrisk.llm.mixing import mix_sources, taken_words
from loanrisk.llm.near_dedup import near_duplicate_groups
from loanrisk.llm.nearest_neighbours import nearest_neighbours
from loanrisk.llm.ngram_join import similar_documents
from loanrisk.llm.quality import fit_quality, score_quality
from loanrisk.llm.storage import labelled, read_table
from loanrisk.llm.token_files import read_token_digests, write_tokens
from loanrisk.llm.toxicity import fit_toxicity, score_toxicity
from loanrisk.session import work_dir

# Id that the token files put after each document.
END_ID = 2
# Scores from here on count as the positive class.
POSITIVE = 0.7


def _fold(parts: int) -> Column:
    """One of ``parts`` folds per document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its near-duplicate group at 3-word shingles and 85% similarity."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=85)
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they hold."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words and more."""
    return delete_repeated_lines(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return taken_words(mix_sources(read_table(spark, tables_dir, "documents")))


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared work folder and digest them.

    The tokenizer file is byte_bpe_50k.json of the folder TOKENIZER_DIR by default.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, Path(tokenizer_file).read_text(encoding="utf-8"), END_ID)
    return read_token_digests(docs.sparkSession, path)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return tokenized(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fourth of the documents is held out of learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    predicted = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fourth of the labels is held out of learning."""
    held_out = _fold(4) == 2
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out of learning."""
    held_out = _fold(3) == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic in (0, 1)")
    scores = score_toxicity(docs, fit_toxicity(labelled(docs.where(~held_out), labels)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, on components in steps of 1/256.

    Every seventh vector gets the next of the ten labels first, so that close rows of
    different labels occur.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite)
    vectors = vectors.select("vec_id", label.alias("label"), steps.alias("embedding"))
    mined = hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
    scores = {c: F.col(c).cast("long") for c in ("positive_score", "negative_score")}
    return mined.withColumns(scores)


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents whose words are most like those of the benchmark."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target, percent=10, min_words=20, max_words=1)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the group it is linked with at 3-word shingles and 90% similarity."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
