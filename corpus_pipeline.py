"""From raw documents to token ids: the stages of preparing a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
kept.  ``run`` writes every stage's result to the shared folder and reads it
back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import decontaminate, language_ppm, merge_replay, queries, repeated_lines, simhash_tree
from reelframe.llm.components import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language (null, empty or without a letter) and fill in missing languages if any are known."""
    model = language_ppm.learn_languages(docs)
    if not model.languages:  # nothing to learn from, which says nothing against the texts
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_ppm.identify_languages(docs, model)
    return found.where("lang_pred != 'und'").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash_tree.keep_first_documents(docs, shingle=3, max_bits=3)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document has; drop documents of which nothing is left."""
    cleaned = repeated_lines.remove_repeated_lines(docs).where("text is null or text != '' or size(removed) = 0")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.find_benchmark_passages(docs, queries.read(spark, data_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every remaining text; the result is ready for training."""
    encoded = merge_replay.encode_texts(docs, queries.tokenizer_file(queries.RANKS), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", first_of_near_duplicates),
    ("repeated-line removal", without_repeated_lines),
    ("benchmark decontamination", without_benchmark_passages),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = queries.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
