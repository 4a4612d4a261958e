"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``documents`` (``doc_id``,
``text``, ``lang``, ``source``), ``labels``, ``benchmark``, ``embeddings`` or
``pages`` whole and returns one result table.  Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import (
    code_search,
    decontaminate,
    language_ppm,
    license_scan,
    merge_replay,
    repeated_lines,
    simhash_tree,
    token_counts,
    token_shards,
    toxicity,
    url_rules,
)
from reelframe.sources.storage import new_work_dir
from reelframe.sources.tables import table_path

RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out() -> Column:
    """A fifth of all documents, by their id; models never learn from them."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording per document: places of the plain phrases, and the labels of phrases and notices."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents"))
    phrases = found.withColumn("base", F.filter("found", lambda x: x["phrase"]))

    def labels(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(spans)["label"])), ",")

    return phrases.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("bigint").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("bigint").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["cover"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document, from context trees of the documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    model = language_ppm.learn_languages(docs.where(~held_out()))
    return language_ppm.identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of three-word shingles and group of near duplicates (3 bits) per document."""
    return simhash_tree.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=3)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest sign codes among all embeddings for every embedding whose id is divisible by 100."""
    table = read(spark, data_dir, "embeddings")
    codes = table.select(F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(codes, codes.where("id % 100 = 0"), k)


def token_shards_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards, read them back and return each document's place and checksum."""
    path = new_work_dir(spark, "token-shards")
    token_shards.write_token_shards(read(spark, data_dir, "documents"), path, tokenizer_file(TOKENIZER), end_id=0)
    documents = token_shards.read_documents(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_ids_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file(RANKS)
    encoded = merge_replay.encode_texts(read(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    return merge_replay.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token that crosses lines counts where it starts.

    A null or empty text has one row with 0 tokens and no line.
    """
    docs = token_counts.line_sections(read(spark, data_dir, "documents").select("doc_id", "text"))
    counted = token_counts.count_section_tokens(docs, "sections", tokenizer_file(TOKENIZER), keep=["doc_id"])
    lines = counted.select("doc_id", F.inline_outer("counts"))
    n_tokens = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0).cast("bigint"))
    return lines.select("doc_id", F.col("name").cast("int").alias("line"), "start", "stop", n_tokens.alias("n_tokens"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier place has, the spans cut, and repeated lines too short to cut."""
    cleaned = repeated_lines.remove_repeated_lines(read(spark, data_dir, "documents"), short_repeats=True)
    return cleaned.select("doc_id", F.size("removed").alias("n_removed"), "removed", "short_repeats", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that aren't held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside benchmark passages of ten words, and the items they come from."""
    docs, benchmark = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    found = decontaminate.find_benchmark_passages(docs, benchmark, keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["stop"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


#: Sites that are always or never taken, by host and start of the path.
SITES = (
    url_rules.site_rule(url_rules.ALLOW, "com/"),
    url_rules.site_rule(url_rules.BLOCK, "example.com/en/"),
    url_rules.site_rule(url_rules.ALLOW, "www.example.com/en/"),
    url_rules.site_rule(url_rules.BLOCK, "net/es/"),
    url_rules.site_rule(url_rules.BLOCK, "net/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by the longest site rule for its URL, or else by patterns of unwanted URLs."""
    judged = url_rules.judge_urls(read(spark, data_dir, "pages"), [*SITES, *url_rules.UNWANTED], keep=["page_id"])
    site = F.when(F.col("rank") > 0, F.substr("pattern", F.lit(3)))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", "pattern")
