"""License phrases and notices in texts, found by diagonal voting.

Every two neighbouring words of a text are hashed and joined to the places
where a template has them.  A match votes for the diagonal (place in the text
minus place in the template): a copied passage puts its votes on one
diagonal, inserted or dropped words move the rest to a neighbouring one.
Neighbouring diagonals are merged and the span is checked against the
template.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """``label`` for texts with this wording; a phrase must stand there word for word, a notice nearly so."""

    label: str
    text: str
    phrase: bool = False


#: Wording of common license phrases and notices.
TEMPLATES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
)
#: Share of a notice's word pairs that a span must have, and that a diagonal must have to be part of one.
LEAST_COVER, LEAST_VOTES = 0.8, 0.15
#: How far the diagonals of a span may lie apart (in long notices, an eighth of their length).
LEAST_GAP = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row for each pair of neighbouring words of each template."""
    rows = F.array(*[F.struct(F.lit(n).alias("template"), F.lit(t.label).alias("label"), F.lit(t.text).alias("wording"), F.lit(t.phrase).alias("phrase")) for n, t in enumerate(templates)])
    listed = spark.range(1).select(F.inline(rows)).withColumn("wording", words(F.col("wording")))
    pairs = listed.select("*", F.posexplode(F.slice("wording", 1, F.size("wording") - 1)).alias("at", "one"))
    pairs = pairs.withColumn("two", F.get("wording", F.col("at") + 1)).withColumn("n_pairs", F.size("wording") - 1)
    return pairs.withColumn("hash", F.xxhash64("one", "two")).drop("wording")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and ``found``, the spans of license wording in order.

    A span has ``start`` and ``stop`` (words from 0), ``label``, ``phrase`` and ``cover``, the share of the template's
    word pairs in it.  Templates have two words at least.  A null or empty text has no words and no spans; repeated
    rows each come back with theirs.
    """
    row = F.monotonically_increasing_id()  # tells rows apart where ids repeat; each row's votes come from one task
    texts = docs.select(row.alias("_row"), F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words"))
    texts = texts.select("_row", "doc_id", "words", F.size("words").alias("n_words"))
    places = texts.select("*", F.posexplode_outer("words").alias("place", "word"))
    places = places.withColumn("next", F.get("words", F.col("place") + 1)).drop("words")
    pairs = F.broadcast(template_pairs(docs.sparkSession, templates))  # as many rows as the templates have words
    same = (F.xxhash64("word", "next") == pairs["hash"]) & (F.col("word") == pairs["one"]) & (F.col("next") == pairs["two"])
    # The first word's row stays without a match, so that texts without any wording are returned too.
    votes = places.join(pairs, same, "left").where("template is not null or coalesce(place, 0) = 0")
    key = ["_row", "doc_id", "n_words"]
    diagonals = (
        votes.withColumn("diagonal", F.col("place") - F.col("at"))
        .select(*key, "template", "label", "phrase", "n_pairs", "diagonal", "at", "place")
        .repartition("_row")
        .groupBy(*key, "template", "label", "phrase", "n_pairs", "diagonal")
        .agg(F.collect_set("at").alias("ats"), F.min("place").alias("start"), F.max("place").alias("end"))
    )
    # Phrases stand on one diagonal; a notice's span goes on while the next diagonal is near.
    before = Window.partitionBy("_row", "template", "weak").orderBy("diagonal")
    gap = F.when(F.col("phrase"), 0).otherwise(F.greatest(F.lit(LEAST_GAP), (F.col("n_pairs") / 8).cast("int")))
    weak = ~F.col("phrase") & (F.size("ats") < LEAST_VOTES * F.col("n_pairs"))  # chance matches of common words
    cut = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(before) > gap).cast("int"), F.lit(0))
    spans = (
        diagonals.withColumn("weak", F.coalesce(weak, F.lit(False)))
        .withColumn("cut", cut)
        .withColumn("span", F.sum("cut").over(before))
        .groupBy(*key, "template", "label", "phrase", "n_pairs", "weak", "span")
        .agg(
            (F.size(F.array_distinct(F.flatten(F.collect_list("ats")))) / F.first("n_pairs")).alias("cover"),
            F.min("start").alias("start"),
            (F.max("end") + 2).alias("stop"),
        )
    )
    room = F.col("stop") - F.col("start") <= 1.5 * (F.col("n_pairs") + 1)
    whole = F.when(F.col("phrase"), F.col("cover") == 1).otherwise(~F.col("weak") & (F.col("cover") >= LEAST_COVER) & room)
    span = F.when(whole, F.struct("start", "stop", "label", "phrase", "cover"))
    return spans.groupBy(*key).agg(F.array_sort(F.collect_list(span)).alias("found")).drop("_row")
