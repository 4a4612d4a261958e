"""Verdicts on URLs by many pattern rules, of which each URL tries only a few.

A rule is filed under one literal token of its pattern, the one that the fewest
URLs have.  The tokens of a URL fetch the rules filed under them, and only those
run their regular expressions.  Everything is a DataFrame expression.

Patterns are those of common filter lists: ``||`` stands for the start of the
host or of a domain above it, ``*`` for any characters and ``^`` for a character
that separates parts of a URL, or its end.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for URLs with this ``pattern``; of several rules the highest ``rank`` wins, then the longest pattern."""

    verdict: str
    pattern: str
    rank: int = 0
    any_case: bool = True


ALLOW, BLOCK = "allow", "block"
#: Offers, link farms, downloads and trackers that hold no text worth keeping.
UNWANTED = tuple(
    Rule(BLOCK, pattern)
    for pattern in (
        "-pills.", "-pills-", "||pills-", "-bets.", "||bets-", "-casino.", "||casino-", "-casino-", "^casino^", "-poker.", "||poker-", "||spam-", "-spam.",
        "||xxx.", "^xxx^", "||porn.", "^porn^", "||adserver.", "||doubleclick.", "/wp-login.php", "^phpmyadmin^", ".exe|", ".apk|", ".torrent|",
    )
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a ``host/path``: the host, all hosts below it, and paths that start like this; before all patterns."""
    return Rule(verdict, f"||{site}", rank=1, any_case=False)


def regex_of(rule: Rule) -> str:
    """The regular expression of a pattern, for text of the form ``//host/path?query#fragment``."""
    pattern, start, end = rule.pattern, "", ""
    if pattern.startswith("||"):
        pattern, start = pattern[2:], r"^//(?:[^/?#]*\.)?"
    if pattern.endswith("|"):
        pattern, end = pattern[:-1], r"(?:[?#]|\z)"
    special = {"*": ".*", "^": r"(?:[^a-zA-Z0-9_.%-]|\z)"}
    body = "".join(special.get(c, c if c.isalnum() else "\\" + c if c.isascii() else c) for c in pattern)
    return ("(?si)" if rule.any_case else "(?s)") + start + body + end


def tokens_of(rule: Rule) -> list[str]:
    """Tokens that every URL with this pattern has: those that can't go on beyond the pattern's text."""
    pattern = rule.pattern.lower()
    found = []
    for match in re.finditer(TOKEN, pattern):
        before, after = pattern[: match.start()][-1:], pattern[match.end() :][:1]
        if before not in ("", "*") and after not in ("", "*"):
            found.append(match.group())
    return found


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z in lower case), path, and the rest from ``?`` or ``#``; all empty without ``://``."""
    behind = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)://(.*)\z", 1))
    behind = F.coalesce(behind, F.lit(""))
    host = F.translate(F.regexp_extract(behind, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(behind, "^[^/?#]*([^?#]*)", 1), F.regexp_extract(behind, r"(?s)^[^?#]*(.*)\z", 1)


def file_rules(rules: Sequence[Rule], tokens: DataFrame) -> DataFrame:
    """One row per rule with the literal token that it is filed under: the rarest among the URLs' ``tokens``.

    ``place`` is the rule's precedence, from 0.  Rules without such a token are filed under the empty one, which all
    URLs have.
    """
    ordered = sorted(rules, key=lambda r: (-r.rank, -len(r.pattern)))
    fields = ["place", "verdict", "pattern", "rank", "regex", "tokens"]
    listed = [(n, r.verdict, r.pattern, r.rank, regex_of(r), F.array(*map(F.lit, tokens_of(r) or [""]))) for n, r in enumerate(ordered)]
    rows = F.array(*[F.struct(*[(v if name == "tokens" else F.lit(v)).alias(name) for name, v in zip(fields, row)]) for row in listed])
    kind = "array<struct<place:int,verdict:string,pattern:string,rank:int,regex:string,tokens:array<string>>>"
    table = tokens.sparkSession.range(1).select(F.inline(rows.cast(kind)))
    options = table.select("place", F.explode("tokens").alias("token"))
    counts = tokens.join(F.broadcast(options.select("token").distinct()), "token").groupBy("token").count()
    rarest = options.join(counts, "token", "left").groupBy("place").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    return table.drop("tokens").join(rarest, "place")


def judge_urls(urls: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of every row, ``host`` and ``path``, and ``pattern``, ``rank`` and ``verdict`` of its rule.

    Where no rule fits, ``pattern`` is null and the verdict ``allow``, as for a null url.  Repeated rows each have
    their own result.  A kept column whose name an added one takes is replaced.
    """
    host, path, rest = split_url(F.col(url))
    kept = F.struct(F.monotonically_increasing_id().alias("number"), *[F.col(c).alias(f"kept{n}") for n, c in enumerate(keep)])
    parts = urls.select(kept.alias("row"), host.alias("host"), path.alias("path"), rest.alias("rest"))
    parts = parts.withColumn("whole", F.concat(F.lit("//"), "host", "path", "rest"))
    tokens = F.array_distinct(F.split(F.translate("whole", UPPER, LOWER), "[^a-z0-9]+"))  # the first one is empty
    listed = parts.select("row", "host", "path", "whole", F.explode(tokens).alias("token"))
    filed = F.broadcast(file_rules(rules, listed.select("token")))  # one row per rule
    tried = listed.join(filed.select("token", "place", "regex"), "token", "left").where("place is not null or token = ''")
    fits = F.when(F.rlike("whole", "regex"), F.col("place"))
    # Each URL's rows stand in one task and are combined there before the shuffle.
    best = tried.groupBy("row", "host", "path").agg(F.min(fits).alias("place")).join(filed.drop("token", "regex"), "place", "left")
    added = ["host", "path", "pattern", "rank", "verdict"]
    own = [F.col("row")[f"kept{n}"].alias(c) for n, c in enumerate(keep) if c.lower() not in added]
    return best.select(*own, *added[:-1], F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
