"""URL filtering with rules indexed by their rarest literal token.

Every rule names the letters-and-digits tokens that any URL it fits must
hold.  The rule is filed under the one that the fewest URLs hold; a URL's
tokens fetch the rules filed under them, and only those rules run their
regular expression.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: A rule list of at most this many characters is sent to every task; a longer one is joined.
BROADCAST_CHARS = 8 << 20
TOKEN = "[^a-z0-9]+"


class Rule(NamedTuple):
    """``regex`` is searched in the parsed address ``host/path``; ``tokens`` are literals in it.

    Of the rules that fit, the highest ``rank`` wins, then a block over an allow.
    """

    name: str | None
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def host_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    host, path = host.lower(), path or "/"
    # The last piece of the path may go on in the URL, so it isn't a whole token there.
    whole = re.split(TOKEN, host) + re.split(TOKEN, path.lower())[:-1]
    return Rule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host + path)}",
                tuple(t for t in whole if t), 1000 + len(host + path))


def pattern_rule(regex: str, *tokens: str, verdict: str = "block") -> Rule:
    """An unnamed rule that decides only where no host rule does."""
    return Rule(None, verdict, regex, tokens, 0)


# Words that mark a whole host or path step as unwanted.
UNWANTED_WORDS = ("spam", "casino", "porn", "xxx", "viagra", "phishing", "malware")
UNWANTED = [pattern_rule(rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", word)
            for word in UNWANTED_WORDS]
HOST_RULES = [host_rule("block", "net"), host_rule("allow", "example.net", "/en/"),
              host_rule("block", "example.com", "/de/"), host_rule("allow", "org", "/fr/")]


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """(url, host, path, rule, verdict), one row for each different URL.

    The host is what follows the first ``://`` up to a slash, question mark,
    hash or the end, with A-Z lower-cased; the path follows up to a question
    mark, hash or the end.  Null, and a URL without ``://``, have neither,
    fit no rule and are allowed.  A URL that no rule fits is allowed.
    """
    urls = pages.select(F.col(url).alias("url")).distinct()
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = urls.select("url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    address = F.concat("host", "path")
    tokens = urls.select("url", address.alias("address"), F.explode(F.array_distinct(
        F.split(F.lower(address), TOKEN))).alias("token")).where("token <> ''")

    literal = sorted({t for rule in rules for t in rule.tokens})
    counts = dict(tokens.where(F.col("token").isin(literal)).groupBy("token").count()
                  .collect()) if literal else {}
    filed = json.dumps([{**r._asdict(), "token": min(r.tokens, key=lambda t: counts.get(t, 0))}
                        for r in rules])
    index = pages.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(filed),
        "array<struct<name:string,verdict:string,regex:string,token:string,rank:int>>")))
    if len(filed) <= BROADCAST_CHARS:
        index = F.broadcast(index)
    best = tokens.join(index, "token").where("regexp_like(address, regex)").groupBy("url").agg(
        F.max(F.struct("rank", (F.col("verdict") == "block").alias("block"), "name"))
        .alias("best"))
    return urls.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.name").alias("rule"),
        F.when(F.col("best.block"), "block").otherwise("allow").alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which host rule.

    A different URL is judged once, however many pages share it.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = judge(pages, HOST_RULES + UNWANTED).withColumnRenamed("url", "judged")
    return pages.join(judged, F.coalesce("url", F.lit("")) == F.coalesce("judged", F.lit(""))) \
        .where(F.col("url").eqNullSafe(F.col("judged"))) \
        .select("page_id", "host", "path", "rule", "verdict")
