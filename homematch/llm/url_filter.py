"""URL filtering by host and path rules, matched through hash prefixes.

A URL is expanded into every (host suffix, path prefix) expression that a rule
could have. Expressions and rules meet in an equi-join on the first four bytes of
their SHA-256 digests. Among the few rules that share such a prefix, the full digest
then picks the one that matches, and the longest matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homematch.session import broadcast_limit_bytes

RULE_TYPE = T.StructType([T.StructField("action", T.StringType(), False),
                          T.StructField("host", T.StringType(), False),
                          T.StructField("path", T.StringType(), False)])
RULE_BYTES = 256  # more than one prepared rule takes in a broadcast, long urls aside
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Blocks one top-level domain except its English example pages, and one language of another site.
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(F.col(url), "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _digest(host, path):
    return F.unhex(F.sha2(F.concat_ws("\n", host, path), 256))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """A row per digest prefix with its rules; where actions for one host and path disagree, block wins.

    Digests spread evenly, so a prefix of four bytes holds one rule, seldom more,
    for each four billion rules.
    """
    return (rules.groupBy(F.translate("host", _UPPER, _UPPER.lower()).alias("_host"), F.col("path").alias("_path"))
            .agg(F.max("action").alias("action"))
            .select("action", F.concat("_host", "_path").alias("rule"), _digest(F.col("_host"), F.col("_path")).alias("digest"))
            .groupBy(F.substring("digest", 1, 4).alias("rule_prefix"))
            .agg(F.collect_list(F.struct("digest", "rule", "action")).alias("rules")))


def _small(prepared: DataFrame) -> bool:
    """Whether the prepared rules, by their measured text and fixed fields, fit a broadcast."""
    texts = F.aggregate("rules", F.lit(0).cast("bigint"), lambda n, r: n + F.octet_length(r["rule"]) + RULE_BYTES)
    size = prepared.agg(F.coalesce(F.sum(texts), F.lit(0))).first()[0]
    return size <= broadcast_limit_bytes(prepared.sparkSession)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id",
               url: str = "url") -> DataFrame:
    """Per row of ``pages``: its key, host, path, the longest rule that fits, and the verdict.

    A rule fits its host and all subdomains when the url's path starts with the
    rule's path; the longest host and path together win, then the longer host.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``. Rows
    that repeat a key or a url each keep their row. The distinct lengths of rule
    paths are read first, so that a url expands into no other prefixes; a url's
    longest path bounds their number.
    """
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())
    urls = url_parts(pages.select(F.col(key), F.col(url).alias("_url")), "_url").drop("_url")
    labels = F.split("host", "[.]")
    expressions = (
        urls.select("host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("_from"),
                    F.array(*map(F.lit, lengths)).cast("array<int>").alias("_lengths"))
        .withColumn("_length", F.explode(F.filter("_lengths", lambda n: n <= F.length("path"))))
        .withColumn("_digest", _digest(F.array_join(F.slice(labels, F.col("_from"), F.size(labels)), "."),
                                       F.substring("path", F.lit(1), F.col("_length")))))
    prepared = prepare_rules(rules)
    known = F.broadcast(prepared) if _small(prepared) else prepared
    longest = F.struct(F.length("rule"), F.length("rule") - F.col("_length"))
    fitting = (expressions.join(known, F.substring("_digest", 1, 4) == F.col("rule_prefix"))
               .select("host", "path", "_length", F.inline(F.filter("rules", lambda r: r["digest"] == F.col("_digest"))))
               .groupBy("host", "path")
               .agg(F.max_by(F.struct("rule", "action"), longest).alias("_best")))
    return urls.join(fitting, ["host", "path"], "left").select(
        key, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit(default)).alias("verdict"))
