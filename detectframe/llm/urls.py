"""Allow and block verdicts for URLs: host and path rules, and rules mined from the URLs that those decide.

URLs with a verdict are the labelled examples.  FP-growth finds combinations of URL parts that go along
with a verdict; those with enough support, confidence and lift become rules.  Parts that the host and path
rules test take no part: they would only say again what those rules say, and for hosts that they don't cover.
Every other URL is matched through an index from part to rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.llm.columns import as_rows
from detectframe.llm.storage import saved

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host is the URL's or a parent of it and whose path the URL's starts with."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at = rule.index("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule[:at]) & path.startswith(rule[at:])
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_parts(url: Column, host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Distinct parts of a URL that no rule tests, numbers as N: labels of the host by place, path parts, file ending, query names.

    Rules test the host labels that they name, and the first folders, as many as the longest of their paths has.
    """
    plain = lambda x: F.regexp_replace(x, "[0-9]+", "N")
    named = {f"host{i}:" + re.sub("[0-9]+", "N", x) for rule, _ in rules for i, x in enumerate(reversed(rule[: rule.index("/")].split(".")))}
    depth = max((rule.count("/") - 1 for rule, _ in rules), default=0)
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), plain(x)))
    below = F.regexp_replace(path, f"^(?:/[^/]*){{0,{depth}}}(?=/)", "")
    folders = F.transform(F.filter(F.split(below, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), plain(x)))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda x: F.concat(F.lit("query:"), plain(x)))
    return F.array_distinct(F.concat(F.filter(labels, lambda x: ~x.isin(named)), folders, names))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_lift: float) -> DataFrame:
    """(parts, verdict, confidence, support) of the rules that FP-growth finds in (parts, verdict) rows.

    Lift is a rule's confidence over the share of its verdict among all rows.
    """
    baskets = labelled.select(F.concat("parts", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return (found.where(F.col("consequent")[0].startswith("verdict:") & (F.col("lift") >= min_lift))
            .select(F.col("antecedent").alias("parts"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_support: float = 0.01,
               min_confidence: float = 0.8, min_lift: float = 1.2) -> DataFrame:
    """Verdict on every row's URL: page_id, host, path, rule, verdict, confidence.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  The longest fitting rule decides;
    without one, the mined rule of highest confidence, then of most parts, then support, then ``block``
    before ``allow``; without any, ``allow``.  ``confidence`` is null unless a mined rule decided.  A null URL, or
    one without ``://``, has an empty host and path.
    """
    url = F.col("row.url")
    split = as_rows(pages).select(F.col("row.page_id").alias("page_id"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = saved(split.select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules).alias("found"),
                                url_parts(F.coalesce("url", F.lit("")), F.col("host"), F.col("path"), rules).alias("parts"))
                   .select("page_id", "host", "path", "found.rule", "found.verdict", "parts"), "url-parts")
    mined = saved(mine_rules(judged.where("verdict IS NOT NULL"), min_support, min_confidence, min_lift)
                  .withColumn("rule_id", F.xxhash64(F.sort_array("parts"), "verdict")), "url-rules")
    index = mined.select("rule_id", F.size("parts").alias("n_parts"), F.explode("parts").alias("part"))
    # URLs differ in parts that no rule knows; without those, few distinct combinations are left to match.
    open_urls = judged.where("verdict IS NULL").select("page_id", "host", "path", "parts")
    known = index.select("part").distinct()
    keys = saved(open_urls.select("parts").distinct().withColumn("of_parts", F.col("parts")).withColumn("part", F.explode("parts"))
                 .join(known, "part").groupBy("of_parts").agg(F.sort_array(F.collect_set("part")).alias("combination")), "url-combinations")
    order = F.struct("confidence", "n_parts", "support", F.col("verdict").alias("mined_verdict"))
    best = (keys.select("combination").distinct().withColumn("part", F.explode("combination")).join(index, "part")
            .groupBy("combination", "rule_id", "n_parts").agg(F.count("*").alias("n_held")).where("n_held = n_parts")
            .join(mined.drop("parts"), "rule_id").groupBy("combination").agg(F.max(order).alias("best")))
    matched = keys.join(best, "combination").select("of_parts", "best.mined_verdict", "best.confidence")
    return (judged.join(matched, F.col("verdict").isNull() & (F.col("parts") == F.col("of_parts")), "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict", F.lit("allow")).alias("verdict"), "confidence"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
