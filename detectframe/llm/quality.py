"""Quality rules for documents, with a verdict on each host that its documents share.

Every document is measured once.  Rule failures are summed by host, and each host's failure rate is
drawn towards the rate of all hosts by a beta prior fitted to them, so that a host with few documents
isn't judged by those alone.  Documents of a host whose rate stays above ``max_host_rate`` are
rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.llm.columns import WORD, as_rows, bound, words
from detectframe.llm.storage import saved

SYMBOLS = r"[#*$%&|<>]+"


def repeated_words(held: Column, length: int = 3) -> Column:
    """Number of words that lie in a run of ``length`` words found twice or more in the same text."""
    def covered(ordered: Column) -> Column:
        same = lambda a, i: (a["run"] == F.get(ordered, i - 1)["run"]) | (a["run"] == F.get(ordered, i + 1)["run"])
        places = F.sort_array(F.transform(F.filter(ordered, lambda a, i: F.coalesce(same(a, i), F.lit(False))), lambda a: a["place"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(length), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])

    def of_runs(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(ordered, covered))

    def of_words(held: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(held) - length),
                           lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(length)]))
        return F.when(F.size(held) < length, 0).otherwise(bound(runs, of_runs))

    return bound(held, of_words)


def measured(docs: DataFrame, host: str) -> DataFrame:
    """One row of counts per document: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("row.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = as_rows(docs).select(
        F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_key"), F.col(f"row.`{host}`").cast("string").alias("host"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(words(F.col("row.text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("counts"))
    return counted.select("*", "counts.*").drop("counts")


def failures(min_words: int, max_repeated: float) -> dict[str, Column]:
    """The document rules, by name: true where a document fails."""
    return {
        "short": F.col("n_words") < min_words,
        "repetitive": 100 * F.col("n_repeat_words") > 100 * max_repeated * F.col("n_words"),
        "symbols": F.col("n_symbols") > 0.3 * F.col("word_chars"),
        "long_words": F.col("word_chars") > 40 * F.col("n_words"),
    }


def host_rates(judged: DataFrame, rules: list[str]) -> DataFrame:
    """Each host's failure rate by rule, drawn towards all hosts' by a beta prior fitted by moments."""
    hosts = saved(judged.groupBy("host").agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules]), "host-counts")
    moments = hosts.agg(*[f(F.col(r) / F.col("n")).alias(f"{r}_{name}") for r in rules for name, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    out = []
    for r in rules:
        mean, var = moments[f"{r}_mean"] or 0.0, moments[f"{r}_var"] or 0.0
        strength = min(1e4, max(2.0, mean * (1 - mean) / var - 1)) if var > 0 else 1e4
        out.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(r))
    return hosts.select("host", *out)


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
                    max_host_rate: float = 0.6) -> DataFrame:
    """Counts and verdict of every row of ``docs``: doc_id, text_key, host, the counts, ``base_failed``, ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and the ``host`` column; other columns are ignored.
    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of the words lie in
    repeated runs of three.  ``kept``: it passed, and no rule's rate at its host is above
    ``max_host_rate``.  Null and empty texts have no words and fail.  A null host counts as a host.
    ``text_key`` is ``xxhash64`` of the text, to join verdicts back where a doc_id is repeated.
    """
    rules = failures(min_words, max_repeated)
    judged = saved(measured(docs, host).withColumns(rules), "document-quality")
    rates = host_rates(judged, list(rules))
    verdicts = rates.select(F.col("host").alias("of_host"), (F.greatest(*rules) <= max_host_rate).alias("host_kept"))
    return (judged.join(verdicts, F.col("host").eqNullSafe(F.col("of_host")))
            .withColumn("base_failed", F.col("short") | F.col("repetitive"))
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
            .drop(*rules, "of_host", "host_kept"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the counts that the verdict rests on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
