"""From raw documents to a tokenized training corpus.

Each stage takes the documents that the one before kept and returns documents again; the last returns
tokens.  Between stages the documents are written to shared storage, so a stage that fails is repeated alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detectframe.llm.bpe import encode_documents
from detectframe.llm.columns import as_rows
from detectframe.llm.mixing import mix_documents
from detectframe.llm.near_duplicates import near_duplicate_groups
from detectframe.llm.passages import remove_repeated_passages
from detectframe.llm.quality import judge_documents
from detectframe.llm.storage import saved

MIN_WORDS = 50      # of a document that lost a passage, as in the quality rules


def _same_document(verdicts: DataFrame):
    """Condition that joins verdicts to the rows they were made for."""
    return F.col("row.doc_id").eqNullSafe(verdicts["doc_id"]) & F.xxhash64("row.text").eqNullSafe(verdicts["text_key"])


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    verdicts = judge_documents(docs).where("kept").select("doc_id", "text_key")
    return as_rows(docs).join(verdicts, _same_document(verdicts), "left_semi").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group that shares four fifths of its five-word runs, and one row of each document."""
    document = lambda doc_id, text_key: F.struct(doc_id.cast("long").alias("doc_id"), text_key.alias("text_key"))
    verdicts = near_duplicate_groups(docs).where("kept").select(document(F.col("doc_id"), F.col("text_key")).alias("kept_document")).distinct()
    rows = as_rows(docs).withColumn("document", document(F.col("row.doc_id"), F.xxhash64("row.text")))
    # Rows of one document can differ in other columns; their order as text settles which one stays.
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"row.`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).cast("string")
    return (rows.join(verdicts, F.col("document") == F.col("kept_document"), "left_semi")
            .groupBy("document").agg(F.min_by("row", others).alias("row")).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier one holds.

    What stays keeps its lines.  A document goes if a cut leaves fewer words than the quality rules ask for.
    """
    cut = remove_repeated_passages(docs, keep_space=True).where((F.col("n_removed") == 0) | (F.col("n_words") - F.col("n_removed") >= MIN_WORDS))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or several times."""
    document = lambda doc_id, text_key, source: F.struct(doc_id.alias("doc_id"), text_key.alias("text_key"), source.alias("source"))
    # Equal rows are taken equally often, or the first few of them once more than the others.
    mix = (mix_documents(docs).groupBy(document(*map(F.col, ("doc_id", "text_key", "source"))).alias("mixed_document"))
           .agg(F.min("times").alias("least"), F.sum("times").alias("total"), F.count("*").alias("n_rows")).where("total > 0"))
    rows = as_rows(docs).withColumn("document", document(F.col("row.doc_id"), F.xxhash64("row.text"), F.col("row.source")))
    number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    times = F.col("least") + (number <= F.col("total") - F.col("least") * F.col("n_rows")).cast("int")
    return (rows.join(mix, F.col("document") == F.col("mixed_document")).withColumn("times", times.cast("int")).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    tokens = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.select("row.doc_id", "row.source", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
