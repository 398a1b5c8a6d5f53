"""Groups of spelling variants among the words of all documents, found by permuterm rotations.

A word gets an end mark, and all its rotations are sorted.  Take the letter to be edited to the end of a
rotation: what stands before it is then a prefix that words differing in just that letter share, and
that is the whole rotation of the word without it.  So one scan over equal prefixes meets every
replaced, inserted and deleted letter.  A prefix and a last letter make one word, so a scanned group has no
more rows than there are letters, and each word takes its best neighbour from it without listing pairs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detectframe.llm.rolling import slices
from detectframe.llm.storage import saved

MARK = "$"
HELD_WORDS = 1 << 19        # distinct words that a task counts before it hands them on
# One byte a letter: A-Z to lower case, letters from U+00C0 on as they are, all else to a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def _counted(noise: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])
            total.clear()
            return out

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                found = Counter((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if noise and doc_id.is_valid:
                    begun = zlib.crc32(f"{doc_id.as_py()}:".encode())
                    for word in [*found]:
                        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), begun)
                        if h % noise == 0:
                            at = h % len(word)
                            total[word[:at] + word[at + 1:]] += found.pop(word)
                total.update(found)
            if len(total) >= HELD_WORDS:
                yield counts()
        if total:
            yield counts()
    return run


def word_counts(docs: DataFrame, noise: int = 0) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, A-Z in lower case, and how often each occurs.

    With ``noise``, about one in so many words of a document loses a letter, chosen by a checksum of
    ``doc_id`` and word: misspellings whose right form is known.  Rows without ``doc_id`` keep theirs.
    """
    return (docs.select("doc_id", "text").mapInArrow(_counted(noise), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _rotations(word: Column, n: Column) -> Column:
    """The word's rotations as (prefix, edit, word, n).

    ``edit`` tells what lies behind the prefix: nothing (0: the whole rotation), or a letter whose removal gives
    a word that no earlier letter gives (1) or that one does (2, in a run of equal letters).
    """
    def turned(at: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, at + F.lit(1), F.length(word)), F.lit(MARK), F.substring(word, F.lit(1), at - F.lit(skipped)))

    def letter(at: Column) -> Column:
        return F.substring(word, at, F.lit(1))

    whole = F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: F.struct(
        turned(at, 0).alias("prefix"), F.lit(0).alias("edit"), word.alias("word"), n.alias("n")))
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.struct(
        turned(at, 1).alias("prefix"), F.when((at > 1) & (letter(at) == letter(at - F.lit(1))), 2).otherwise(1).alias("edit"),
        word.alias("word"), n.alias("n")))
    return F.concat(whole, without)


def near_words(words: DataFrame) -> DataFrame:
    """For each (word, n) with a neighbour one letter away: n_near, and the neighbour of the largest n (ties: the first in order)."""
    rows = words.select(F.explode(_rotations(F.col("word"), F.col("n"))).alias("r")).select("r.*")
    # From the most frequent word on: the first two of each kind are all that any row needs.
    scan = Window.partitionBy("prefix").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def pick(kind: Column, place: int) -> Column:
        return F.nth_value(F.when(kind, F.struct("word", "n")), place, ignoreNulls=True).over(scan)

    edited, first_edit, whole = F.col("edit") > 0, F.col("edit") == 1, F.col("edit") == 0
    scanned = rows.select(
        "word", "edit",
        F.count("*").over(scan).alias("size"),
        F.count(F.when(edited, 1)).over(scan).alias("n_edited"), F.count(F.when(first_edit, 1)).over(scan).alias("n_first"),
        pick(edited, 1).alias("best"), pick(edited, 2).alias("second"), pick(first_edit, 1).alias("longer"), pick(whole, 1).alias("shorter"),
    ).where("size > 1")
    replaced = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    removed = F.when(first_edit, F.col("shorter"))
    found = scanned.select("word", F.explode(F.array(
        F.struct(F.when(whole, F.col("n_first")).otherwise(F.col("n_edited") - 1).alias("n_near"), F.when(whole, F.col("longer")).otherwise(replaced).alias("near")),
        F.struct(F.lit(1).cast("long").alias("n_near"), removed.alias("near")))).alias("x")).where("x.near is not null")
    # The smallest of (-n, word) is the most frequent, and the first in order among equals.
    best = F.min(F.struct((-F.col("x.near.n")).alias("n"), F.col("x.near.word").alias("word")))
    return found.groupBy("word").agg(F.sum("x.n_near").alias("n_near"), best.alias("near")).select(
        "word", "n_near", F.col("near.word").alias("near"), (-F.col("near.n")).alias("near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): from each (word, form), on from form to form up to the last; forms never lead in a circle.

    Each pass doubles how far a word has come, so a chain of n forms takes about log2(n) passes.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """For each frequent word, the word it is a variant of.

    ``words`` has (word, n), each word once; null, short and rare words take no part, and no words give no
    rows.  Two words are near if one letter was replaced, inserted or deleted.  A word's ``form`` is its near word of
    the largest n (ties: the first in code-point order) if that is at least ``ratio`` times the word's own n.  ``root`` is the last form that
    the forms lead to, the word itself if it has none.
    """
    words = saved(words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "frequent_words")
    has_form = F.col("near_n") >= ratio * F.col("n")
    judged = saved(words.join(near_words(words), "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "word_forms")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling(spark, data_dir: str, noise: int = 97) -> DataFrame:
    """Spelling variants among the words of every document, one in ``noise`` of them misspelt on purpose."""
    return spelling_variants(word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), noise))
