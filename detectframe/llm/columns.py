"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once for each row however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def as_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct column ``row``, so that no column of ``docs`` can clash with an operator's own."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
