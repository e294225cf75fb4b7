"""Shared pieces of the corpus operators: inputs, stored tables and text UDFs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.session import stored

# Texts are handled in groups of about this many characters, so that the
# vectorised steps need the same memory however many rows an Arrow batch has.
GROUP_CHARS = 1 << 17


PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table; from then on, Python workers look for this package where it was found here."""
    known = spark.sparkContext.environment
    if PACKAGE_FOLDER not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), PACKAGE_FOLDER]))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text counts as empty.

    Other columns of the input never reach an operator, whatever their names.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(docs))


def whole_text(docs: DataFrame, column: str = "text") -> Column:
    return F.coalesce(docs[column].cast("string"), F.lit("")).alias(column)


def grouped(texts: list[str], limit: int = GROUP_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` holding about ``limit`` characters; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))


def text_udf(score: Callable[[list[str]], object], returns: T.DataType | str) -> Callable[..., Column]:
    """A column function of a text column, computed by ``score`` on lists of texts.

    ``score`` returns one value per text, or a dict of such lists for a struct.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            parts = [pd.Series(score(texts[s])) for s in grouped(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.Series([], dtype="float64")

    def run_struct(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.concat([pd.DataFrame(score(texts[s])) for s in grouped(texts)]
                            or [pd.DataFrame(score([]))], ignore_index=True)

    kind = T.StructType.fromDDL(returns) if isinstance(returns, str) and " " in returns else returns
    return F.pandas_udf(run_struct if isinstance(kind, T.StructType) else run, kind)
