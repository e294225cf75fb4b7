"""Which documents may teach a classifier, and samples of them of a fixed size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.common import ids_and_texts

# The size of the bitmap of labelled ids, 8 MB for any corpus.
FILTER_BITS = 1 << 26


def fold(folds: int) -> Column:
    """A document's fold: the crc32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def known_labels(labels: DataFrame, column: str) -> DataFrame:
    """One 0/1 ``label`` per ``doc_id``; null labels are left out, and 1 wins where rows disagree."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.max(F.col(column).cast("int")).alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> tuple[list[str], list[int]]:
    """Texts and labels of the ``size`` documents whose ids hash lowest, on the driver.

    ``labels`` comes from ``known_labels``. Where an id has several texts, one
    of them is taken.
    """
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = (ids_and_texts(docs).join(chosen, "doc_id").groupBy("doc_id")
            .agg(F.max("text").alias("text"), F.max("label").alias("label")).orderBy("doc_id").collect())
    return [r["text"] for r in rows], [r["label"] for r in rows]


def slot_bitmap(rows: DataFrame, slot: Column, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, lowest first in each byte, with those set that ``slot`` names in ``rows``."""
    place = slot + 1
    pages = (rows.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    size = 4096
    bitmap = np.zeros(-(-bits // (8 * size)) * size, np.uint8)
    for page in pages:
        bitmap[(page["page"] - 1) * size:page["page"] * size] = np.frombuffer(page["bits"], np.uint8)
    return bitmap


def labelled_texts(docs: DataFrame, labels: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of every document that has a label.

    ``labels`` comes from ``known_labels``. A bitmap of the hashed ids leaves
    out most other documents before the texts are shuffled to the exact join.
    With more labels than it has bits it spares less, and the result is the same.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    bitmap = slot_bitmap(labels, slot, bits)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def perhaps(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    # Labels outgrow any broadcast with the corpus, so the plan is the same at every size.
    return (ids_and_texts(docs).where(F.col("doc_id").isNotNull()).where(perhaps(slot))
            .join(labels.select("doc_id", "label").hint("merge"), "doc_id"))
