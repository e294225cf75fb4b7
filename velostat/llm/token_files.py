"""Compact token files: entropy-coded ids of a corpus in ascending document order.

A folder of token files holds ``code`` (the code length of each id, from its
count in the whole corpus) and ``blocks``. A block is a run of documents with
its ids coded in one bit string, the bit offset of every 256th id, and the
documents' ids and lengths, so any block can be decoded alone. Both tables are
Parquet, written by Spark's own committers: a task that is run again after the
loss of an executor leaves no trace of its first attempt.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.llm.common import grouped, ids_and_texts
from velostat.llm.encoding import encoder, shared_tokenizer
from velostat.llm.huffman import Codebook, code_lengths

# A block ends with the document that fills it to this many ids.
BLOCK_IDS = 1 << 18
# Ranges of document ids per shuffle partition; several even out their sizes.
RANGES_PER_PARTITION = 4

BLOCK_SCHEMA = ("part int, start_in_part long, doc_ids array<long>, lengths array<int>, "
                "n_tokens long, offsets binary, coded binary")


def _with_range(docs: DataFrame) -> DataFrame:
    """Add ``part``, the number of the document's range of ids, in ascending order.

    An id so frequent that it fills several ranges is spread over them by text.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    borders = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or []
    table = F.lit(",".join(map(str, borders)))
    table = F.split(table, ",").cast("array<long>") if borders else F.array().cast("array<long>")
    below, upto = (F.size(F.filter(table, test)) for test in (lambda b: b < F.col("doc_id"),
                                                               lambda b: b <= F.col("doc_id")))
    spread = below + F.pmod(F.xxhash64("text"), upto - below + 1)
    return docs.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(spread).cast("int"))


def _tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> RDD:
    """Rows of ``part``, ``doc_id`` and ids, whole parts to a partition and in ascending order.

    Both passes over this dataset, one to count and one to write, read the same
    shuffled rows, so every text is encoded once.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            at = 0
            for group in grouped(texts):
                coded = [np.frombuffer(ids, "<u4").astype(kind).tobytes() + end for ids in coder.code(texts[group])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(coded)), batch.column(1).slice(at, len(coded)),
                     pa.array(coded, pa.binary())], ["part", "doc_id", "ids"])
                at += len(coded)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_with_range(docs).select("part", "doc_id", "text")
            .mapInArrow(encode, "part int, doc_id long, ids binary")
            .repartition(partitions, "part").sortWithinPartitions("part", "doc_id", "ids").rdd)


def _count_ids(rows: RDD, size: int, kind: str) -> np.ndarray:
    """How often each of ``size`` ids occurs in the whole corpus."""
    def count(part: Iterable) -> Iterator[np.ndarray]:
        total = np.zeros(size, np.int64)
        for row in part:
            ids = np.frombuffer(row["ids"], kind)
            if len(ids) < size // 8:
                np.add.at(total, ids, 1)
            else:
                total += np.bincount(ids, minlength=size)
        yield total

    return rows.mapPartitions(count).treeReduce(np.add)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids, each document's followed by ``end_id``.

    Documents stand in ascending ``doc_id`` order, null ids first; rows that
    share an id may stand in any order. A null text counts as empty and holds
    the end id alone. An empty table gives empty files.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    size = max(end_id + 1, Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True))
    kind = "<u2" if size <= 1 << 16 else "<u4"
    rows = _tokenised(ids_and_texts(docs), tokenizer_file, end_id, kind)
    lengths = code_lengths(_count_ids(rows, size, kind))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/code")

    def blocks(part: Iterable) -> Iterator[tuple]:
        book = Codebook(lengths)
        doc_ids, coded, waiting, start, current = [], [], 0, 0, None

        def block() -> tuple:
            ids = np.frombuffer(b"".join(coded), kind)
            bits, offsets = book.encode(ids)
            sizes = [len(c) // ids.itemsize for c in coded]
            return current, start, list(doc_ids), sizes, len(ids), offsets.tobytes(), bits

        for row in part:
            if coded and (row["part"] != current or waiting >= BLOCK_IDS):
                yield block()
                start += waiting
                doc_ids, coded, waiting = [], [], 0
            if row["part"] != current:
                current, start = row["part"], 0
            doc_ids.append(row["doc_id"])
            coded.append(bytes(row["ids"]))
            waiting += len(row["ids"]) // np.dtype(kind).itemsize
        if coded:
            yield block()

    written = spark.createDataFrame(rows.mapPartitions(blocks), T.StructType.fromDDL(BLOCK_SCHEMA), verifySchema=False)
    written.write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    saved = spark.read.parquet(f"{folder}/code").first()
    lengths = np.frombuffer(saved["lengths"], np.uint8)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One number per written part, so that each block's place in the corpus is known.
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    before, total = {}, 0
    for part, size in sizes:
        before[part], total = total, total + size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = book.decode(row["coded"], np.frombuffer(row["offsets"], "<u4"), row["n_tokens"])
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - sizes + before[row["part"]] + row["start_in_part"]),
                    pa.array(sizes),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), row["lengths"])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
