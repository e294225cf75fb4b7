"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

Two documents longer than a third of the capacity can share a sequence, three
never can. So the long ones are matched first: each takes the longest partner
that still fits. The shorter ones then go, longest first, where they leave the
least room. Only lengths matter for this, so the plan is made on one count per
length (at most ``capacity`` numbers, whatever the size of the corpus), and
every document finds its own place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.common import grouped, ids_and_texts, stored
from velostat.llm.encoding import encoder, shared_tokenizer

CAPACITY = 4096

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
                "part int, rank_in_part long")
PLAN_SCHEMA = ("length long, first_rank long, last_rank long, copies long, "
               "first_sequence long, first_offset long")


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Each document's ids and an end id, cut only where they exceed ``capacity``."""
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, seen = encoder(tokenizer.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in grouped(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[group], coder.code(texts[group])):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        piece = ids[at:at + 4 * capacity]
                        length = len(piece) // 4
                        rows.append((doc_id, at // (4 * capacity), at // 4, length, zlib.crc32(piece),
                                     piece, part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return ids_and_texts(docs).mapInArrow(cut, PIECE_SCHEMA)


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN_SCHEMA``.

    Pieces of ``length`` with ranks from ``first_rank`` up to ``last_rank`` lie
    ``copies`` to a sequence, side by side from ``first_offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    # Sequences with the same content, by the room they have left: [how many, ((length, copies), ...)].
    rooms: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    open_rooms: list[int] = []

    def put(room: int, number: int, content: tuple) -> None:
        if number:
            if not rooms[room]:
                insort(open_rooms, room)
            rooms[room].append((number, content))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large.pop()
        while left[length]:
            at = bisect_right(large, capacity - length)
            if 2 * length <= capacity and left[length] > 1:
                number = left[length] // 2
                left[length] -= 2 * number
                put(capacity - 2 * length, number, ((length, 2),))
            elif at:
                partner = large[at - 1]
                number = min(left[length], left[partner])
                left[length] -= number
                left[partner] -= number
                if not left[partner]:
                    del large[at - 1]
                put(capacity - length - partner, number, ((length, 1), (partner, 1)))
            else:
                put(capacity - length, left[length], ((length, 1),))
                left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                put(capacity, max(1, left[length] // (capacity // length)), ())
                continue
            room = open_rooms[at]
            number, content = rooms[room].pop()
            if not rooms[room]:
                del open_rooms[at]
            copies = min(room // length, left[length])
            used = min(number, left[length] // copies)
            left[length] -= used * copies
            put(room, number - used, content)
            put(room - copies * length, used, (*content, (length, copies)))
    rows, ranks, sequence = [], Counter(), 0
    for groups in rooms.values():
        for number, content in groups:
            offset = 0
            for length, copies in content:
                rows.append((length, ranks[length], ranks[length] + number * copies, copies, sequence, offset))
                ranks[length] += number * copies
                offset += length * copies
            sequence += number
    return rows


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    A null text counts as empty: its end id alone is packed. Rows that share a
    ``doc_id`` are packed each on its own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(tokenised_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    counted = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # A plan has a few rows per length up to the capacity, however many documents there are.
    plan = F.broadcast(spark.createDataFrame(plan_sequences(totals, capacity), PLAN_SCHEMA)
                       .withColumnRenamed("length", "planned"))
    rank = F.col("rank_in_part") + F.col("before")
    return (pieces.join(before, ["part", "length"])
            .join(plan, (F.col("length") == F.col("planned")) & (rank >= F.col("first_rank"))
                  & (rank < F.col("last_rank")))
            .withColumn("place", rank - F.col("first_rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    F.expr("first_sequence + place div copies").alias("sequence_id"),
                    (F.col("first_offset") + F.col("place") % F.col("copies") * F.col("length")).alias("offset")))
