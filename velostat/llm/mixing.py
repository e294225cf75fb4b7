"""How often a training mix takes each document, so that every source gets its share.

Each source's share of words fixes how many copies of its documents to expect,
rarely a whole number. Fractions are settled in pairs: words move at random
from one document to the other until one of them is at a whole number of
copies. That keeps the source's words as they are, and each document's copies
right on average. Groups of documents settle side by side, each passes on the
one fraction that it has left, and these settle in groups again. Documents
that hold much of their source settle first, so the others can make up for it.

All of it runs in built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.common import stored, whole_text

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# Documents that settle together: 2 to the power of this.
GROUP_BITS = 6
HASH_BITS = 60
# So many open documents of each size stay for the end (2 to the power of this),
# when their rounding makes up for that of much longer ones.
LAST_BITS = 2
EXACT = 1e-9
# Documents with more than one in so many of their source's words settle before all others.
LONG_SHARE = 64
ITEM = "struct<h:bigint,doc_id:bigint,source:int,size:bigint,copies:int,part:double>"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its ``source_size``, its ``target`` of words and its number ``source_no``.

    Sources weigh 1, 2, 3 and so on by turns, in code point order with null
    last. A source gets at most ``MOST_COPIES`` times its words; what is above
    goes to the others by weight. In order of room per weight, the first
    sources are full, and the rest share what they leave.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("source_no", number).withColumns({
        "weight": F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") - 1) % len(WEIGHTS)),
        "room": F.col("source_size") * MOST_COPIES})
    order = Window.orderBy(F.col("room") / F.col("weight"), "source_no")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum("source_size").over(Window.partitionBy())
    shared = weighed.withColumn("per_weight", (everything - before) / F.sum("weight").over(rest))
    is_full = F.col("per_weight") * F.col("weight") >= F.col("room")
    # The first source that is not full sets the share of all that follow.
    level = F.first(F.when(~is_full, F.col("per_weight")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    return shared.select("source", "source_no", "source_size", F.coalesce(
        level * F.col("weight"), F.col("room").cast("double")).alias("target"))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _with_part(item: Column, part: Column) -> Column:
    return item.withField("part", part)


def _settle_pair(state: Column, new: Column) -> Column:
    """Let the open document of ``state`` and ``new`` exchange words until one is settled."""
    old = state["open"]
    ratio = old["size"] / new["size"]
    up = F.least(1 - old["part"], new["part"] / ratio)
    down = F.least(old["part"], (1 - new["part"]) / ratio)
    chance = (F.pmod(F.xxhash64(old["h"], new["h"]), F.lit(1 << 30)) + 0.5) / (1 << 30)
    # Gains and losses balance on average.
    move = F.when(chance * (up + down) < down, up).otherwise(-down)

    def split(pair: Column) -> Column:
        is_open = (lambda item: (item["part"] > EXACT) & (item["part"] < 1 - EXACT))
        return F.struct(F.concat(state["settled"], F.filter(pair, lambda item: ~is_open(item))).alias("settled"),
                        F.get(F.filter(pair, is_open), F.lit(0)).alias("open"))

    moved = _let(move, lambda m: F.array(_with_part(old, old["part"] + m), _with_part(new, new["part"] - m * ratio)))
    return F.when(old.isNull(), F.struct(state["settled"].alias("settled"), new.alias("open"))).otherwise(_let(moved, split))


def _round_last(state: Column, item: Column) -> Column:
    """Settle ``item`` as brings the source's words nearest to its target, given the rounding so far."""
    up, down = state["error"] + (1 - item["part"]) * item["size"], state["error"] - item["part"] * item["size"]
    goes_up = F.abs(up) < F.abs(down)
    return F.struct(F.concat(state["settled"], F.array(_with_part(item, goes_up.cast("double")))).alias("settled"),
                    F.when(goes_up, up).otherwise(down).alias("error"))


def settled_copies(items: DataFrame, count: int) -> DataFrame:
    """``items`` (the columns of ``ITEM``, ``part`` between 0 and 1) with ``part`` at 0 or 1.

    ``count`` is about how many there are. Documents of similar size settle
    with each other, so that the last open ones of a source come in all sizes
    and their rounding can cancel out.
    """
    groups = ["source", "scale"]
    open_items = items.select(F.struct(*items.columns).cast(ITEM).alias("item"), "source",
                              F.floor(F.log2("size")).alias("scale"))
    nothing = F.array().cast(f"array<{ITEM}>")
    done = None
    for level in reversed(range(max(1, math.ceil(math.log2(max(count, 2)) / GROUP_BITS)))):
        group = F.shiftright(F.col("item.h"), HASH_BITS - max(LAST_BITS, GROUP_BITS * level))
        start = F.struct(nothing.alias("settled"), F.lit(None).cast(ITEM).alias("open"))
        settled = stored(open_items.groupBy(*groups, group.alias("group")).agg(
            F.aggregate(F.array_sort(F.collect_list("item")), start, _settle_pair).alias("s")).select(*groups, "s.*"), "settled")
        part = settled.select(F.explode("settled").alias("item"))
        done = part if done is None else done.unionByName(part)
        open_items = settled.where("open IS NOT NULL").select(F.col("open").alias("item"), *groups)
    largest_first = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("item.size")).alias("order"), "item"))),
                                lambda x: x["item"])
    start = F.struct(nothing.alias("settled"), F.lit(0.0).alias("error"))
    last = open_items.groupBy("source").agg(F.aggregate(largest_first, start, _round_last)["settled"].alias("settled"))
    return done.unionByName(last.select(F.explode("settled").alias("item"))).select("item.*")


def mix(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``, ``source``), how many of its words the mix takes.

    Columns: ``doc_id``, its ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken``, a whole multiple of ``size`` up to
    ``MOST_COPIES``. All targets add up to all words. Null and empty texts have
    no words, null is a source of its own, and repeated rows count each. The
    same table gives the same mix again.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"),
                               F.regexp_count(whole_text(docs), F.lit(WORD)).cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    docs_of = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    is_long = F.col("size") * LONG_SHARE > F.col("source_size")
    long = stored(_taken(docs_of.where(is_long), F.try_divide("target", "source_size"), LONG_SHARE), "long")
    # What the long documents took too much or too little of, the others make up for.
    used = long.groupBy("source_no").agg(F.sum("size").alias("long_size"), F.sum("taken").alias("long_taken"))
    others = docs_of.where(~is_long).join(used, "source_no", "left")
    rest = F.try_divide(F.col("target") - F.coalesce("long_taken", F.lit(0)),
                        F.col("source_size") - F.coalesce("long_size", F.lit(0)))
    copies = F.when(F.col("size") > 0, F.least(F.greatest(rest, F.lit(0.0)), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    return _taken(others, copies, sizes.count()).unionByName(long).join(targets, "source_no").select(
        "doc_id", "size", "source_size", "target", "taken")


def _taken(docs: DataFrame, copies: Column, count: int) -> DataFrame:
    """``source_no``, ``doc_id``, ``size`` and the words ``taken``, for ``copies`` to expect; ``count`` as in ``settled_copies``."""
    h = F.shiftrightunsigned(F.xxhash64("doc_id", "size", "source_no"), 64 - HASH_BITS)
    items = docs.select(h.alias("h"), "doc_id", F.col("source_no").alias("source"), "size", copies.alias("expected")).select(
        "*", F.floor(F.col("expected") + EXACT).cast("int").alias("copies"))
    items = items.withColumn("part", F.greatest(F.col("expected") - F.col("copies"), F.lit(0.0))).drop("expected")
    is_open = F.col("part") > EXACT
    settled = settled_copies(items.where(is_open), count).unionByName(items.where(~is_open))
    return settled.select(F.col("source").alias("source_no"), "doc_id", "size",
                          (F.col("size") * (F.col("copies") + F.round("part"))).cast("long").alias("taken"))
