"""A Merkle tree over a dataset's rows: one root for the whole, and a proof for every row.

Rows of one group (a language, say) are leaves in ascending order of their key. The groups' roots,
ordered by group, are the leaves of a last tree. Nothing is sorted for that: a leaf's place is the
number of smaller keys, which bitmaps of the keys and running counts over them give. Leaves then
meet by place in arrays of 1,024 slots, each of which is reduced by ten levels in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowfold.llm.tables import stored
from snowfold.operators.keys import dense_ids

#: Levels that one array of slots spans, and so the slots of an array as a power of two.
LEVELS = 10
#: A word of the bitmap covers 2^6 keys. Running counts are kept over 2^10 words, then over 2^16 such
#: spans and so on, so that a window never holds more rows than that, however the keys are spread.
WORD = 6
SPANS = (10, 16, 16, 16)
#: Up to so many groups, whose proofs take some 20 MB, every task gets them all; more are shuffled.
BROADCAST_GROUPS = 10_000


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _running(level: DataFrame, group: list[str], spans: Sequence[int]) -> DataFrame:
    """(group, at, before): the rows ``n`` of all smaller ``at`` in the group."""
    if not spans:
        within = Window.partitionBy(*group).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return level.select(*group, "at", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("before"))
    span = F.shiftright("at", spans[0])
    within = Window.partitionBy(*group, span).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = level.select(*group, "at", span.alias("span"), F.coalesce(F.sum("n").over(within), F.lit(0)).alias("inside"))
    above = _running(level.groupBy(*group, span.alias("at")).agg(F.sum("n").alias("n")), group, spans[1:])
    joined = inside.join(above.withColumnRenamed("at", "span"), [*group, "span"])
    return joined.select(*group, "at", (F.col("before") + F.col("inside")).alias("before"))


def places(rows: DataFrame, group: list[str], key: str) -> DataFrame:
    """``rows`` with ``before``, the copies in the group with a smaller key, and ``same``, those with its own key.

    ``rows`` has a number of ``copies`` each; ``group`` and ``key`` (a long) are never null.
    """
    keys = rows.groupBy(*group, key).agg(F.sum("copies").alias("n"))
    bit = F.col(key).bitwiseAND(F.lit((1 << WORD) - 1)).cast("int")
    words = keys.groupBy(*group, F.shiftright(key, WORD).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"),
        # Keys that occur more than once; the bitmap counts each of them only once.
        F.collect_list(F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))).alias("repeats"),
        F.sum("n").alias("n"),
    )
    words = stored(words, "key-bitmaps")
    directory = words.join(_running(words.select(*group, "at", "n"), group, SPANS), [*group, "at"]).drop("n")

    def repeated(condition) -> Column:
        return F.aggregate(F.filter("repeats", condition), F.lit(0).cast("long"), lambda total, r: total + r.more)

    smaller = F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit)))
    found = rows.withColumn("at", F.shiftright(key, WORD)).join(directory, [*group, "at"])
    return found.select(
        *[rows[c] for c in rows.columns],
        (F.col("before") + F.bit_count(smaller) + repeated(lambda r: r.bit < bit)).alias("before"),
        (repeated(lambda r: r.bit == bit) + 1).alias("same"),
    )


def _slots(rows: DataFrame) -> DataFrame:
    """(tree, slot, k, node, present) for every leaf, of distinct (tree, k, node, present) with their copies."""
    keyed = rows.withColumn("key", F.coalesce(F.col("k").cast("long"), F.lit(-(1 << 63)).cast("long")))
    placed = stored(places(keyed, ["tree"], "key"), "places")
    alone = placed.where("same = copies").select("tree", "before", "copies", "k", "node", "present")
    shared = placed.where("same != copies")
    if not shared.isEmpty():
        # Different rows with one key follow each other by the first 60 bits of their hash.
        prefix = F.conv(F.substring("node", 1, 15), 16, 10).cast("long")
        renamed = shared.withColumnsRenamed({"before": "first"}).drop("same").withColumn("prefix", prefix)
        ordered = places(renamed, ["tree", "key"], "prefix")
        alone = alone.unionByName(ordered.select("tree", (F.col("first") + F.col("before")).alias("before"), "copies", "k", "node", "present"))
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    return alone.select("*", copy).select("tree", (F.col("before") + F.col("copy")).alias("slot"), "k", "node", "present")


def _join(left: Column, right: Column) -> Column:
    """The parent of two nodes, or of one where the right one is missing."""
    return F.sha2(F.concat(left, F.coalesce(right, F.lit(""))), 256)


def prove(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` (tree, slot, node, ...) with ``top``, their tree's root, and their ``steps`` to it.

    ``slot`` numbers the nodes of a tree from 0, and no tree has more than ``most``. A step has the
    sibling on the left or right, or neither for the last node of an odd level.
    """
    others = [c for c in nodes.columns if c not in ("tree", "slot")]
    block = F.shiftright("slot", LEVELS)
    slot = F.col("slot").bitwiseAND(F.lit((1 << LEVELS) - 1)).cast("int")
    arrays = nodes.groupBy("tree", block.alias("slot")).agg(F.array_sort(F.collect_list(F.struct(slot.alias("at"), *others))).alias("held"))
    # A first array with free slots is the whole tree, which has as many levels as its last slot has
    # binary digits. Any other array is reduced by all levels.
    last = F.size("held") - 1
    levels = F.when(F.col("slot") > 0, LEVELS).when(last > 0, F.length(F.bin(last))).otherwise(0)
    arrays = arrays.select("tree", "slot", "held", levels.cast("int").alias("levels"))

    def above(below: Column) -> Column:
        places_above = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.transform(places_above, lambda i: _join(F.get(below, 2 * i), F.get(below, 2 * i + 1)))

    first = F.array(F.transform("held", lambda h: h.node))
    rounds = F.when(F.col("levels") > 0, F.sequence(F.lit(1), F.col("levels"))).otherwise(F.array().cast("array<int>"))
    reduced = arrays.withColumn("tree_levels", F.aggregate(rounds, first, lambda done, _: F.concat(done, F.array(above(F.element_at(done, -1))))))
    reduced = stored(reduced.withColumn("top", F.get(F.element_at("tree_levels", -1), F.lit(0))), "slot-arrays")

    def step(level: Column, depth: Column) -> Column:
        at = F.call_function("shiftright", F.col("at"), depth)
        is_right = at.bitwiseAND(F.lit(1)) == 1
        return F.struct(F.when(is_right, F.get(level, at - 1)).alias("left"), F.when(~is_right, F.get(level, at + 1)).alias("right"))

    steps = F.transform(F.slice("tree_levels", 1, F.col("levels")), step)
    if most > 1 << LEVELS:
        blocks = reduced.select("tree", "slot", F.col("top").alias("node"))
        upper = prove(blocks, (most - 1 >> LEVELS) + 1)
        upper = upper.select("tree", "slot", F.col("top").alias("tree_top"), F.col("steps").alias("upper_steps"))
        reduced = reduced.join(upper, ["tree", "slot"])
        steps, top = F.concat(steps, "upper_steps"), F.col("tree_top")
    else:
        top = F.col("top")
    each = reduced.withColumn("row", F.explode("held")).withColumn("at", F.col("row.at"))
    own_slot = F.shiftleft("slot", LEVELS) + F.col("at")
    return each.select("tree", own_slot.alias("slot"), *[F.col("row")[c].alias(c) for c in others], top.alias("top"), steps.alias("steps"))


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf and its steps give."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(F.coalesce(s.left, F.lit("")), node, F.coalesce(s.right, F.lit(""))), 256))


def build_manifest(rows: DataFrame, *, key: str, group: str, leaf: str, present: str | None = None) -> DataFrame:
    """(key, leaf, subroot, root, steps, present) of every row.

    ``leaf`` names the column with the row's hash, ``present`` one with the hash of what the row
    holds now, to be folded by the caller. ``key`` is an integer. Null keys are leaves like others
    and come first; rows with the same key follow each other by their hashes, repeated rows are
    leaves of their own, and a null group is the first group. An empty dataset has no rows.
    """
    # Group names after a sign, so that the missing one is the smallest text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kind = rows.schema[key].dataType
    given = rows.select(tree.alias("tree"), F.col(key).alias("k"), F.col(leaf).alias("node"), F.col(present or leaf).alias("present"))
    slots = _slots(given.groupBy("tree", "k", "node", "present").agg(F.count(F.lit(1)).alias("copies")))
    slots = stored(slots, "slots")
    leaves = prove(slots, (slots.agg(F.max("slot")).first()[0] or 0) + 1)
    leaves = stored(leaves.withColumnsRenamed({"top": "subroot", "steps": "lower"}), "group-proofs")

    subroots = dense_ids(leaves.groupBy("tree").agg(F.first("subroot").alias("node")), ["tree"], "slot", 0)
    groups = subroots.count()
    tops = prove(subroots.select(F.col("tree").alias("own"), F.lit("").alias("tree"), "slot", "node"), groups)
    tops = tops.select(F.col("own").alias("tree"), F.col("top").alias("root"), F.col("steps").alias("upper"))
    if groups <= BROADCAST_GROUPS:
        tops = F.broadcast(tops)
    return leaves.join(tops, "tree").select(
        F.col("k").cast(kind).alias(key), F.col("node").alias("leaf"), "subroot", "root", F.concat("lower", "upper").alias("steps"), "present"
    )
