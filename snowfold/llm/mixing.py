"""Mixing sources to target weights by weighted sampling without replacement.

A source first repeats in full as often as its target allows. The rest of the target is filled in
the order of exponential keys: -ln(u) / quality, which is sampling with probability in proportion
to quality. A document's u comes from its content, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowfold.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Keys of a source are split into so many ranges; running sums go over ranges, then inside one.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality from 0.1 to 1: the share of a text that is neither a digit nor a symbol."""
    plain = F.length(F.translate(text, "0123456789|#$%&*!=+<>{}[]\\/_@", ""))
    return F.coalesce(F.greatest(F.lit(0.1), plain / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take of every source; ``sizes`` holds (source, source_size), one row a source.

    Sources by code point, null last, weigh ``weights`` in turn. They share ``share`` times all
    words by weight, but no source gives more than ``most`` times its own; the others share what
    is above. So every source below its limit gets the same number of words per weight, the
    level, and sources reach their limits in the order of limit by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most))
    rows = rows.withColumn("reach", F.col("most") / F.col("weight"))
    order = Window.orderBy("reach", "most", "source").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    level = (F.sum("source_size").over(total) * float(share) - F.coalesce(F.sum("most").over(order), F.lit(0.0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    )
    # The level is right at the first source that doesn't reach its limit, and lasts from there on.
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("settled", F.min(F.when(F.col("reach") >= F.col("level"), F.struct("reach", "level"))).over(total))
    target = F.coalesce(F.least("most", F.col("settled.level") * F.col("weight")), F.col("most"))
    return rows.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    quality: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """(key, size, source_size, target, taken, copies, row_hash) of every document.

    ``size`` counts words, ``taken`` the words that the mix takes of the document, which is
    ``copies`` times its size. The document in which a source's target falls is taken if most of
    it lies below the target. A null text has no words; a null source is a source; repeated rows
    count each.
    """
    words = F.col(text)
    # The content decides u; the added half keeps it off 0 and 1.
    u = (F.xxhash64(F.col(key), words).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / float(1 << 52)
    weight = letter_share(words) if quality is None else quality
    sized = stored(
        docs.select(
            F.col(key).alias("k"), F.xxhash64(F.col(key), words).alias("row_hash"), F.col(source).alias("source"),
            word_count(words).alias("size"), (-F.log(u) / weight).alias("draw"),
        ),
        "mixing",
    )
    source_sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(source_sizes, weights, share, most)

    # draw / (1 + draw) spreads the keys over 0 to 1 in their own order.
    ranged = sized.withColumn("range", F.floor(F.col("draw") / (F.col("draw") + 1) * KEY_RANGES))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("source", "range").agg(F.sum("size").alias("held"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
        .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
        .select("r.source", "range", "before", "source_size", "target")
    )
    inside = Window.partitionBy("d.source", "d.range").orderBy("draw", "k", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    full = F.floor(F.col("target") / F.nullif("source_size", F.lit(0)))
    rest = F.col("target") - F.col("full") * F.col("source_size")
    return (
        ranged.alias("d").join(ranges.alias("r"), F.expr("d.source <=> r.source and d.range = r.range"))
        .withColumn("full", F.coalesce(full, F.lit(0)).cast("long"))
        .withColumn("copies", F.col("full") + F.when(middle <= rest, 1).otherwise(0))
        .select(F.col("k").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "row_hash")
    )


def mixed_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Documents without words add nothing to any target and are left out.
    """
    copies = mix(docs, key=key, text=text, **options).where("size > 0").groupBy(F.col("row_hash").alias("_row")).agg(F.sum("copies").cast("int").alias("_copies"))
    rows = docs.withColumn("_row", F.xxhash64(F.col(key), F.col(text)))
    # Rows that are equal in key and text are one here, with the copies of all of them.
    chosen = rows.join(copies.where("_copies > 0"), "_row").dropDuplicates(["_row"])
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_row", "_copies", "_copy")
