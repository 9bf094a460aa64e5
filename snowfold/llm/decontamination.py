"""Finding benchmark passages in training documents, also where single words were replaced.

A spaced seed hashes the words of a short window at the places its mask names and ignores the
others, so a changed word at an ignored place still gives the same hash. Documents and benchmark
items are joined on these hashes; around each hit both are laid side by side and compared word by
word.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.llm.tables import bound, membership_filter, might_hold, stored

#: An overlap has so many words, or the whole item if that is shorter; so many of them may differ.
WINDOW = 13
SUBSTITUTIONS = 2
#: Places of a window of eight words that a seed reads. Wherever two words of thirteen differ,
#: one of the masks ignores them in some window.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
#: Documents are not removed for items of fewer words.
LEAST_WORDS = 6


def allowed_changes(width: int) -> int:
    """How many words of an overlap of ``width`` words may differ."""
    return min(SUBSTITUTIONS, width // 6)


def short_masks(width: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of ``width`` words, one of which ignores any allowed changes.

    The item is cut into two parts more than words may differ; each mask reads two of them.
    """
    parts = allowed_changes(width) + 2
    return [tuple(i for i in range(width) if i * parts // width in pair) for pair in combinations(range(parts), 2)]


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case; everything but letters and digits separates words."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(words: Column, masks: Sequence[tuple[int, ...]], span: int, beyond: int = 0) -> Column:
    """(hash, at) for every mask at every window of ``span`` words.

    Windows may reach so many words ``beyond`` either end of the text; a text that is shorter still has one.
    """

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(-beyond), F.greatest(F.size(w) - span + beyond, F.lit(-beyond)))

        def masked(mask: tuple[int, ...], number: int) -> Column:
            return F.transform(
                starts, lambda i: F.struct(F.xxhash64(F.lit(number), *(F.get(w, i + o) for o in mask)).alias("hash"), i.alias("at"))
            )

        return F.concat(*(masked(mask, 100 * span + number) for number, mask in enumerate(masks)))

    return bound(words, windows)


def item_seeds(words: Column) -> Column:
    """Seeds of a benchmark item: of all its windows, or of the whole item if it is shorter than an overlap."""
    found = F.when(F.size(words) >= WINDOW, seeds(words, MASKS, SPAN))
    for width in range(1, WINDOW):
        found = found.when(F.size(words) == width, seeds(words, short_masks(width), width))
    return found


def document_seeds(words: Column, widths: Sequence[int]) -> Column:
    """Seeds of a document at every word, also for short items of the given ``widths``."""
    short = (seeds(words, short_masks(width), width, allowed_changes(width)) for width in widths)
    return F.concat(seeds(words, MASKS, SPAN), *short)


def most_equal(words: Column, item: Column, shift: Column) -> Column:
    """Most equal words in a window of the item when its first word lies at ``shift`` in the text."""
    equal = F.transform(item, lambda w, j: F.coalesce((F.get(words, F.when(j + shift >= 0, j + shift)) == w).cast("int"), F.lit(0)))
    width = F.least(F.size(item), F.lit(WINDOW))

    def best(e: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(e) - width + 1)
        return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(e, s, width), F.lit(0), lambda a, x: a + x)))

    return bound(equal, best)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, row_hash, item, equal_words, window_words): documents with the benchmark items they overlap.

    An overlap is a window of 13 words, or a whole shorter item, in which at most two differ (one
    in six of a shorter item). ``row_hash`` is ``document_hash`` of the row, for filtering where keys repeat. Items without
    words match nothing; null texts are empty; repeated rows give one result.
    """
    wanted = stored(
        benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("item_words")).where("size(item_words) > 0"),
        "benchmark",
    )
    wanted_seeds = wanted.select("item", F.explode(item_seeds(F.col("item_words"))).alias("s")).select("item", "s.hash", F.col("s.at").alias("item_at"))
    # Fewer than WINDOW numbers.
    widths = sorted(r.width for r in wanted.select(F.size("item_words").alias("width")).where(F.col("width") < WINDOW).distinct().collect())
    rows = docs.select(F.col(key).alias("k"), document_hash(key, text).alias("row_hash"), F.col(text).alias("t"))

    given = rows.select("row_hash", F.explode(bound(word_hashes(F.col("t")), lambda w: document_seeds(w, widths))).alias("s")).select("row_hash", "s.hash", "s.at")
    hits = stored(
        might_hold(given, F.col("hash"), membership_filter(F.col("hash"), wanted_seeds))
        .join(wanted_seeds, "hash")
        .select("row_hash", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct(),
        "hits",
    )
    # Only documents with a hit are read again and shuffled.
    near = might_hold(rows, F.col("row_hash"), membership_filter(F.col("row_hash"), hits)).select(
        "k", "row_hash", word_hashes(F.col("t")).alias("words")
    )
    width = F.least(F.size("item_words"), F.lit(WINDOW))
    allowed = F.least(F.lit(SUBSTITUTIONS), F.floor(width / 6))
    return (
        near.join(hits, "row_hash").join(wanted, "item")
        .withColumn("equal_words", most_equal(F.col("words"), F.col("item_words"), F.col("shift")))
        .withColumn("window_words", width)
        .where(F.col("equal_words") >= width - allowed)
        .groupBy(F.col("k").alias(key), "row_hash", F.col("item").alias(item))
        .agg(F.max("equal_words").alias("equal_words"), F.max("window_words").alias("window_words"))
    )


def document_hash(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item_text: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """The documents that overlap no benchmark item of ``least_words`` words or more, with all their columns.

    Shorter items are phrases that many documents hold by chance; removing those would empty a corpus.
    """
    benchmark = benchmark.where(F.size(word_hashes(F.col(item_text))) >= least_words)
    found = find_overlaps(docs, benchmark, key=key, text=text, item_text=item_text).select(F.col("row_hash").alias("_overlapping")).distinct()
    return docs.join(found, document_hash(key, text) == F.col("_overlapping"), "left_anti")
