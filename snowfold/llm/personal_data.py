"""Personal data in texts: fixed patterns first, then what their contexts reveal.

The patterns find e-mail addresses, IP addresses, card and phone numbers. They are the seeds of a
graph between contexts (the word before an identifier) and identifiers. Scores pass back and forth:
a context is good if what follows it is mostly known data of one kind, and an unknown identifier is
as good as its best context. What a good context reveals counts as known from then on, also where it
stands elsewhere, so it can make further contexts good. Identifiers after good contexts are reported
with the seeds, for instance a phone number written without its country code after words that
otherwise introduce phone numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowfold.llm.tables import bound, stored

#: Kinds in the order of reports. Possessive groups and the guards in front keep the search linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Spellings that the patterns leave out: numbers without a plus, and addresses with "at" in brackets.
UNSURE = (
    r"(?<![\w.@+-])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){7,18}+(?![\w@])"
    r"|(?<![\w.%+-])[A-Za-z0-9._%+-]++\x20?[(\[{]at[)\]}]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[{]dot[)\]}]\x20?)[A-Za-z0-9-]++)++"
)
#: Matches of a text that are placed at once.
PLACED = 200
ROUNDS = 3
#: A context needs so many different known identifiers, and so large a share of known ones.
SUPPORT = 5
CONFIDENCE = 0.8


def spans(text: Column, pattern: str) -> Column:
    """(start, end, value, context) of the leftmost non-overlapping matches, in code points.

    ``context`` is the word before a match, back to the previous match. Matches are placed in groups
    of ``PLACED``, since adding to a long list copies it.
    """
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string,context:string>>")

    def place(found: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(found["between"], i))
            value = F.get(found["values"], i)
            end = start + F.length(value)
            context = F.lower(F.regexp_extract(F.get(found["between"], i), r"(?<!\S)(\S++)\s*+$", 1))
            one = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), context.alias("context"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

        def group(state: Column, first: Column) -> Column:
            numbers = F.sequence(first, F.least(first + PLACED, F.size(found["values"])) - 1)
            placed = F.aggregate(numbers, F.struct(state["at"].alias("at"), none.alias("spans")), step)
            return bound(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["groups"], F.array(p["spans"])).alias("groups")))

        firsts = F.when(F.size(found["values"]) > 0, F.sequence(F.lit(0), F.size(found["values"]) - 1, F.lit(PLACED))).otherwise(F.array().cast("array<int>"))
        start = F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("groups"))
        return F.aggregate(firsts, start, group, lambda s: F.flatten(s["groups"]))

    split = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between")
    )
    return bound(split, place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the digit sum a multiple of ten."""

    def weigh(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weigh) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= F.when(F.ltrim(part, F.lit("0")) <= "255", 3).otherwise(2))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def known_spans(text: Column) -> Column:
    """All pattern matches that are valid, as (kind number, start, end, value, context) in order."""

    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["context"].alias("context")))

    return F.concat(*(of_kind(i, kind) for i, kind in enumerate(PATTERNS)))


def _written(found: Column) -> Column:
    names = F.array(*map(F.lit, PATTERNS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: (key, n_<kind> ..., base_sha256, spans, n_discovered).

    The counts and the digest cover the pattern matches; ``spans`` lists these and the discovered
    identifiers as kind:start:end, by kind and start. A null text is empty; repeated rows are each
    returned.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # Every pattern needs a digit or an at sign; most texts have neither.
    given = docs.select(F.col(key).alias("k"), F.when(value.rlike("[0-9@]|[(\\[{]at[)\\]}]"), value).otherwise("").alias("t"))
    outside = lambda s: ~F.exists("known", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    read = stored(
        given.withColumn("known", known_spans(F.col("t")))
        .withColumn("unsure", F.filter(spans(F.col("t"), UNSURE), outside))
        .select(F.monotonically_increasing_id().alias("row"), "k", "known", "unsure"),
        "personal-data",
    )
    found = discover(read)
    order = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    everything = F.array_sort(F.concat(F.transform("known", order), F.coalesce(F.col("found"), F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    counts = [_count(number).alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    return read.join(found, "row", "left").select(
        F.col("k").alias(key), *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"), _written(everything).alias("spans"),
        F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_discovered"),
    )


def discover(read: DataFrame) -> DataFrame:
    """(row, found): unsure identifiers that good contexts confirm, by scores over the graph.

    A context needs ``SUPPORT`` different known identifiers of a kind, seeds or discovered ones (an
    address written in both ways counts twice), and
    a score of ``CONFIDENCE``: the known share of all that follows it, discovered identifiers
    weighed by their own scores. Scores never fall, so a confirmed identifier stays confirmed.
    """
    # Spelled out or not, an address has one value: its letters and digits.
    value = F.xxhash64(F.regexp_replace(F.lower("s.value"), r"[(\[{](at|dot)[)\]}]|[^0-9a-z]", ""))
    sure = read.select(F.explode("known").alias("s")).select("s.context", "s.kind", value.alias("value"))
    edges = stored(
        read.select("row", F.explode("unsure").alias("s")).select(
            "row", "s.context", value.alias("value"), "s.start", "s.end", F.col("s.value").rlike("[A-Za-z]").alias("address")
        ),
        "identifiers",
    )
    total = sure.select("context").unionAll(edges.select("context")).groupBy("context").agg(F.count(F.lit(1)).alias("total"))
    # A number can't be an address, nor an address a number.
    kinds = F.when(F.col("address"), F.array(F.lit(0))).otherwise(F.array(*map(F.lit, range(1, len(PATTERNS)))))
    links = stored(edges.where("context != ''").groupBy("context", "value", "address").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.explode(kinds)), "links")
    seeds = (
        sure.where("context != ''").groupBy("context", "kind")
        .agg(F.count(F.lit(1)).alias("seeds"), F.approx_count_distinct("value").alias("different"))
    )
    contexts = stored(
        links.select("context", "kind").distinct().join(seeds, ["context", "kind"], "left").join(total, "context").na.fill(0), "contexts"
    )
    spelled = stored(links.select("value", "kind").distinct().join(sure, ["value", "kind"], "left_semi").withColumn("value_score", F.lit(1.0)), "values")
    known = spelled
    for _ in range(ROUNDS):
        gained = links.join(known, ["value", "kind"]).groupBy("context", "kind").agg(
            F.sum(F.col("n") * F.col("value_score")).alias("gained"), F.count(F.lit(1)).alias("more")
        )
        supported = contexts.join(gained, ["context", "kind"], "left").na.fill(0).where(F.col("different") + F.col("more") >= SUPPORT)
        good = stored(
            supported.select("context", "kind", ((F.col("seeds") + F.col("gained")) / F.col("total")).alias("score")).where(F.col("score") >= CONFIDENCE),
            "scores",
        )
        confirmed = links.join(good, ["context", "kind"]).select("value", "kind", F.col("score").alias("value_score"))
        known = confirmed.unionAll(spelled).groupBy("value", "kind").agg(F.max("value_score").alias("value_score"))
    best = F.max_by("kind", F.struct("score", -F.col("kind")))
    return (
        edges.join(good, "context").where(F.col("address") == (F.col("kind") == 0))
        .groupBy("row", "start", "end").agg(best.alias("kind"))
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    )
