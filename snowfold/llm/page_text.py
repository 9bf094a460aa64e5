"""Main text of web pages: markup marks most of the furniture, repetition on the host the rest.

A page is read into blocks. Blocks outside the page's article form a token stream; the streams of
a host's pages are put in one suffix array, and runs of words that repeat on distinct pages are
boilerplate. Copies and near copies of a page count as one page there, or each would remove the
others' main text. A block that such runs cover is removed, as is a block that its markup calls a menu,
header, footer, sidebar, notice, advert, form or comment. What an article holds stays whole even if
other pages repeat it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowfold.llm.encoding import small_batches
from snowfold.llm.similar_documents import linked_groups
from snowfold.llm.tables import stored

#: Pages of a host that share a suffix array; a busier host gets several, which are told of each other's runs.
HOST_PAGES = 1000
#: Characters of the pages that share a suffix array, since one task holds their texts.
HOST_CHARACTERS = 32 << 20
#: Up to so many busy hosts, every task gets the list of them; longer lists are shuffled.
LISTED_HOSTS = 50_000
#: Words that a repeated run has at least.
RUN_WORDS = 4
#: A block is boilerplate if repeated runs cover so much of it; runs may reach over from other blocks.
COVERED = 0.8
#: Kinds of blocks: in an article, outside without a mark, and outside marked as furniture.
INSIDE, OUTSIDE, MARKED_OUTSIDE = range(3)

# A tag that never ends takes the rest of the page, so every match is found without going back.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "wbr",
}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
#: Classes that tell what an element has or is, such as has-sidebar, say nothing about its own text.
STATE = re.compile(r"(?:^|(?<=\s))(?:has|have|with|without|no|not|is)[_-]\S*", re.I)
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|"
    r"widget|related|share|social|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|search|complementary|"
    r"contentinfo|dialog|alert)(?:$|[\s_-])",
    re.I,
)
ARTICLE = {"article", "main"}
HEADLINE = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.I)
MAIN_ROLE = re.compile(r"(?:^|\s)(?:main|article)(?:$|\s)", re.I)


def page_blocks(html: str) -> list[tuple[str, bool, bool]]:
    """(text, inside an article, marked as furniture) of every block, in page order.

    Where all articles of a page lie in furniture, the elements around them are not taken for it.
    """
    # Furniture is numbered as it opens; a block holds the number of the innermost around it, or 0.
    blocks: list[tuple[str, bool, int]] = []
    outer = [0]
    words, stack, at = [], [], 0
    opened: Counter[str] = Counter()
    article = furniture = 0
    around: set[int] = set()
    article_outside = False

    def close() -> None:
        text = SPACE.sub(" ", unescape("".join(words))).strip()
        words.clear()
        if text:
            blocks.append((text, article > 0, furniture))

    while found := TOKEN.search(html, at):
        words.append(html[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if name not in INLINE:
                close()
            while opened[name]:
                open_name, was_article, furniture = stack.pop()
                article -= was_article
                opened[open_name] -= 1
                if open_name == name:
                    break
            continue
        ended = found[3].endswith("/")
        if name in RAW:
            if name not in INLINE:
                close()
            if not (ended and name == "svg"):
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "br":
            words.append(" ")
        elif name not in INLINE:
            close()
        if name in VOID or ended:
            continue
        if name in ("p", "li") and stack and stack[-1][0] == name:
            _, was_article, furniture = stack.pop()
            article -= was_article
            opened[name] -= 1
        is_article, is_furniture = name in ARTICLE, name in FURNITURE
        for kind, *value in ATTRIBUTE.findall(found[3]) if found[3] else ():
            said = STATE.sub(" ", "".join(value))
            is_article |= kind.lower() == "role" and bool(MAIN_ROLE.search(said))
            # What is called a header in an article holds its headline.
            marked = HEADLINE.sub(" ", said) if article else said
            is_furniture |= name not in ("html", "body") and bool(MARKED.search(marked))
        is_furniture &= not (name == "header" and article)
        if is_article or is_furniture or name not in INLINE:
            stack.append((name, int(is_article), furniture))
            opened[name] += 1
            article += is_article
            if is_article:
                article_outside |= not furniture and not is_furniture
                holder = furniture
                while holder and holder not in around:
                    around.add(holder)
                    holder = outer[holder]
            if is_furniture:
                outer.append(furniture)
                furniture = len(outer) - 1
    words.append(html[at:])
    close()
    if article_outside:
        around = set()
    return [(text, inside, mark > 0 and mark not in around) for text, inside, mark in blocks]


def repeated_words(streams: list[list[str]], versions: list[int] | None = None) -> list[np.ndarray]:
    """For every word of every stream, whether a run that another stream repeats covers it.

    Streams with the same number in ``versions`` count as one.

    The suffixes of all streams are sorted by their first ``RUN_WORDS`` words or more; neighbours
    that agree that far and come from different streams mark a repeated run.
    """
    sizes = np.array([len(s) for s in streams])
    owner = np.repeat(np.arange(len(streams)), sizes)
    version = owner if versions is None else np.repeat(np.array(versions, np.int64), sizes)
    numbers: dict[str, int] = {}
    rank = np.array([numbers.setdefault(w, len(numbers)) for s in streams for w in s], np.int64)
    covered = np.zeros(len(rank), bool)
    if len(rank) == 0:
        return np.split(covered, np.cumsum(sizes)[:-1])
    left = np.cumsum(sizes)[owner] - np.arange(len(rank))  # words from here to the stream's end
    length = 1
    while length < RUN_WORDS:  # prefix doubling: ranks of suffixes by their first 2, 4, ... words
        after = np.where(left > length, np.append(rank[length:], np.zeros(length, np.int64))[: len(rank)] + 1, 0)
        _, rank = np.unique(rank * (int(rank.max()) + len(rank) + 2) + after, return_inverse=True)
        length *= 2
    suffixes = np.argsort(rank, kind="stable")
    suffixes = suffixes[left[suffixes] >= length]
    same = rank[suffixes[1:]] == rank[suffixes[:-1]]
    # A run is shared if the first and the last of its equal suffixes belong to different versions.
    group = np.concatenate(([0], np.cumsum(~same)))[: len(suffixes)]
    if len(suffixes):
        starts = np.flatnonzero(np.concatenate(([True], ~same)))
        lowest, highest = np.minimum.reduceat(version[suffixes], starts), np.maximum.reduceat(version[suffixes], starts)
        for shift in range(length):
            covered[suffixes[(lowest != highest)[group]] + shift] = True
    return np.split(covered, np.cumsum(sizes)[:-1])


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(k, url, host, page, texts, kinds) of (k, url, host, page, html), without marked blocks of articles."""
    for batch in small_batches(batches):
        texts, kinds = [], []
        for html in batch.column(4).to_pylist():
            blocks = [(text, INSIDE if inside else MARKED_OUTSIDE if marked else OUTSIDE) for text, inside, marked in page_blocks(html) if not (inside and marked)]
            texts.append([text for text, _ in blocks])
            kinds.append([kind for _, kind in blocks])
        columns = [*batch.columns[:4], pa.array(texts, pa.list_(pa.string())), pa.array(kinds, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["k", "url", "host", "page", "texts", "kinds"])


def outside_words(texts: list[str], kinds: list[int]) -> list[str]:
    """The words of a page's blocks outside its article."""
    return [w for text, kind in zip(texts, kinds, strict=True) if kind != INSIDE for w in text.split(" ")]


def run_hashes(words: list[str]) -> np.ndarray:
    """A hash of the run of ``RUN_WORDS`` words that starts at each word."""
    runs = (" ".join(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1))
    return np.array([xxhash.xxh3_64_intdigest(run.encode("utf-8", "surrogatepass")) for run in runs], np.uint64).view(np.int64)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, part, version, run) for every distinct run outside the article, of (host, part, version, texts, kinds)."""
    for batch in small_batches(batches):
        runs = [np.unique(run_hashes(outside_words(*page))) for page in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)]
        row = pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs]))
        columns = [*(c.take(row) for c in batch.columns[:3]), pa.array(np.concatenate([np.zeros(0, np.int64), *runs]))]
        yield pa.RecordBatch.from_arrays(columns, ["host", "part", "version", "run"])


def runs_across_parts(dealt: DataFrame) -> DataFrame:
    """(host, part, run): the runs of every part of a busy host that different pages of the whole host repeat."""
    runs = dealt.where("parts > 1").select("host", "part", "version", "texts", "kinds")
    seen = (
        runs.mapInArrow(_read_runs, "host string, part int, version long, run long")
        .groupBy("host", "run", "part").agg(F.min("version").alias("least"), F.max("version").alias("most"))
    )
    # A run has one row for each part at most.
    everywhere = Window.partitionBy("host", "run")
    return seen.withColumn("repeated", F.min("least").over(everywhere) != F.max("most").over(everywhere)).where("repeated").select("host", "part", "run")


def main_texts(pages: list[tuple[list[str], list[int]]], versions: list[int], repeated: np.ndarray) -> list[str]:
    """The main text of each of some pages of one host, given the texts and kinds of their blocks.

    ``repeated`` has the hashes of runs that are known to repeat on the host.
    """
    streams = [outside_words(*page) for page in pages]
    covered = repeated_words(streams, versions)
    if len(repeated):
        for stream, words in zip(streams, covered, strict=True):
            starts = np.flatnonzero(np.isin(run_hashes(stream), repeated))
            for shift in range(RUN_WORDS):
                words[starts + shift] = True
    found = []
    for page, repeats in zip(pages, covered, strict=True):
        kept, at = [], 0
        for text, kind in zip(*page, strict=True):
            boilerplate = kind == MARKED_OUTSIDE
            if kind != INSIDE:
                size = text.count(" ") + 1
                boilerplate |= repeats[at : at + size].mean() >= COVERED
                at += size
            if not boilerplate:
                kept.append(text)
        found.append("\n\n".join(kept))
    return found


def page_versions(outside: DataFrame) -> DataFrame:
    """(page, version) of pages with unmarked text outside an article; copies and near copies share a version."""
    text = F.concat_ws(" ", F.filter("texts", lambda _, i: F.get("kinds", i) == OUTSIDE))
    unmarked = outside.select("page", text.alias("text")).where("text != ''")
    if unmarked.isEmpty():
        return outside.sparkSession.range(0).select(F.col("id").alias("page"), F.col("id").alias("version"))
    return stored(linked_groups(unmarked, "page", "text").groupBy(F.col("k").alias("page")).agg(F.min("component").alias("version")), "versions")


def _outside_blocks(blocks: DataFrame) -> DataFrame:
    """(k, host, page, texts, kinds, size) of every page, with the blocks outside its article alone and the length of all."""
    size = F.aggregate("texts", F.lit(0).cast("long"), lambda total, text: total + F.length(text))
    texts = F.filter("texts", lambda _, i: F.get("kinds", i) != INSIDE)
    return blocks.select("k", "host", "page", texts.alias("texts"), F.filter("kinds", lambda k: k != INSIDE).alias("kinds"), size.alias("size"))


def busy_hosts(outside: DataFrame) -> DataFrame:
    """(host, parts) of the hosts with more pages or text than one suffix array takes."""
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / HOST_PAGES, F.sum("size") / HOST_CHARACTERS)).cast("int")
    busy = stored(outside.groupBy("host").agg(parts.alias("parts")).where("parts > 1"), "hosts")
    return F.broadcast(busy) if busy.count() <= LISTED_HOSTS else busy


def extract_main_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line. A null or empty page has an empty text; pages without a url count as
    one host; repeated rows are each returned, with the same text. Pages are near copies if their
    unmarked text outside articles shares 75% of its five-word shingles.

    Pages are read twice: first for the text outside articles, which is little and tells how to deal the
    pages of a host, then to take every page to its host's suffix array. So whole texts are shuffled once
    and never stored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    kind = pages.schema[key].dataType.simpleString()
    content = F.coalesce(F.col(html), F.lit(""))
    given = pages.select(F.col(key).alias("k"), F.col(url).alias("url"), host.alias("host"), F.xxhash64(content).alias("page"), content.alias("html"))
    blocks = given.mapInArrow(_read_blocks, f"k {kind}, url string, host string, page long, texts array<string>, kinds array<int>")
    outside = stored(_outside_blocks(blocks), "outside")
    hosts, versions = busy_hosts(outside), page_versions(outside)

    def deal(rows: DataFrame) -> DataFrame:
        parts = F.coalesce("parts", F.lit(1))
        return rows.join(hosts, "host", "left").join(versions, "page", "left").withColumns({
            "parts": parts, "part": F.pmod(F.xxhash64("k", "page"), parts).cast("int"), "version": F.coalesce("version", "page"),
        })

    def extract(group: pa.Table, runs: pa.Table) -> pa.Table:
        texts, kinds, versions = (group.column(name).to_pylist() for name in ("texts", "kinds", "version"))
        found = main_texts(list(zip(texts, kinds, strict=True)), versions, runs.column("run").to_numpy())
        return pa.table({"k": group.column("k"), "url": group.column("url"), "text": pa.array(found, pa.string())})

    dealt = deal(blocks).select("host", "part", "k", "url", "version", "texts", "kinds").groupBy("host", "part")
    found = dealt.cogroup(runs_across_parts(deal(outside)).groupBy("host", "part")).applyInArrow(extract, f"k {kind}, url string, text string")
    return found.select(F.col("k").alias(key), "url", "text", F.length("text").cast("long").alias("n_chars"))
