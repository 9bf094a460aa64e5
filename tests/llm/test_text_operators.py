"""The text operators against brute force and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snowfold.llm import page_text, similar_documents, token_files, toxicity, vector_search
from snowfold.llm.chat_format import format_preferences
from snowfold.llm.decontamination import decontaminate, find_overlaps
from snowfold.llm.encoding import load_tokenizer, tokenizer_json
from snowfold.llm.mixing import mix, mixed_documents
from snowfold.llm.page_text import extract_main_text, repeated_words
from snowfold.llm.personal_data import find_personal_data
from snowfold.llm.similar_documents import keep_one_of_each, similar_groups
from snowfold.llm.token_counts import count_tokens
from snowfold.llm.token_files import Shard, read_documents, write_token_files
from snowfold.llm.vector_search import top_products

WORDS = "river stone light paper garden window morning silver table forest winter bridge letter summer music".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, component long, size int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Nulls, empty, blank, repeated, very long and oddly spaced texts."""
    long = prose(1, 400)
    return [
        None, "", "   ", "one two", "one two", "One  two\n\n three \n", long, long + " end", long.replace("stone", "Stone", 2), prose(2, 30_000),
        "a <|endoftext|> b", "ΟΔΟΣ İstanbul Straße naïve été", "x" * 5000, "don't, won't... 3.14 !!, ok.", "   tab\there ", "日本語 text",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use inside, a null key and a repeated row."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "one two", "en", "s1", 0, 1, 2)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_tokenizer(docs, empty):
    definition = tokenizer("byte_bpe_50k.json")
    encode = load_tokenizer(definition).encode
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    found = count_tokens(docs, definition).collect()
    assert len(found) == docs.count()
    for row in found:
        text = given[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text, add_special_tokens=False).ids)), text[:40]
    assert count_tokens(empty, definition).count() == 0


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    definition = tokenizer("word_bpe_49k.json")
    encode = load_tokenizer(definition).encode
    write_token_files(docs, f"{scratch_dir}/tokens", definition, end_id=1)
    (name,) = [f for f in os.listdir(f"{scratch_dir}/tokens") if f.startswith("part-")]
    shard = Shard.mapped(f"{scratch_dir}/tokens/{name}")
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    keys = [None if m else int(k) for k, m in zip(shard.keys, shard.missing, strict=True)]
    assert keys == sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k))
    for i, key in enumerate(keys):
        assert shard.document(i).tolist() == [*encode(given[key], add_special_tokens=False).ids, 1], given[key][:40]
    read = read_documents(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1]]
    write_token_files(empty, f"{scratch_dir}/none", definition, end_id=1)
    assert read_documents(spark, f"{scratch_dir}/none").count() == 0


def test_documents_keep_their_places_across_shards(spark, docs, monkeypatch):
    """With more than a hundred thousand shards, file names no longer sort as their numbers do."""
    definition = tokenizer("word_bpe_49k.json")
    monkeypatch.setattr(token_files, "SHARD_DOCUMENTS", 5)
    folder = tempfile.mkdtemp(prefix="snowfold-shards-")
    write_token_files(docs, f"{folder}/tokens", definition, end_id=1)
    names = sorted(f for f in os.listdir(f"{folder}/tokens") if f.startswith("part-"))
    assert len(names) > 2
    encode = load_tokenizer(definition).encode
    given = {r.doc_id: [*encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    keys = sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k))
    starts = [0, *np.cumsum([len(given[k]) for k in keys])[:-1]]
    expected = [(k, s, len(given[k]), zlib.crc32(np.array(given[k], "<u4").tobytes())) for k, s in zip(keys, starts, strict=True)]
    assert [tuple(r) for r in read_documents(spark, f"{folder}/tokens").orderBy("start").collect()] == expected
    last = len(names) - 1
    os.rename(f"{folder}/tokens/{names[last]}", f"{folder}/tokens/{names[last].replace(f'part-{last:05d}', 'part-100000')}")
    assert [tuple(r) for r in read_documents(spark, f"{folder}/tokens").orderBy("start").collect()] == expected


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set()


def test_similar_groups_equal_brute_force(spark, docs, empty):
    rng = random.Random(5)
    rows = [(100 + i, None if i == 7 else " ".join(w for w in prose(i % 6, 60).split() if rng.random() > 0.02 * (i % 5))) for i in range(60)]
    mixed = docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    given = [(r.doc_id, shingles(r.text)) for r in mixed.collect()]
    group = list(range(len(given)))
    for i, (_, a) in enumerate(given):
        for j, (_, b) in enumerate(given[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(given, group, strict=True) if h == g and k is not None), default=None) for g in group}
    expected = sorted((str(k), len(s), str(least[g])) for (k, s), g in zip(given, group, strict=True))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_groups(mixed).collect()) == expected
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {3, 6, 9} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (4, 7)").count() == 0
    assert similar_groups(empty).count() == 0


@pytest.mark.parametrize(("bound", "most"), [("GROUP_MEMBERS", 3), ("GROUP_SHINGLES", 500)])
def test_large_groups_of_similar_texts_are_dealt_out(spark, monkeypatch, bound, most):
    monkeypatch.setattr(similar_documents, bound, most)
    rows = [(i, f"{prose(900 + i % 2, 100)} end {i}") for i in range(40)] + [(40, prose(950, 100))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 2 for i in range(40)} | {40: 40}


def test_different_texts_stay_whatever_their_keys(spark):
    different = [prose(500 + i, 40) for i in range(6)]
    rows = [*((None, t) for t in different[:3]), *((7, t) for t in different[3:]), (None, different[0] + " end"), (8, different[4])]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 6 and {r.text.removesuffix(" end") for r in kept} == set(different)


def test_benchmark_passages_are_found_with_changed_words(spark, docs, empty):
    item = prose(77, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, prose(3, 50) + " " + " ".join(item) + " " + prose(4, 50)), (2, "*** ".join(changed)), (3, prose(5, 200)), (4, None), (5, " ".join(item[:6]))]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_overlaps(given, benchmark).collect()} == {(1, 9), (2, 9)}
    assert sorted(r.doc_id for r in decontaminate(given, benchmark).collect()) == [3, 4, 5]
    assert decontaminate(docs, benchmark).columns == docs.columns
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count() and find_overlaps(empty, benchmark).count() == 0


def test_any_two_words_of_thirteen_may_differ(spark):
    item = [f"word{i}" for i in range(13)]
    rows = [
        " ".join(["before"] * shift + [w if at not in (i, j) else "other" for at, w in enumerate(item)] + ["after"] * 9)
        for i in range(13) for j in range(i, 13) for shift in range(3)
    ]
    given = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in find_overlaps(given, benchmark).collect()} == set(range(len(rows)))


def test_short_items_are_found_whole(spark):
    rows, expected = [], set()
    items = {width: [f"item{width}word{i}" for i in range(width)] for width in range(1, 13)}
    for width, item in items.items():
        most = 2 if width == 12 else width // 6
        for changes in range(most + 2):
            for places in combinations(range(width), changes):
                for shift in (0, 1, 5):
                    if changes <= most:
                        expected.add((len(rows), width))
                    rows.append(" ".join(["before"] * shift + [w if at not in places else "other" for at, w in enumerate(item)] + ["after"] * 9))
    given = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(width, " ".join(item)) for width, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_overlaps(given, benchmark).collect()} == expected


def test_personal_data(spark, empty):
    # Invented identifiers.
    texts = [
        "mail a.b@c.example and a@b.c_d@e.f x", "at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5", "card 4111 1111 1111 1111 or 4111111111111112", "call +1 (555) 010-9999 now", None, "",
    ]
    known = [f"please call +1 555 010 {1000 + i}" for i in range(30)]
    given = spark.createDataFrame(list(enumerate([*texts, *known, "please call 555 010 4444", "about 555 010 4444"])), "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(given).collect()}
    assert found[0].spans == "email:5:18,email:23:28,email:28:34" and (found[0].n_email, found[0].n_ip) == (3, 0)
    assert found[1].spans == "ip:3:13,ip:31:38" and found[2].spans == "card:5:24" and found[3].spans == "phone:5:22"
    assert found[4].base_sha256 == found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[36].spans == "phone:12:24" and found[36].n_phone == 0 and found[36].n_discovered == 1
    assert find_personal_data(empty).count() == 0


def test_discovered_identifiers_reveal_new_contexts(spark):
    # Invented numbers. "dial" introduces known ones; "ring" only such as were discovered after "dial", and a new one.
    shared = [f"555 010 {2000 + i}" for i in range(8)]
    texts = [f"dial +1 555 010 {1000 + i}" for i in range(60)] + [f"dial {n}" for n in shared] + [f"ring {n}" for n in shared]
    texts += ["ring 555 010 9999", "order 555 010 7777", "order 12345678", f"order {shared[0]}"]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(60, 77)] == ["phone:5:17"] * 17
    assert [found[i] for i in range(77, 80)] == [""] * 3


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Base matches by plain patterns and rules, kind by kind."""

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    # Random invented pieces of identifiers, some long enough to be placed in several groups.
    part = ["a.b@c.example", "@", ".", "1", "255", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-", "é", "\n", "x", "+", "0042", "("]
    texts = ["".join(rng.choice(part) for _ in range(rng.choice([3, 20, 2000]))) for _ in range(150)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in plain_spans(texts[row.doc_id]))
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), texts[row.doc_id][:80]


def test_many_numbers_in_one_text_take_little_time(spark):
    text = " ".join(f"n {10**7 + i}" for i in range(40_000))
    given = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    assert find_personal_data(given).count() == 1 and find_personal_data(given).first().n_phone == 0
    assert time.monotonic() - start < 60


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(8, 12))
    vectors = [(i, (centers[i % 8] + 0.1 * rng.normal(size=12)).tolist()) for i in range(600)]
    vectors += [(600, vectors[0][1]), (601, None), (602, [None] * 12), (603, [float("nan")] * 12), (5, vectors[9][1])]
    given = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(given, given.where("vec_id % 50 = 0")).collect()}
    usable = [(i, np.floor(256 * np.array(v, float))) for i, v in vectors if i < 601 and v is not None]
    for q, v in usable:
        if q % 50 == 0:
            scores: dict[int, int] = {}
            for i, w in usable:
                if i != q:
                    scores[i] = max(scores.get(i, -(10**9)), int(v @ w))
            best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
            assert [found[q, rank] for rank in range(1, 6)] == best
    assert top_products(given.limit(0), given.limit(0)).count() == 0


def test_large_components_have_exact_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 7)
    rng = random.Random(5)
    vectors = [(i, [float(rng.randrange(-(10**7), 10**7)) for _ in range(4)]) for i in range(60)] + [(60, [1e300, 0.0, 0.0, 0.0])]
    given = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(given, given.where("vec_id % 20 = 0")).collect()}
    whole = {i: [min(int(256 * x), 2**63 - 1) for x in v] for i, v in vectors}
    for q in range(0, 61, 20):
        scores = {i: max(min(sum(map(int.__mul__, whole[q], v)), 2**63 - 1), 1 - 2**63) for i, v in whole.items() if i != q}
        assert [found[q, rank] for rank in range(1, 6)] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]


def test_trees_leave_most_pairs_of_clustered_vectors_out(monkeypatch):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(40, 16))
    points = np.floor(256 * (np.repeat(centers, 100, axis=0) + 0.02 * rng.normal(size=(4000, 16)))).astype(np.int64)
    scored, products = [], vector_search.exact_products
    monkeypatch.setattr(vector_search, "exact_products", lambda q, p: scored.append(len(q) * len(p)) or products(q, p))
    vector_search.search_block(points[::10], np.arange(0, 4000, 10), points, np.arange(4000), 5)
    assert sum(scored) < 0.3 * 400 * 4000


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one\n two<br>three"
        "<p>four <b>five</b><div class=comments>me too</div><script>if (a < b) {}</script></article><footer>end</footer>"
    )
    loose = "<body><div>Shared words on every page here</div><div>Only text {}</div></body>"
    rows = [(1, "http://a/1", page), (2, None, None), (3, "http://b/1", loose.format("x y")), (4, "http://b/2", loose.format("z"))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\n\none two three\n\nfour five", 2: "", 3: "Only text x y", 4: "Only text z"}


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="content has-sidebar"><article><h1>A</h1><p>b</p></article></div><div class="sidebar">s</div>', "A\n\nb"),
    ('<article><div class="post-header"><h1>Title</h1></div><p>x</p></article>', "Title\n\nx"),
    ('<form id="aspnet"><nav>n</nav><article>y</article></form>', "y"),
    ('<article>m</article><aside class="related"><article>card</article></aside>', "m"),
    ("<article>a<svg/> b</article>", "a b"),
    ("<article>it's <a title=x'>one</a> <a href='u'>two</a>", "it's one two"),
])
def test_articles_keep_their_whole_text(spark, html, text):
    assert main_texts_of(spark, [html]) == [text]


@pytest.mark.parametrize("part", ["<a ", '<div title="', "<!", "<div>", "<nav>", "<article><nav>", '<a b="', "</span>"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    page_text.page_blocks(part * (500_000 // len(part)))
    assert time.process_time() - start < 20


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def main_texts_of(spark, pages: list[str]) -> list[str]:
    """Main texts of pages that are all on one host, in their order."""
    given = spark.createDataFrame([(i, "http://a/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(given).orderBy("page_id").collect()]


def test_text_beside_an_article_stays_unless_repeated(spark):
    page = "<body><div>All rights are reserved by us</div><div>{}</div><article>Teaser {}</article></body>"
    assert main_texts_of(spark, [page.format(prose(i, 30), i) for i in range(2)]) == [f"{prose(i, 30)}\n\nTeaser {i}" for i in range(2)]


def test_pages_that_markup_decides_meet_their_host_too(spark):
    page = "<body><nav>Home and all our other pages</nav><article>{}</article></body>"
    pages = spark.createDataFrame([(i, "http://a/", page.format(prose(i, 30))) for i in range(3)], "page_id long, url string, html string")
    found = extract_main_text(pages)
    assert [r.text for r in found.orderBy("page_id").collect()] == [prose(i, 30) for i in range(3)]
    assert "CoGroupsInArrow" in found._jdf.queryExecution().toString()


def test_long_pages_of_a_host_are_dealt_to_several_tasks(spark, monkeypatch):
    page = "<body><div>All rights are reserved by us</div><p>{}</p><article>{}</article></body>"
    pages = [page.format(prose(i, 40), prose(100 + i, 40)) for i in range(6)]
    whole = main_texts_of(spark, pages)
    assert whole == [f"{prose(i, 40)}\n\n{prose(100 + i, 40)}" for i in range(6)]
    monkeypatch.setattr(page_text, "HOST_CHARACTERS", 1000)
    assert main_texts_of(spark, pages) == whole


def test_copies_of_a_page_keep_their_main_text(spark):
    page = "<body><div>All rights are reserved by us</div><p>{}</p></body>"
    texts = [prose(1, 80), prose(1, 80), prose(1, 80) + " end", prose(2, 80)]
    assert main_texts_of(spark, [page.format(t) for t in texts]) == texts


def test_texts_do_not_depend_on_how_a_host_is_dealt_out(spark, monkeypatch):
    page = "<body><div>Rights of partner {0} are reserved by partner {0}</div><p>{1}</p></body>"
    texts = [prose(i // 2 if i < 8 else i, 60) for i in range(40)]
    pages = [page.format(i % 20, text) for i, text in enumerate(texts)]
    whole = main_texts_of(spark, pages)
    assert whole == texts
    monkeypatch.setattr(page_text, "HOST_PAGES", 2)
    assert main_texts_of(spark, pages) == whole


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    streams = [[rng.choice("abc") for _ in range(rng.randrange(30))] for _ in range(6)]
    runs = [{tuple(s[i : i + 4]) for i in range(len(s) - 3)} for s in streams]
    for k, (stream, covered) in enumerate(zip(streams, repeated_words(streams), strict=True)):
        others = set().union(*(r for j, r in enumerate(runs) if j != k))
        expected = [any(tuple(stream[i : i + 4]) in others for i in range(max(0, at - 3), at + 1) if i + 4 <= len(stream)) for at in range(len(stream))]
        assert covered.tolist() == expected


def test_preferences_share_their_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, None, None), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([(1, 1, "assistant", "bad"), (1, 0, "user", "hi"), (2, 0, None, None), (3, 0, "user", "alone")], schema)
    found = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 2} and found[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\nbad<|end|>\n", True)]
    assert found[2].chosen == found[2].rejected == [] and found[2].prompt_turns == 1


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, prose(i, 20 + i % 30), "abcd"[i % 4] if i % 9 else None) for i in range(400)]
    given = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(given).join(given, "doc_id")
    by_source = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r["size"] for r in by_source)) < 1e-6
    assert all(abs(r.taken - r.target) <= 25 and r.target <= 2 * r["size"] for r in by_source)
    assert found.where("taken > 2 * size").count() == 0
    assert sorted(mix(given).collect()) == sorted(mix(given.repartition(7)).collect())
    assert mixed_documents(docs).columns == docs.columns and mix(empty).count() == 0


def test_toxicity_sees_through_disguises(spark, empty):
    # Mild invented insults; every fourth document has one.
    rows = [(i, prose(i, 40) + (" you blockhead" if i % 4 == 0 else "") + " " + prose(i + 1000, 20)) for i in range(600)]
    given = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (901, None)], "doc_id long, toxic int")
    model = toxicity.fit(given, labels)
    scored = toxicity.score_toxicity(given, model).where(toxicity.is_held_out(F.col("doc_id")) & (F.col("doc_id") < 600)).collect()
    assert len(scored) > 80 and all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    for disguised in ("bl0ckhead", "b.l.o.c.k.h.e.a.d", "blooockhead", "b l o c k h e a d", "BLOCKHE4D"):
        assert model.score(f"the {disguised} river") >= 0.5, disguised
    assert model.score("/".join(["river"] * 20 + ["bl0ckhead"])) >= 0.5
    assert model.score("") < 0.5
    assert toxicity.score_toxicity(empty, toxicity.fit(empty, labels)).count() == 0
