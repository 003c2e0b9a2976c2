"""Pages, benchmark items, licenses, chats and mixing on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.chat import format_chats
from podium.llm.contamination import edit_distance, find_contamination
from podium.llm.licenses import scan_licenses
from podium.llm.markup import text_blocks
from podium.llm.mixing import budgets, mix_sources
from podium.llm.pages import extract_text, shared_lines


def test_marked_page():
    page = ('<html><head><title>no</title><style>p{}</style></head><body><nav><a>menu</a></nav><div class="ad">buy<div>now</div></div>'
            '<article><h1>Title &amp; more</h1><p>One<br>two&nbsp; three<p><b>Four</b>five<div id="comments"><p>first!</p></div></article>'
            '<script>var t="</p>";</script><footer>end')
    assert text_blocks(page) == (["Title & more", "One two three", "Fourfive"], True)
    assert text_blocks(None) == text_blocks("") == text_blocks("<!-- <p>x</p>") == ([], False)


def test_article_inside_an_element_named_like_surroundings():
    page = ('<div class="page no-sidebar has-menu"><p>menu</p><article><p>Story</p><div class="sidebar">teaser</div></article>'
            '<section class="comments"><article>a reader</article></section></div>')
    assert text_blocks(page) == (["Story"], True)
    assert text_blocks("<div class=menu>links</div><p>Story</p><!-- <article> -->") == (["Story"], False)


def test_short_stories_under_long_menus(spark):
    menu = "".join(f"<p>menu entry number {i}</p>" for i in range(40))
    rows = [(i, f"http://h/{i}", f"{menu}<p>short story {i}</p><p>imprint</p>") for i in range(5)]
    rows += [(10 + i, f"http://copies/{i}", "<p>one text</p><p>on many pages</p>") for i in range(4)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in (1, 2, 3)} == {i: f"short story {i}" for i in (1, 2, 3)}
    assert {got[10 + i] for i in range(4)} == {"one text\non many pages"}


def test_template_lines_go(spark):
    page = "<div>Our site</div><div>All news</div><p>Story {0} of {0}</p><p>More about {0} here</p><div>Made by us</div>"
    rows = [(i, f"http://a.example/news/{i % 7}/{i}?q=1", page.format(i)) for i in range(40)]
    rows += [(50, None, None), (51, "", ""), (52, "http://b.example", "<p>only"), (53, "http://c.example/1", page.format(1)),
             (54, "http://c.example/2", page.format(1))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    for parts in (1, 6):
        got = {r.page_id: r for r in extract_text(pages.repartition(parts)).collect()}
        assert all(got[i].text == f"Story {i} of {i}\nMore about {i} here" for i in range(40))
        assert (got[50].text, got[51].text, got[52].text, got[52].n_chars) == ("", "", "only", 4)
        assert got[53].text == got[54].text and got[53].text.startswith("Our site")
    assert extract_text(pages.limit(0)).count() == 0


def test_marked_articles_are_compared_too(spark):
    """A line of the template that slipped into one article goes; a paragraph that articles share stays."""
    page = "<div>Read us daily</div><article><h1>Story {0}</h1><p>A shared paragraph</p><p>More about {0} here</p>{1}</article>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<p>Read us daily</p>" if i == 4 else "")) for i in range(1, 9)]
    rows += [(20 + i, f"http://b.example/{i}", f"<article></article><div>Our site</div><p>Story number {i}</p>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 6):
        got = {r.page_id: r.text for r in extract_text(pages.repartition(parts)).collect()}
        assert got == {i: f"Story {i}\nA shared paragraph\nMore about {i} here" for i in range(1, 9)} | {
            20 + i: f"Story number {i}" for i in range(3)}


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (list(map(str, rng.permutation(15)[:rng.integers(0, 15)])) for _ in range(2))
        assert len(shared_lines(a, b)) == length(a, b)


def test_contamination(spark, odd_docs, no_docs):
    rng = np.random.default_rng(6)
    items = [[f"w{x}" for x in rng.integers(0, 500, n)] for n in (12, 40, 40, 5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    filler = [f"f{x}" for x in rng.integers(0, 10**6, 400)]
    edited = items[1][:10] + ["new"] + items[1][10:25] + items[1][27:]
    texts = [filler[:90] + items[0] + filler[90:], edited, filler, items[3], items[2][:20] + filler, ["A," + items[2][0].upper() + "!", *items[2][1:]]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (5, 2)}
    assert (got[0, 0].first_word, got[0, 0].end_word, got[0, 0].edits) == (90, 102, 0) and 0 < got[1, 1].edits <= 4
    assert find_contamination(odd_docs, benchmark).count() == find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["added", "missing"])
@pytest.mark.parametrize("size, edits", [(8, 1), (13, 1), (15, 2), (19, 2)])
def test_items_with_words_added_or_missing(spark, kind, size, edits):
    rng = np.random.default_rng(size)
    items, texts = [], []
    for i in range(100):
        item = [f"w{x}" for x in rng.integers(0, 5000, size)]
        text = list(item)
        for at in sorted(rng.choice(np.arange(1, size - 1), edits, replace=False), reverse=True):
            text[at:at + (kind == "missing")] = ["new"] * (kind == "added")
        around = [f"f{x}" for x in rng.integers(0, 10**6, 40)]
        items.append((i, " ".join(item)))
        texts.append((i, " ".join(around[:20] + text + around[20:])))
    found = find_contamination(spark.createDataFrame(texts, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).where("doc_id = item_id").collect()
    assert len(found) >= 97 and all(r.edits <= edits for r in found)
    length = size + (edits if kind == "added" else -edits)
    assert sum((r.first_word, r.end_word) == (20, 20 + length) for r in found) >= 90


def test_edit_distance():
    def slow(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = np.random.default_rng(8)
    for _ in range(60):
        a, b = (rng.integers(0, 4, rng.integers(0, 12)).astype(np.uint64) for _ in range(2))
        assert edit_distance(a, b, 20) == slow(a.tolist(), b.tolist())
        assert edit_distance(a, b, 2) == min(3, slow(a.tolist(), b.tolist()))


def test_licenses(spark, odd_docs, no_docs):
    texts = ["a b. Licenced under the Apach License; c", "x CC-BY y, all rights   RESERVED z CC BY", "Licensed under CC BY-NC 4.0.", "plain words", "accby"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (got[0].n_base, got[0].labels, got[0].first_word) == (0, "apache", None) and 0.8 < got[0].score < 1
    assert (got[0].spans[0].first, got[0].spans[0].last, got[0].spans[0].edits) == (2, 6, 2)
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].n_words) == (3, 1, 8, "cc-by,reserved", 10)
    assert (got[2].base_labels, got[2].labels, got[2].score) == ("cc-by", "cc-by,cc-by-nc", 1.0)
    assert all((got[i].labels, got[i].score) == ("", 0.0) for i in (3, 4))
    assert len(scan_licenses(odd_docs).collect()) == 10 and scan_licenses(no_docs).count() == 0


def test_chat_snapshots(spark):
    # Made-up chat turns.
    logs = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "no"], 5: [None, "x <|end|>"],
            6: [f"t{i}" for i in range(700)], 7: [f"t{i}" for i in range(600)]}
    rows = [(c, i, None if i == 5 else ("user", "assistant")[i % 2], t, 1) for c, turns in logs.items() for i, t in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 1), (8, None, "user", "only", 1)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n int")
    got = format_chats(chats).collect()
    assert {r.conv_id for r in got} == {2, 4, 5, 6, 8} and len(got) == 3 + 2 + 2 + 700 + 1
    by = {(r.conv_id, r.turn): r for r in got}
    assert by[5, 0].rendered == "<|user|>\n\n<|end|>\n" and by[5, 1].rendered == "<|assistant|>\nx < |end|>\n<|end|>\n"
    assert by[2, 1].is_target and not by[2, 0].is_target and by[6, 5].rendered.startswith("<|unknown|>")
    assert format_chats(chats.limit(0)).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 100), ("a", "y", "3", 100), ("b", "x", "4", 1000)],
                                   "domain string, lang string, source string, tokens long")
    share = lambda total, weights={}: [pytest.approx(r.budget) for r in budgets(
        leaves, ["domain", "lang", "source"], weights, total, 1).orderBy("source").collect()]
    assert share(200) == [10, 40, 50, 100]
    assert share(2000) == [10, 100, 100, 1000]
    assert share(400, {("a",): 3.0}) == [10, 100, 100, 190]
    assert share(100, {("a",): 0.0}) == [0, 0, 0, 100]


def test_mix(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "en", f"s{i % 2}" if i < 900 else "s2") for i in range(1000)],
                                 "doc_id long, text string, lang string, source string")
    got = mix_sources(docs, F.lit("all"), {("all", "en", "s2"): 2.0}, total_tokens=3000).collect()
    used = {s: sum(r.n_tokens * r.copies for r in got if r.source == s) for s in ("s0", "s1", "s2")}
    assert 740 <= used["s0"] <= 750 and 740 <= used["s1"] <= 750 and 1490 <= used["s2"] <= 1500
    assert len({r.doc_id for r in got}) == len(got)
    again = mix_sources(docs.repartition(9), F.lit("all"), {("all", "en", "s2"): 2.0}, total_tokens=3000).collect()
    assert sorted(got) == sorted(again)
    assert {r.doc_id for r in mix_sources(odd_docs, F.lit(None), {}).collect()} <= {4, 5, 6, 7}
    assert mix_sources(no_docs, F.lit("x"), {}).count() == 0
