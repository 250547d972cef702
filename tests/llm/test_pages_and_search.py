"""Page texts worked out by hand, and search against brute force."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saleswright.llm import search
from saleswright.llm.page_text import main_texts, shared_lines, text_lines
from saleswright.llm.search import B, K1, most_similar


def test_main_texts(spark):
    site = "<div>Welcome to our shop</div><p>{}</p><div>Open daily &amp; late</div>"
    marked = (
        "<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav>Menu</nav>"
        '<div class="ad">Buy</div><article><h1>Big\n news</h1><p>One <b>two</b><br>three&nbsp;&lt;4<p>five</article>'
        '<div id="comments">first!</div><footer>&copy; me</footer></body></html>'
    )
    pages = [
        (1, "http://a.example/x/1", site.format("Red chairs")),
        (2, "http://a.example/x/2", site.format("Blue tables")),
        (3, "http://b.example/", marked),
        (4, "http://b.example/2", "<p>cut <b>off</b> here<di"),
        (5, None, None),
        (6, "http://c.example/", ""),
        (6, "http://c.example/", "<!-- only a comment"),
    ]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "Red chairs"), (2, "Blue tables"), (3, "Big news One two three <4 five"), (4, "cut off here"), (5, ""), (6, ""), (6, ""),
    ]
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_a_page_are_not_compared_with_each_other(spark):
    site = "<div>Welcome to our shop</div><p>{}</p><div>Open daily</div>"
    urls = ["http://a.example/x/1", "http://a.example/x/1?page=1", "http://a.example/x/1#top", "http://a.example/x/1", "http://a.example/mirror/1"]
    pages = [(i, url, site.format("Red chairs")) for i, url in enumerate(urls)]
    pages += [(10 + i, f"http://a.example/y/{i}", site.format(f"Blue table {i}")) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_texts(table.repartition(7)).collect()}
    assert found == {i: "Red chairs" if i < 10 else f"Blue table {i - 10}" for i, *_ in pages}


def test_notices_in_an_article_are_known_by_the_page_beside_it(spark):
    shop = "<div>Free delivery</div><article><p>{}</p><p>Read on below</p></article>"
    inside = "<article><p>{}</p><p>Free delivery</p><p>Read on below</p></article>"
    pages = [(1, "http://a.example/x/1", inside.format("Red chairs")), (2, "http://a.example/x/2", shop.format("Blue tables")), (3, "http://b.example/", inside.format("Green lamps"))]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "Red chairs Read on below", 2: "Blue tables Read on below", 3: "Green lamps Free delivery Read on below",
    }


@pytest.mark.parametrize(
    "page",
    [
        '<main class="has-sidebar">{}</main>',
        '<main class="sidebar">{}</main>',
        '<form id="page"><main>{}</main></form>',
        '<div class="content with-sidebar"><article>{}</article></div>',
        '<div class="content sidebar"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<main><div class="comments"><article>{}</article></div></main>',
        '<article>{}</article><div class="related"><article>Other news</article></div>',
        '<article>{}<div class="comments"><article class="comment">first!</article></div></article>',
    ],
)
def test_wrappers_do_not_hide_the_article(page):
    lines = text_lines("<nav>Menu</nav>" + page.format("<p>The whole story</p>") + "<footer>me</footer>")
    assert lines == [("The whole story", True)]


@pytest.mark.parametrize(
    "part",
    [
        '<p class="advert">Buy',
        '<ul><li class="share">Share<ul><li>by mail</li></ul> now</ul>',
        '<div class="ad-slot">Buy</div>',
        '<div class="cookie-notice"><p>We use cookies</div>',
        '<section id="comments-area"><p>first!</p></section>',
        '<table><tr class="promo"><td>Buy<td>now</table>',
    ],
)
def test_parts_inside_an_article_are_left_out(part):
    page = f'<article><p>One{part}<p>Two<ul><li>Three<li>Four</ul><div class="cookie-recipe">Five</div></article>'
    assert [text for text, _ in text_lines(page)] == ["One", "Two", "Three", "Four", "Five"]


def test_comments_are_not_the_article():
    assert text_lines('<p>The whole story</p><div class="comments"><article>first!</article></div>') == [("The whole story", False)]


def test_longest_common_subsequence():
    assert "".join("abcbdab"[i] for i in sorted(shared_lines(list("abcbdab"), list("bdcaba")))) in ("bcba", "bdab", "bcab")
    assert shared_lines(["x"], []) == set()


def test_search_matches_brute_force(table, odd_rows, monkeypatch):
    monkeypatch.setattr(search, "LEAST_SHARD_WORDS", 1_000)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 4)
    rng = random.Random(8)
    texts = {i: [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(5, 60))] for i in range(300)}
    texts[40] = [f"only{i}" for i in range(30)]
    found = most_similar(table([(i, " ".join(t), "a") for i, t in texts.items()]), F.col("doc_id") % 20 == 0, k=5)
    counts = {i: Counter(t) for i, t in texts.items()}
    df = Counter(w for c in counts.values() for w in c)
    idf = {w: math.log(1 + (300 - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    mean = sum(map(len, texts.values())) / 300

    def score(query, i):
        n = counts[i]
        norm = K1 * (1 - B + B * len(texts[i]) / mean)
        return round(sum(idf[w] * n[w] * (K1 + 1) / (n[w] + norm) for w in counts[query] if w in n), 6)

    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(round(r.score, 6))
        assert score(r.query_id, r.doc_id) == round(r.score, 6)
    assert got == {q: sorted(filter(None, (score(q, i) for i in texts)), reverse=True)[:5] for q in range(0, 300, 20)}
    assert len(got[40]) == 1
    assert most_similar(table(odd_rows), F.lit(True)).count() > 0
    assert most_similar(table([]), F.lit(True)).count() == 0


def test_a_search_task_holds_little():
    table = 12 * search.TABLE_CELLS + 4 * search.SCORES_HELD
    postings = 40 * search.SHARD_WORDS
    assert table + postings < 400_000_000
