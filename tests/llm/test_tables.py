"""Search, shards, archives and page texts against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from harvestlens.llm import nearest, warc
from harvestlens.llm.labelled import drawn_by
from harvestlens.llm.main_text import best_region, extract_main_text, learn_weights, main_text
from harvestlens.llm.sharding import contiguous_shards

# A made-up page with everything that does not belong to its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>About</ul></nav>
<div class="cookie-notice">We use cookies</div>%s
<aside>More</aside><div id="comments"><p>Nice article, I liked it a lot</p></div><footer>&copy; 2024</footer></body></html>"""
ARTICLE = """<article><h1>Fish &amp; chips</h1><p>A  plain
text with <b>bold</b> words<br>and more.<script>var t = "</p>";</script><div class="ad">Buy now</div>
<ul><li>first point</li><li><a href="x">second</a> point</li></ul><p>a < b and 5<6, the end.</article>"""
TEXT = "Fish & chips\nA plain text with bold words and more.\nfirst point\nsecond point\na < b and 5<6, the end."


def test_search_matches_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 400)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(2)
    data = np.round(rng.normal(size=(1500, 6)), 1)  # coarse values, so that scores tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, None], "x"), (2003, [float("nan")] * 6, "x"), (None, [1.0] * 6, "x"), (2004, [1.0], "x")]
    vectors = corpus.createDataFrame(rows + odd, "vec_id long, embedding array<float>, length string")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(1024 * np.float32(data).astype(float)).astype(int)
    expected = set()
    for query in range(0, 1500, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_search_in_nothing(corpus):
    none = corpus.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_vectors(none, none, 3).count() == 0


def test_shards_are_contiguous_and_balanced(corpus):
    rng = np.random.default_rng(4)
    sizes = [int(s) for s in rng.integers(0, 100, 2000)]
    rows = [(i // 2, s, "x") for i, s in enumerate(sizes)] + [(None, None, "x")]
    found = contiguous_shards(corpus.createDataFrame(rows, "id long, size int, block string"), "id", "size", 7).collect()
    shards = [[r for r in found if r.shard == k] for k in range(7)]
    totals = [sum(r["size"] or 0 for r in rows) for rows in shards]
    assert max(totals) - min(totals) <= 200
    last = -1
    for own in shards:
        own.sort(key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [-1 if r.id is None else r.id for r in own]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    assert contiguous_shards(corpus.createDataFrame([], "id long, size int"), "id", "size", 7).count() == 0


def test_archives_give_back_every_page(corpus, tmp_path):
    rows = [(1, "u", "<p>é</p>", 0), (3, "v\r\nX: y", "<p>é</p>", 0), (2, None, None, 0), (4, "w", "", 0), (None, "n", "<p>é</p>", 0), (5, "long", "x\r\n\r\n" * 100_000, 0)]
    pages = corpus.createDataFrame(rows, "page_id long, url string, html string, length int")
    index = warc.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        None: ("response", None), 1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None),
    }
    for page_id, _, html, _ in rows:
        body = (html or "").encode()
        assert found[page_id].payload_digest == warc.payload_digest(body)
        assert found[page_id].payload_bytes == len(body)
        assert found[page_id].payload in (None, body)
    some = warc.read_records(index.where("page_id in (3, 5)"), str(tmp_path)).collect()
    assert sorted(r.page_id for r in some) == [3, 5]


def test_bodies_that_share_a_page_id_are_archived_apart(corpus, tmp_path):
    rows = [(1, "a"), (2, "b"), (3, "a"), (3, "only here"), (4, "a"), (4, "b")]
    pages = corpus.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string")
    found = warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    digest = {warc.payload_digest(html.encode()): html for _, html in rows}
    assert sorted((r.page_id, digest[r.payload_digest], r.refers_to or 0) for r in found) == [
        (1, "a", 0), (2, "b", 0), (3, "a", 1), (3, "only here", 0), (4, "a", 1), (4, "b", 2),
    ]


def test_neighbouring_records_are_read_together():
    far = 10 * warc.GAP
    assert warc.ranges([(0, 10), (10, 5), (far, 7), (far + 7, warc.RANGE)]) == [(0, 15, 2), (far, far + 7, 1), (far + 7, far + 7 + warc.RANGE, 1)]


def test_damaged_records_are_noticed():
    data = warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse_record(data.replace(b"payload\r\n", b"paylaod\r\n"))


def test_best_region():
    assert best_region([-1, 2, -1, 3, -5, 4]) == (1, 4)
    assert best_region([-1.0, -2.0]) == (0, 0)
    assert best_region([]) == (0, 0)


@pytest.mark.parametrize("weights", [{}, None])
def test_article_text(corpus, weights):
    pages = corpus.createDataFrame([(i, "u", PAGE % ARTICLE) for i in range(20)], "page_id long, url string, html string")
    if weights is None:
        weights = learn_weights(pages)
    assert main_text(PAGE % ARTICLE, weights) == TEXT
    # The same page without the element that marks the article.
    plain = ARTICLE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text(PAGE % plain, weights) == TEXT


def test_articles_go_on_around_what_is_left_out(corpus):
    plain = "<article><h1>A headline</h1><p>Some plain words of an article.</p></article>"
    pages = corpus.createDataFrame([(i, "u", PAGE % plain) for i in range(300)], "page_id long, url string, html string")
    weights = learn_weights(pages)
    share = '<div class="share">Send this to your friends</div>'
    contents = "<nav><ul>" + '<li><a href="#part">A part of it</a></li>' * 12 + "</ul></nav>"
    aside = "<aside><h2>More</h2><p>" + "other stories " * 20 + "</p></aside>"
    lead, body = "lead " * 40, "body " * 200
    page = f"<h1>Six words make up this headline</h1>{share}<p>{lead}</p>{contents}<p>{body}</p>{aside}<p>The closing words.</p>"
    expected = f"Six words make up this headline\n{lead.strip()}\n{body.strip()}\nThe closing words."
    for element in ("article", "div"):
        assert main_text(PAGE % f"<{element}>{page}</{element}>", weights) == expected


ARTICLE_TEXT = "<h1>A headline of the page</h1><p>" + "plain words " * 30 + "</p>"
ARTICLE_LINES = "A headline of the page\n" + ("plain words " * 30).strip()
COMMENT = "<article><p>" + "I liked this a lot " * 10 + "</p></article>"


@pytest.fixture(scope="module")
def learned(corpus):
    """Weights from made-up pages whose article is marked, among menus, adverts and a box of a name of its own."""
    page = PAGE % f'<div class="zone"><ul><li>box</ul></div><article>{ARTICLE_TEXT}<p class="intro">x</p><div class="ad">buy</div></article>'
    return learn_weights(corpus.createDataFrame([(i, "u", page) for i in range(200)], "page_id long, url string, html string"))


@pytest.mark.parametrize(
    ("html", "extra"),
    [
        (f"<html><body><form action='/'><nav>Menu</nav><div>{ARTICLE_TEXT}</div><input></form></body></html>", ""),
        (f"<!DOCTYPE html><title>T</title><div>{ARTICLE_TEXT}</div>", ""),
        (f"<html><head><title>T</title><div>{ARTICLE_TEXT}</div>", ""),
        (f'<article>{ARTICLE_TEXT}<p class="share-price">It rose</p></article>', "\nIt rose"),
        (f'<article>{ARTICLE_TEXT}<section id="related-work"><p>Others</p></section></article>', "\nOthers"),
        (f"<article>{ARTICLE_TEXT}<aside>Advert<p>The end of it</p></article>", "\nThe end of it"),
        (f'<article>{ARTICLE_TEXT}</article><section class="comments">{COMMENT * 3}</section>', ""),
        (f"<aside>{COMMENT * 2}</aside><article>{ARTICLE_TEXT}</article><aside>{COMMENT * 2}</aside>", ""),
        (f'<div>{ARTICLE_TEXT}</div><section class="replies"><p>{"so true " * 50}</p></section>', ""),
        (f'<div>{ARTICLE_TEXT}</div><div class="zone"><p>{"learned to leave out " * 50}</p></div>', ""),
    ],
)
def test_page_layouts(learned, html, extra):
    assert main_text(html, learned) == ARTICLE_LINES + extra


def test_best_region_equals_all_regions_tried():
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = rng.integers(-5, 5, rng.integers(0, 12)).tolist()
        sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max([0, *sums.values()])


def test_samples_of_huge_tables_keep_their_size(corpus):
    # A sample of 4000 of ten billion rows, seen on a part of them.
    assert 5 < corpus.range(50_000_000).where(drawn_by("id", 4000 / 10**10)).count() < 45
    assert corpus.range(100).where(drawn_by("id", 3.0)).count() == 100


def test_pages_without_text(corpus):
    odd = [None, "", "<", "<![foo bar]><p>kept text", "<nav>only a menu</nav>", "just words", "<p>" * 3000 + "deep"]
    pages = corpus.createDataFrame([(i, None, h) for i, h in enumerate(odd)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages, {}).collect()}
    assert found == {0: "", 1: "", 2: "<", 3: "kept text", 4: "", 5: "just words", 6: "deep"}
