"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

from harvestlens.llm.components import connected_components
from harvestlens.llm.near_duplicates import confirmed_links, drop_near_duplicates, near_duplicate_groups
from harvestlens.llm.words import WordHashes, shingle_set


def _reachable(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def _shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return set()
    return {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))}


def _edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def _expected_groups(sets):
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return _reachable(links, range(len(sets)))


def test_groups_match_brute_force(docs_of):
    rng = random.Random(5)
    texts = [None, "", "  \n", "one", "ONE", "two words", "Two  words"]
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([12, 60, 300]))]
        texts += [" ".join(words)] * 2 + [_edited(words, rng, n) for n in (1, 1, 2, 3, 4, 6)]
    sets = [_shingles(t, 4) for t in texts]
    expected = _expected_groups(sets)
    rows = near_duplicate_groups(docs_of(texts), width=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_block_pairs_lose_no_link(docs_of, monkeypatch):
    from harvestlens.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 5)
    rng = random.Random(6)
    words = [f"w{k}" for k in range(200)]
    texts = [_edited(words, rng, 2) for _ in range(40)]
    rows = near_duplicate_groups(docs_of(texts)).collect()
    assert {r.component_id for r in rows} == {0}


def test_drifting_copies_are_followed_across_blocks(docs_of, monkeypatch):
    """Copies of copies end up unlike the first one, and look-alikes stay apart."""
    from harvestlens.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    rng = random.Random(8)
    texts, words = [], [f"w{k}" for k in range(200)]
    for _ in range(30):
        words = _edited(words, rng, rng.choice([2, 3, 6, 7])).split()
        texts.append(" ".join(words))
    texts += [_edited(texts[0].split(), rng, 9) for _ in range(20)]
    rng.shuffle(texts)
    expected = _expected_groups([_shingles(t, 5) for t in texts])
    assert 2 < len(set(expected.values())) < 40
    rows = near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_large_families_are_sent_about_once(docs_of, monkeypatch):
    """Different near copies are joined across blocks without meeting in every pair of them."""
    from harvestlens.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 32)
    across = []
    monkeypatch.setattr(near_duplicates, "_across_blocks", lambda apart: across.append(apart))
    rng = random.Random(9)
    words = [f"w{k}" for k in range(200)]
    rows = near_duplicate_groups(docs_of([_edited(words, rng, 2) for _ in range(400)])).collect()
    assert {r.component_id for r in rows} == {0}
    assert not across


def test_a_repeated_row_fills_no_block(corpus, monkeypatch):
    from harvestlens.llm import near_duplicates

    sizes = []
    compare = near_duplicates._in_blocks
    monkeypatch.setattr(near_duplicates, "_in_blocks", lambda texts: sizes.append(texts.count()) or compare(texts))
    text = " ".join(f"w{k}" for k in range(80))
    docs = corpus.createDataFrame([(1, text)] * 50 + [(2, text + " end")], "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {1}
    assert sizes == [2]


def test_less_similar_documents_are_found(docs_of):
    texts = [" ".join(f"{pair}-{k}" for k in range(start, start + 75)) for pair in range(100) for start in (0, 25)]
    rows = near_duplicate_groups(docs_of(texts), width=1, similarity=50).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in rows)


def test_links_join_each_group_once():
    codes = WordHashes()
    sets = [shingle_set(codes.of(t.split()), 5) for t in (b"a b c d e f g", b"a b c d e f g", b"a b c d e f g", b"x y z")]
    assert confirmed_links([10, 11, 12, 13], sets, 80) == [(10, 11), (10, 12)]


def test_components_of_chains_and_stars(corpus):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (300, 200)]
    found = connected_components(corpus.createDataFrame(links, "a long, b long")).collect()
    expected = {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 140)} | {300: 200}
    assert {r.node: r.component for r in found} == expected


def test_texts_that_share_an_id_are_judged_apart(corpus):
    text, other = (" ".join(f"{c}{k}" for k in range(80)) for c in "wv")
    rows = [(1, text), (5, text + " end"), (5, "a text of its own"), (5, None), (5, other), (7, other + " end"), (None, text)]
    docs = corpus.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted([rows[0], *rows[2:5], rows[6]], key=str)
    found = near_duplicate_groups(docs).where("not kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(5, 1), (7, 5)]


def test_dropping_keeps_one_of_each_group_and_all_columns(docs_of, corpus):
    text = " ".join(f"w{k}" for k in range(80))
    docs = docs_of([text, text + " end", "another text entirely", None])
    again = corpus.createDataFrame([(2, "another text entirely", "x", 1, 2), (None, text, "x", 1, 2), (None, text, "x", 1, 2)], docs.schema)
    docs, again = (t.withColumnsRenamed({"label": "text_hash", "length": "lone", "shard": "row"}) for t in (docs, again))
    left = drop_near_duplicates(docs.union(again))
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == [0, 2, 3, None, None]
    assert drop_near_duplicates(docs.where("false")).count() == 0
