"""The licence scan against a plain word-by-word search."""

import random
import re

from harvestlens.llm.licences import NOTICES, Notice, rare_words, scan_licences

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def places(words, phrase):
    own = phrase.split()
    return [k for k in range(len(words) - len(own) + 1) if words[k : k + len(own)] == own]


def plain_scan(text):
    """Places of the phrases, and all labels whose key phrases stand in their places."""
    words, starts, labels = plain_words(text), [], set()
    for phrase, label in PHRASES.items():
        found = places(words, phrase)
        starts += found
        labels |= {label} if found else set()
    for notice in NOTICES:
        keys = notice.key_places()
        rare = rare_words((*(Notice(v, k) for k, v in PHRASES.items()), *NOTICES))[len(PHRASES) + NOTICES.index(notice)]
        at = lambda k: words[k] if 0 <= k < len(words) else None
        for start in range(-len(notice.words), len(words)):
            in_place = all(at(start + k) == word for k, word in rare)
            if in_place and all(start + k >= 0 and words[start + k : start + k + len(key)] == key for k, key in keys):
                labels.add(notice.label)
    return len(words), sorted(starts), sorted(labels)


TEXTS = [
    None, "", " \n", "MIT", "Released under the MIT License.", "under the mit license under the MIT-License",
    "cc by nc by nc cc by nc cc by", "nc cc by", "by nc", "This work: CC BY-SA 4.0!", "all rights\nreserved",
    "mit license é mit licenseé", "İ under the MIT license", "work under the mit license in Kelvin K",
    "GNU General Public License, version 3; GNU Lesser General Public License", "word " * 50_000 + "cc by nc",
    next(n.text for n in NOTICES if n.label == "bsd") + " disclaimer",
    next(n.text for n in NOTICES if n.label == "isc").replace("copy modify", "copy change"),
]


def test_equals_a_plain_search(docs_of):
    rng = random.Random(5)
    vocabulary = sorted({w for n in NOTICES for w in n.words} | {"é", "other"})
    mixed = [" ".join(rng.choice([rng.choice(vocabulary), rng.choice(NOTICES).text, *PHRASES]) for _ in range(30)) for _ in range(60)]
    texts = TEXTS + mixed
    found = {r.doc_id: (r.n_words, r.starts, r.labels) for r in scan_licences(docs_of(texts), PHRASES).collect()}
    assert found == {i: plain_scan(t) for i, t in enumerate(texts)}


def test_scores_and_labels(docs_of):
    long_notice = next(n for n in NOTICES if n.label == "bsd")
    changed = long_notice.text.replace("with or without", "with and without")
    rows = scan_licences(docs_of(["plain", "under the mit license", changed]), PHRASES).orderBy("doc_id").collect()
    assert [r.score for r in rows] == [0.0, 1.0, 1 - 1 / len(long_notice.words)]
    assert [r.base_labels for r in rows] == [[], ["mit"], []]
    assert rows[2].labels == ["bsd"]


def test_repeated_rows_null_ids_and_empty_tables(corpus):
    docs = corpus.createDataFrame([(1, "cc by nc"), (1, "cc by nc"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.starts)) for r in scan_licences(docs, PHRASES).collect()) == [(0, 0), (1, 1), (1, 1)]
    assert scan_licences(docs.limit(0), PHRASES).count() == 0


def test_runs_without_python_or_shuffle(docs_of):
    plan = scan_licences(docs_of(["a"]), PHRASES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
