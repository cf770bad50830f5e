"""Licence notices in texts, found by an index of their rarest words.

The index holds, for every known notice, its words of the highest inverse
document frequency among all notices, with their places.  A text's words are
looked up there; where the places of a notice's rare words agree on one
beginning, the notice may stand there, and its key phrases are compared word by
word.  All of this is Spark SQL on one row at a time: no shuffle, no Python.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words, after lower-casing: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# So many rare words of each notice are indexed.
RARE = 3
# A notice's number and its beginning in the text are kept in one whole number.
NOTICE, MIDDLE = 1 << 40, 1 << 39


@dataclass(frozen=True)
class Notice:
    """A licence notice in lower-case words.

    ``keys`` are the phrases that must stand in their places; without any, the
    whole notice must.
    """

    label: str
    text: str
    keys: tuple[str, ...] = field(default=())

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def key_places(self) -> list[tuple[int, list[str]]]:
        """Each key phrase's first place in the notice, and its words."""
        found = []
        for key in self.keys or (self.text,):
            own = key.split()
            found.append((next(k for k in range(len(self.words)) if self.words[k : k + len(own)] == own), own))
        return found


# Short statements that name a licence, and openings of licence texts.
NOTICES = (
    Notice("mit", "mit license"),
    Notice("mit", "spdx license identifier mit"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice("apache-2", "apache license 2 0"),
    Notice("apache-2", "spdx license identifier apache 2 0"),
    Notice("gpl", "gnu general public license"),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2"),
    Notice("mpl-2", "mozilla public license v 2"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted provided that"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify", "for any purpose with or without fee is hereby granted"),
    ),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("cc-by", "creative commons attribution 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("all-rights-reserved", "all rights reserved"),
)


def rare_words(notices: tuple[Notice, ...], many: int = RARE) -> list[list[tuple[int, str]]]:
    """Place and text of each notice's ``many`` words found in the fewest notices, rarest first."""
    found_in = Counter(word for notice in notices for word in set(notice.words))
    chosen = []
    for notice in notices:
        first = {word: notice.words.index(word) for word in notice.words}
        order = sorted(first.items(), key=lambda item: (found_in[item[0]], item[1]))[:many]
        chosen.append([(place, word) for word, place in order])
    return chosen


def text_words(text: Column) -> Column:
    """Words of a text with A to Z lower-cased; none for null."""
    # Of all letters beyond ASCII only the Kelvin sign has an ASCII lower case.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Å")))
    return F.filter(F.split(plain, BETWEEN), lambda word: word != "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_literal(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _beginnings(words: Column, places: Column, index: list[tuple[int, int, str]]) -> Column:
    """Where notices would begin, by the places of one rare word of each.

    ``index`` lists notice, place in the notice and word.  A beginning is one
    number, so that sets of them are intersected by hash.
    """
    postings: dict[str, list[int]] = {}
    for notice, place, word in index:
        postings.setdefault(word, []).append(notice * NOTICE + MIDDLE - place)
    table = F.create_map(*(part for word, codes in postings.items() for part in (F.lit(word), F.array(*(F.lit(c).cast("long") for c in codes)))))
    own = F.filter(places, lambda i: F.get(words, i).isin(list(postings)))
    return F.flatten(F.transform(own, lambda i: F.transform(F.try_element_at(table, F.get(words, i)), lambda code: code + i)))


def _matches(words: Column, notices: tuple[Notice, ...]) -> Column:
    """Every notice found: its number, first word and the share of its words that stand in place."""
    chosen = rare_words(notices)
    # A short notice has fewer rare words; its last one then counts again.
    ranks = [[(n, *own[min(rank, len(own) - 1)]) for n, own in enumerate(chosen)] for rank in range(RARE)]
    known = F.array(
        *(
            F.struct(
                _words_literal(notice.words).alias("words"),
                F.array(*(F.struct(F.lit(at).alias("at"), _words_literal(key).alias("words")) for at, key in notice.key_places())).alias("keys"),
            )
            for notice in notices
        )
    )

    def stands(start: Column, key: Column) -> Column:
        return (start + key["at"] >= 0) & (F.slice(words, F.greatest(start + key["at"], F.lit(0)) + 1, F.size(key["words"])) == key["words"])

    def compared(code: Column) -> Column:
        number = F.shiftright(code, 40).cast("int")
        start = (code - F.shiftleft(number.cast("long"), 40) - MIDDLE).cast("int")
        notice = F.get(known, number)
        in_place = F.transform(notice["words"], lambda word, k: F.coalesce(F.get(words, start + k) == word, F.lit(False)).cast("int"))
        return F.struct(
            number.alias("notice"),
            start.alias("start"),
            F.forall(notice["keys"], lambda key: stands(start, key)).alias("found"),
            (F.aggregate(in_place, F.lit(0), lambda a, b: a + b) / F.size(notice["words"])).alias("share"),
        )

    rare = sorted({word for own in chosen for _, word in own})
    places = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(rare), i)))
    agreed = _let(places, lambda p: reduce(F.array_intersect, [_beginnings(words, p, index) for index in ranks]))
    return F.filter(F.transform(agreed, compared), lambda match: match["found"])


def scan_licences(docs: DataFrame, phrases: dict[str, str], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licences named in the whole text of every document.

    ``phrases`` maps phrases in lower-case words to labels; all their places are
    reported.  ``notices`` add labels of their own.  Words are runs of letters,
    digits and characters beyond ASCII; A to Z count as lower case.

    Returns ``doc_id``, ``n_words``, ``matches`` (``label``, ``start`` in words
    and ``share`` of the notice's words in place, for phrases and notices),
    ``starts`` (places of the phrases, ascending), ``base_labels`` (those of the
    phrases), ``labels`` (all) and ``score``, the greatest share, 0 without a
    match.  A null or empty text has no words and no matches.  Every row gives
    a row, repeated ones and those without ``doc_id`` included; other columns
    are not read.
    """
    known = tuple(Notice(label, phrase) for phrase, label in phrases.items()) + notices
    labels = F.array(*(F.lit(notice.label) for notice in known))
    of = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"])))

    def found(words: Column) -> Column:
        named = F.transform(
            _matches(words, known),
            lambda m: F.struct(F.get(labels, m["notice"]).alias("label"), m["start"].alias("start"), m["share"].alias("share"), (m["notice"] < len(phrases)).alias("phrase")),
        )
        return F.struct(F.size(words).alias("n_words"), named.alias("matches"))

    scanned = docs.select("doc_id", _let(text_words(F.col("text")), found).alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda m: m["phrase"])
    return scanned.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        "matches",
        F.array_sort(F.transform(base, lambda m: m["start"])).alias("starts"),
        of(base).alias("base_labels"),
        of(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
