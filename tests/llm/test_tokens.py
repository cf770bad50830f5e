"""Token operators against the tokenizer libraries' own results."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from harvestlens.llm import byte_bpe
from harvestlens.llm.packing import first_fit_decreasing, pack_documents
from harvestlens.llm.token_files import BATCH, read_token_files, write_token_files
from harvestlens.llm.tokens import encoder

# Made-up texts with white space, marks and names that tokenizers treat apart.
ODD = [
    None, "", " ", "\n", "a", "it's  a\t b \n c", "  two", "end  ", "a\n \n b", "x y   z", "Σ ΟΔΟΣ σ", "éa",
    "<|endoftext|> a", "a\x1c b\x85c", "word, word. Word", "数据 表格", "🙂🙂 ok", "ab " * 3000, "a" * 3000,
]


@pytest.mark.parametrize("name", ["byte_tokens", "word_tokens"])
def test_pieces_give_the_ids_of_the_whole_text(name, request):
    definition = request.getfixturevalue(name)
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(list("abAB .,'s\n\t 　é1|")), max_size=40))
    def check(text):
        assert encoder(definition).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids

    check()
    for text in ODD:
        assert encoder(definition).encode(text).tolist() == whole.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_decreasing_matches_a_plain_search(sizes):
    bins, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        place = next((b for b, used in enumerate(bins) if used + sizes[item] <= 50), len(bins))
        if place == len(bins):
            bins.append(0)
        expected[item] = (place, bins[place])
        bins[place] += sizes[item]
    assert first_fit_decreasing(sizes, 50) == [expected[k] for k in range(len(sizes))]


def test_packing_places_every_id_once(docs_of, byte_tokens):
    texts = ODD + ["one two three " * n for n in range(1, 60)]
    pieces = pack_documents(docs_of(texts), byte_tokens, end_id=1, capacity=64).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        documents[p.doc_id][p.start] = ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for number, text in enumerate(texts):
        found = [i for _, ids in sorted(documents[number].items()) for i in ids]
        assert found == [*encoder(byte_tokens).encode(text).tolist(), 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_and_files_of_nothing(docs_of, byte_tokens, word_tokens, tmp_path):
    none = docs_of(["x"]).where("false")
    assert pack_documents(none, byte_tokens, 1).count() == 0
    index = write_token_files(none, word_tokens, 1, str(tmp_path))
    assert read_token_files(index, str(tmp_path)).count() == 0


def test_token_files_give_back_every_document(docs_of, corpus, word_tokens, tmp_path):
    texts = ODD + ["river stone cloud " * 40_000, "after the long one"]
    docs = docs_of(texts)
    docs = docs.union(corpus.createDataFrame([(None, "no id", "x", 1, 2)], docs.schema))
    rows = read_token_files(write_token_files(docs, word_tokens, 1, str(tmp_path)), str(tmp_path)).collect()
    assert any(row.n_tokens > 0.2 * BATCH for row in rows)
    start = 0
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        text = "no id" if row.doc_id is None else texts[row.doc_id]
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == [*encoder(word_tokens).encode(text).tolist(), 1]
        start += row.n_tokens


def test_byte_bpe_round_trip(docs_of, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ODD + ["ab  cd \n ef " * 9000]
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs_of(texts), ranks), ranks).collect()
    whole = byte_bpe.encoding(ranks).encode_ordinary
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == whole(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("before", ["", "a\x1c", "word "])
@pytest.mark.parametrize("after", ["", "b", " \x1cb", "\n"])
def test_byte_bpe_of_long_white_space(before, after, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = byte_bpe.encoding(ranks)
    for run in (" " * 60_001, "\n" * 60_001, " \t\n　" * 15_001):
        text = before + run + after + " end"
        assert byte_bpe.encode_text(ranks, text) == whole.encode_ordinary(text)
    # The library itself fails on runs as long as this.
    text = before + " \n" * 1_000_000 + after
    assert whole.decode(byte_bpe.encode_text(ranks, text)) == text
