"""Packing and the token store give back every id of every text."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from saleswright.llm.key_index import KeyIndex, key_hashes
from saleswright.llm.packing import pack_documents, piece_lengths
from saleswright.llm.subwords import SubwordEncoder, read_definition
from saleswright.llm.token_store import read_documents, write_store


def _encoded(vocabulary, text, end):
    ids = Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_an_encoder_remembers_no_more_words_than_told(vocabulary):
    words = SubwordEncoder(read_definition(vocabulary), remembered=10)
    for i in range(30):
        text = f"the {i}th word of {i * i} others"
        assert words.encode(text) == _encoded(vocabulary, text, 1)[:-4]
        assert len(words.known) <= 10


def test_punctuation_after_a_word_does_not_encode_it_again(vocabulary):
    words = SubwordEncoder(read_definition(vocabulary))
    words.encode("Frolicking , . \u00e9tude")
    words.tokenizer = None
    for text in ("Frolicking, \u00e9tude.", "Frolicking. Frolicking"):
        assert words.encode(text) == _encoded(vocabulary, text, 1)[:-4]


def test_letters_and_punctuation_in_any_order_keep_their_ids(vocabulary):
    # Made-up text with letters that change under normalization.
    text = "a's a.'s don't. foo<|endoftext|>. <|ENDOFTEXT|> e\u0301. \u00e9.,x =\u0338 \u0130. \u0149. \u01c5! 'tis x\x01, ..a... b.c, \u00bd."
    words = SubwordEncoder(read_definition(vocabulary))
    assert words.encode(text) == _encoded(vocabulary, text, 1)[:-4]


def test_piece_lengths_add_up_in_few_pieces():
    cuts = piece_lengths(2048)
    assert all(sum(pieces) == length for length, pieces in enumerate(cuts))
    assert max(map(len, cuts)) <= 5


def test_packing_is_a_round_trip_without_gaps(table, odd_rows, vocabulary):
    pieces = pack_documents(table(odd_rows).repartition(3), vocabulary).collect()
    sequences, whole = defaultdict(list), defaultdict(bytes)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    for members in sequences.values():
        members.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in members])
        assert [p.offset for p in members] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and (2048 - ends[-1] <= 8 or ends[-1] & (ends[-1] - 1) == 0)
    for p in sorted((p for p in pieces if p.doc_id not in (None, 3)), key=lambda p: p.start):
        assert len(whole[p.doc_id]) == 4 * p.start
        whole[p.doc_id] += p.ids
    assert whole == {i: _encoded(vocabulary, t, 1) for i, t, _ in odd_rows if i not in (None, 3)}


def test_store_reads_back_by_key(spark, table, odd_rows, vocabulary, scratch):
    keys = write_store(table(odd_rows), scratch, vocabulary)
    found = sorted(read_documents(keys, scratch).collect(), key=lambda r: r.start)
    expected = sorted(((i is not None, i or 0), _encoded(vocabulary, t, 2)) for i, t, _ in odd_rows)
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.ids) for r in found) == expected
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in read_documents(keys.where("doc_id = 7"), scratch).collect()] == [7]


@pytest.mark.parametrize("rows", [[]])
def test_empty_tables(table, rows, vocabulary, scratch):
    assert pack_documents(table(rows), vocabulary).count() == 0
    assert read_documents(write_store(table(rows), scratch, vocabulary), scratch).count() == 0


def test_index_is_minimal_and_knows_its_keys():
    keys = np.random.default_rng(1).permutation(50_000)
    hashes = key_hashes(keys, np.zeros_like(keys))
    index = KeyIndex.from_bytes(KeyIndex.build(hashes, {"key": keys}).to_bytes())
    assert sorted(index.number(hashes)) == list(range(len(keys)))
    known, values = index.look_up(hashes)
    assert known.all() and (values["key"] == keys).all()
    assert not index.look_up(key_hashes(keys + 10**6, np.zeros_like(keys)))[0].any()
