"""Packed sequences restore every document's tokens and waste no place."""

import os
import random

import pytest
from tokenizers import Tokenizer

from encore.llm.packing import binary_lengths, pack


def _rows():
    pick = random.Random(2)
    texts = [" ".join(pick.choice(["the", "straße", "ñandú", "42", "x_y", "don't", "\n", "  ", "日本", "🙂"]) for _ in range(n))
             for n in (1, 3, 50, 700, 5000)]
    return texts + [None, "", " ", "a" * 3000, "<|endoftext|>", "one <|endoftext|>\n<|endoftext|>two <|endoftext", texts[2], "tab\t\nend \n "]


def test_pieces_restore_the_tokens(corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = _rows()
    packed = pack(corpus(rows).repartition(3)).collect()
    for doc_id, text in enumerate(rows):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((p for p in packed if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in pieces for i in p.ids] == expected
        assert [p.length for p in pieces] == binary_lengths(len(expected), 1024)
        assert all(p.doc_tokens == len(expected) and len(p.ids) == p.length for p in pieces)
    assert sorted(p.sequence_id for p in packed) == list(range(len(packed)))
    by_number = [p.length for p in sorted(packed, key=lambda p: p.sequence_id)]
    assert by_number == sorted(by_number)


@pytest.mark.parametrize("gap", [" ", "\t", "\n"])
def test_endless_white_space(corpus, gap):
    text = "one" + gap * 2_000_000 + "two"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = tokenizer.encode(text, add_special_tokens=False).ids + [0]
    pieces = pack(corpus([text, "short"])).filter("doc_id = 0").orderBy("start").collect()
    assert [i for p in pieces for i in p.ids] == expected


def test_lengths_are_distinct_powers_of_two():
    assert binary_lengths(2048 + 5, 1024) == [1024, 1024, 4, 1]
    assert binary_lengths(7, 4) == [4, 2, 1]


def test_rows_without_id_and_empty_table(corpus):
    assert pack(corpus([(None, "a"), (None, "a")]), with_ids=False).count() == 2
    assert pack(corpus([])).count() == 0
    with pytest.raises(ValueError):
        pack(corpus([]), longest=1000)
