"""Long pieces are encoded in windows; the library tiktoken gives the expected ids."""

import random

import numpy as np
import pytest
import tiktoken

from calltone.llm import bpe_tables, tokens


@pytest.fixture(scope="module")
def ranks():
    with open(tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("ranks", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.parse_ranks(ranks),
                             special_tokens={}).encode_ordinary


LETTERS = ["etaoinshr", "abcdefghijklmnopqrstuvwxyz", "ab", "a", "的一是在不了有和人", "哈", "กขคงจฉ", "=-"]


def test_words_around_and_beyond_the_window(ranks, expected):
    draw = random.Random(5)
    words = ["".join(draw.choices(letters, k=size)) for letters in LETTERS for size in (64, 65, 192, 193, 289, 1500)]
    pieces = words + ["abc" * 700, "ha" * 501, "x" + "哈" * 400, " " * 699]
    tables = bpe_tables.TokenTables(ranks)
    found = tables.encode([piece.encode() for piece in pieces])
    for piece, ids in zip(pieces, found):
        assert np.frombuffer(ids, "<u4").tolist() == expected(piece), piece[:20]
    assert tables.decode(found) == [piece.encode() for piece in pieces]


def test_a_word_of_100_000_letters(ranks, expected):
    word = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    [ids] = bpe_tables.TokenTables(ranks).encode([word.encode()])
    assert np.frombuffer(ids, "<u4").tolist() == expected(word)


def test_pieces_are_forgotten_when_there_are_too_many(ranks, monkeypatch):
    monkeypatch.setattr(bpe_tables, "KEPT_PIECES", 2)
    tables = bpe_tables.TokenTables(ranks)
    tables.learn({"one", "two", "three"})
    tables.learn({"four", "one"})
    assert set(tables.ids_of) == set(tables.bytes_of) == {"four", "one"}
    tables.learn(set())
