"""Operators at sizes beyond the ordinary. All texts here are made up."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from mrrkit.llm import byte_pairs, sharding
from mrrkit.llm.main_text import extract_main_text


def test_draws_add_up_beyond_a_billion_rows():
    sizes = [10**9, 0, 3, 2 * 10**9, *[10**8] * 20]
    matrix = sharding.communication_matrix(sizes, 24, seed=1)
    assert matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


@pytest.mark.parametrize("limit", [10**9, 1])
def test_draws_are_distributed_as_in_a_plain_shuffle(monkeypatch, limit):
    monkeypatch.setattr(sharding, "NUMPY_ROWS", limit)
    sizes, runs = [6, 3, 5], 4000
    drawn = Counter(tuple(sharding.communication_matrix(sizes, 2, seed)[:, 0].tolist()) for seed in range(runs))
    for a in range(7):
        for b in range(4):
            c = 7 - a - b
            chance = math.comb(6, a) * math.comb(3, b) * math.comb(5, c) / math.comb(14, 7) if 0 <= c <= 5 else 0
            assert abs(drawn[a, b, c] - runs * chance) <= 5 * math.sqrt(runs * chance) + 1e-9


def test_broken_and_deep_pages_take_seconds():
    story = "<p>" + "A long story, told well. " * 20 + "</p>"
    pages = ["<a " * 350_000, '<a "' * 250_000 + ">", "<div>" * 10_000 + story + "</div>" * 10_000, "<div class=sidebar><p>text, text" * 30_000, "<!" * 500_000, "<ul><li>words" * 50_000]
    begun = time.monotonic()
    texts = [extract_main_text(page) for page in pages]
    assert time.monotonic() - begun < 30
    assert texts[2] == ("A long story, told well. " * 20).strip()


def test_texts_without_spaces_do_not_fill_the_memory(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 50_000)
    tokenizer = byte_pairs.BytePairTokenizer(byte_pairs.tokenizer_source())
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(500)) + " ".join(str(rng.random()) for _ in range(20))
        assert tokenizer.decode(tokenizer.encode(text)) == text
        assert sum(len(k) + len(v) for k, v in tokenizer._ids.items()) < 50_000 + 1000
