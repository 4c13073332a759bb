"""Packing whole documents: every token once, and as few sequences as an exhaustive search finds."""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watershed.llm.bin_completion import best_fit, least_waste, pack_sizes, pack_whole_documents
from watershed.llm.tokens import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")


def fewest_bins(sizes, capacity):
    """By trying every subset as what the bins before hold."""

    @lru_cache(None)
    def best(taken):
        """Fewest full bins and least room used in the one being filled."""
        if not taken:
            return 0, capacity
        options = []
        for i, size in enumerate(sizes):
            if taken >> i & 1:
                bins, used = best(taken ^ 1 << i)
                options.append((bins, used + size) if used + size <= capacity else (bins + 1, size))
        return min(options)

    return best((1 << len(sizes)) - 1)[0]


def test_as_few_bins_as_trying_all():
    rng, saved = random.Random(4), 0
    for _ in range(150):
        capacity = rng.choice([20, 50, 100])
        sizes = [rng.randint(capacity // 8, capacity * 2 // 3) for _ in range(rng.randint(1, 12))]
        bins, want = pack_sizes(sizes, capacity), fewest_bins(tuple(sizes), capacity)
        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= capacity
        ordered = sorted(sizes, reverse=True)
        assert -(-(sum(sizes) + least_waste(ordered, capacity)) // capacity) <= want == len(bins)
        saved += len(best_fit(ordered, capacity)) - want
    assert saved > 0  # best fit alone needs more


def test_search_stops_when_its_steps_run_out():
    sizes = [random.Random(8).randint(150, 500) for _ in range(60)]
    bins = pack_sizes(sizes, 1000, steps=5)
    assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 1000


def check_whole_packing(rows, ids, capacity):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(i, i * capacity) for i in range(len(pieces))]
        assert [r.length for r in pieces[:-1]] == [capacity] * (len(pieces) - 1)
        assert sum(r.length for r in pieces) == len(ids[doc])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity


def test_every_token_lies_in_one_piece(documents, odd_texts):
    texts = odd_texts + [f"text {i} " * (i % 97) for i in range(300)]
    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: tokenizer.encode(x or "", add_special_tokens=False).ids + [1] for i, x in enumerate(texts)}
    docs = documents(list(enumerate(texts))).withColumns({"row": F.lit("x"), "length": F.lit(1), "part": F.lit(None)})
    for group in (100, 10**6):
        rows = pack_whole_documents(docs, PATH, capacity=256, group=group).collect()
        check_whole_packing(rows, ids, 256)
    total = sum(map(len, ids.values()))
    assert len({r.sequence_id for r in rows}) == -(-total // 256)


def test_repeated_ids_and_an_empty_table(documents):
    rows = pack_whole_documents(documents([(7, "the same words")] * 40 + [(None, "no id")]), PATH, capacity=16).collect()
    assert len(rows) == 41 and {r.length for r in rows if r.doc_id == 7} == {4}
    assert len({r.sequence_id for r in rows}) == 11
    assert pack_whole_documents(documents([]), PATH).count() == 0
