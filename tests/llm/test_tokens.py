"""Tokens: exact ids, counts at every prefix, files that read back, full sequences."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from watershed.llm import packing, token_counts, token_files, tokens
from watershed.llm.tokens import PieceEncoder, tokenizer_path


def library_ids(name, texts, end=None):
    """Ids straight from the library, for comparison."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tail = [] if end is None else [end]
    return [tokenizer.encode(x or "", add_special_tokens=False).ids + tail for x in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name, odd_texts):
    texts = [x or "" for x in odd_texts]
    got = [np.frombuffer(x, "<u4").tolist() for x in PieceEncoder(tokenizer_path(name)).encode(texts)]
    assert got == library_ids(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_do_not_depend_on_what_is_remembered(name, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé'.,", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(300)]
    texts += ["", " ", "\n", "a", "a  b", "<|endoftext|> a"]
    monkeypatch.setattr(tokens, "TOGETHER", 500)
    encoder = PieceEncoder(tokenizer_path(name), kept=50)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == library_ids(name, texts)


def test_encoding_makes_no_object_for_each_word():
    text = "some words again and again " * 100_000 + "end"
    encoder = PieceEncoder(tokenizer_path("byte_bpe_50k.json"))
    encoder.encode([text[:200]])
    tracemalloc.start()
    try:
        encoder.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * len(text)


def test_counts_at_every_prefix_match_encoding_each_prefix():
    # Invented strings of pieces that are hard to cut.
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "'", "re", "ing", "é", "你", "1", "23", "!", "<|endoftext|>", "😀", "\t", "ll", "\r", "\xa0"]
    counter = token_counts.PrefixCounter(tokenizer_path("byte_bpe_50k.json"))
    for _ in range(80):
        text = "".join(rng.choice(parts) for _ in range(20))
        counts = np.cumsum(np.frombuffer(counter.deltas(text), np.int8)).tolist()
        assert counts == [len(x) for x in library_ids("byte_bpe_50k.json", [text[: i + 1] for i in range(len(text))])]


def test_budget_is_answered_from_stored_counts(documents, odd_texts):
    docs = documents(list(enumerate(odd_texts)))
    counted = token_counts.prefix_token_counts(docs, tokenizer_path("byte_bpe_50k.json"))
    rows = token_counts.fit_to_budget(counted, 5).collect()
    assert len(rows) == len(odd_texts)
    want = [len(x) for x in library_ids("byte_bpe_50k.json", odd_texts)]
    for r in rows:
        assert r.n_tokens == want[r.doc_id]
        text = odd_texts[r.doc_id] or ""
        cut = library_ids("byte_bpe_50k.json", [text[: r.fitting_chars], text[: r.fitting_chars + 1]])
        assert len(cut[0]) <= 5 and (r.fitting_chars == len(text) or len(cut[1]) > 5)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << i for i in range(30)])
    for longest in (5, 8, 16):
        lengths = token_files.code_lengths(counts, longest)
        assert lengths.max() <= longest and sum(2.0 ** -int(x) for x in lengths) == 1.0
    assert token_files.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 16).tolist() == [4, 4, 3, 3, 3, 1]


def test_token_files_read_back_in_order(spark, documents, odd_texts, tmp_path):
    rows = [(i * 7, x) for i, x in enumerate(odd_texts)]
    random.Random(1).shuffle(rows)
    ids = packing.token_ids(documents(rows).repartition(5), tokenizer_path("byte_bpe_50k.json"), 0)
    token_files.write_token_files(ids, str(tmp_path / "files"))
    want, start = dict(zip((x * 7 for x in range(len(rows))), library_ids("byte_bpe_50k.json", odd_texts, 0))), 0
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    assert got == want
    for r in sorted(token_files.document_starts(spark, str(tmp_path / "files")).collect()):
        assert r.start == start
        start += len(want[r.doc_id])


def test_empty_tables(spark, documents, tmp_path):
    empty, path = documents([]), tokenizer_path("byte_bpe_50k.json")
    assert token_counts.prefix_token_counts(empty, path).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    token_files.write_token_files(packing.token_ids(empty, path, 0), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def check_packing(rows, ids, capacity):
    """Every id lies in one piece; sequences are gapless and full, or a power of two long."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at and r.length > 0
            at += r.length
        assert at == len(ids[doc])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity and at.bit_count() == 1


def test_packing_holds_every_token_once_without_padding(documents, odd_texts):
    texts = odd_texts + [f"text {i} " * (i % 97) for i in range(300)]
    ids = dict(enumerate(library_ids("word_bpe_49k.json", texts, 2)))
    packed = packing.pack_documents(documents(list(enumerate(texts))), tokenizer_path("word_bpe_49k.json"), capacity=256, group=100)
    check_packing(packed.collect(), ids, 256)


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(2)
    tree, plain = packing.FirstFit(50, 100), [100] * 50
    for size in sorted((rng.randint(1, 99) for _ in range(50)), reverse=True):
        first = next(i for i, room in enumerate(plain) if room >= size)
        plain[first] -= size
        assert tree.place(size) == first
