"""Repeated passages, near-duplicates and benchmark copies against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from watershed.llm import decontaminate, simhash, substring_dedup


def invented(rng, n):
    """Invented words, for texts that share passages only where a test says so."""
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(n)]


def passages(rows, k):
    """Words, removed words and digest by comparing every window."""
    words, first, out = {i: (t or "").encode().split() for i, t in rows}, {}, {}
    for i in sorted(words):
        for j in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][j : j + k]), i)
    for i, own in words.items():
        gone = [False] * len(own)
        for j in range(len(own) - k + 1):
            if first[tuple(own[j : j + k])] < i:
                gone[j : j + k] = [True] * k
        left = b" ".join(w for w, g in zip(own, gone) if not g)
        out[i] = (len(own), sum(gone), hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("block", [2048, 7])
def test_passages_of_earlier_documents_are_cut(documents, odd_texts, block):
    rng = random.Random(4)
    shared = [invented(rng, 30) for _ in range(4)]
    texts = list(odd_texts)
    for i in range(60):
        own = invented(rng, rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            part, at = rng.choice(shared), rng.randint(0, len(own))
            own[at:at] = part[rng.randint(0, 10) : rng.randint(15, 30)]
        texts.append(rng.choice([" ", "\n", "  "]).join(own))
    rows = [(i * 3, x) for i, x in enumerate(texts)]
    found = substring_dedup.remove_repeated_passages(documents(rows).repartition(3), block=block).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == passages(rows, 13)
    assert all(r.text == dict(rows)[r.doc_id] for r in found if not r.n_removed)


def test_windows_are_compared_by_their_words():
    words, others = b"a b c d e f g".split(), b"x a b c d Z f g".split()
    at = np.array([0, 1, 2, 3, 4, 5])
    found = substring_dedup.same_words(words, at, others, at + 1, 2)
    assert found.tolist() == [True, True, True, False, False, True]
    assert substring_dedup.same_words(words, at[:0], others, at[:0], 2).tolist() == []


@pytest.mark.parametrize("block", [2048, 7])
def test_equal_hashes_of_different_words_remove_nothing(documents, monkeypatch, block):
    class Colliding(substring_dedup._Edges):
        """Edges with hashes of four bits, so that different windows share them."""

        def __init__(self, table, window):
            super().__init__(table, window)
            self.hash = self.hash >> np.uint64(60) << np.uint64(60)

    monkeypatch.setattr(substring_dedup, "_Edges", Colliding)
    rng = random.Random(5)
    rows = [(i, " ".join(f"{w}{i}" for w in invented(rng, 40))) for i in range(40)]
    found = substring_dedup.remove_repeated_passages(documents(rows), block=block).collect()
    assert len(found) == 40 and all(r.n_removed == 0 for r in found)


def test_no_documents_have_no_passages(documents):
    assert substring_dedup.remove_repeated_passages(documents([])).count() == 0
    assert simhash.near_duplicates(documents([])).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The same words, the SAME words and é more".split(" ")
    lowered = [w.lower() if w.isascii() else w for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words)) == want
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(6)
    left = [rng.getrandbits(64) for _ in range(3000)]
    right = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for x in left]
    keys, owner = simhash.fingerprint_keys(np.array(left + right, np.uint64))
    by_owner = {}
    for key, i in zip(keys.tolist(), owner.tolist()):
        by_owner.setdefault(i, set()).add(key)
    assert all(by_owner[i] & by_owner[i + len(left)] for i in range(len(left)))


def test_links_join_what_all_pairs_would(spark):
    # A dense cluster larger than a small bucket, a chain, and strangers.
    rng = random.Random(7)
    centre, chain = rng.getrandbits(63), [rng.getrandbits(63)]
    prints = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(300)}
    for _ in range(10):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(63), 4)))
    prints = sorted(prints | set(chain) | {rng.getrandbits(63) for _ in range(200)})
    links = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in prints], "fingerprint long")).collect()

    def groups(pairs):
        head = {x: x for x in prints}

        def find(x):
            while head[x] != x:
                x = head[x]
            return x

        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            head[b] = a
        return {x: find(x) for x in prints}

    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert groups(links) == groups(near)


def test_groups_of_documents(documents, odd_texts):
    text = " ".join(invented(random.Random(8), 400))
    rows = [*enumerate(odd_texts), (50, text), (40, text.upper()), (60, text + " end")]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    assert len(found) == len(rows)
    assert found[50].component_id == found[40].component_id == 40
    assert [found[i].component_id for i in range(4)] == [0] * 4 and found[0].fingerprint == "0" * 16
    assert found[5].component_id == 4


def plain_distance(item, text):
    """Edit distance to the best stretch of a text, cell by cell."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_bit_parallel_distance():
    rng = random.Random(9)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (70, 90))
        assert decontaminate.edit_distance_within(item, text) == plain_distance(item, text)


def test_benchmark_items_are_found_with_edits(spark, documents, odd_texts):
    rng = random.Random(10)
    items = [" ".join(invented(rng, 40)) for _ in range(5)]
    changed = items[1][:30] + "X" + items[1][31:90] + items[1][92:]
    rows = [*enumerate(odd_texts), (100, "before\n" + items[0].replace(" ", "\n").upper() + " after"), (101, changed),
            (102, items[2][:60]), (103, " ".join([items[3], items[4], items[3]]))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "one")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(rows), benchmark)
    assert {tuple(r) for r in found.collect()} == {(100, 0, 0), (101, 1, 3), (103, 3, 0), (103, 4, 0), (4, 9, 0), (5, 9, 0)}
    kept = decontaminate.remove_contaminated(documents(rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {*range(len(odd_texts)), 102} - {4, 5}


def test_short_benchmark_items_are_found_as_whole_words(spark, documents):
    texts = ["What is 2+2?", "so: what  IS 2+2? Four", "what is 2+2?x", "somewhat is 2+2?", "what is 2+3?", "art", "party, art.", "party"]
    benchmark = spark.createDataFrame([(1, "what is 2+2?"), (2, "art")], "item_id long, text string")
    found = decontaminate.find_benchmark_items(documents(list(enumerate(texts))), benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 1, 0), (1, 1, 0), (5, 2, 0), (6, 2, 0)}


def test_columns_named_like_those_added_pass_through(spark, documents):
    text = " ".join(invented(random.Random(11), 60))
    docs = documents([(1, text), (2, text), (3, "short")]).withColumns({x: F.lit(7) for x in ("_block", "_range", "_id", "_hit", "item_id")})
    benchmark = spark.createDataFrame([(1, "short")], "item_id long, text string")
    assert decontaminate.remove_contaminated(docs, benchmark).columns == docs.columns
    for block in (2048, 1):
        rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, block=block).collect()}
        assert {i: r.n_removed for i, r in rows.items()} == {1: 0, 2: 60, 3: 0} and {r["_block"] for r in rows.values()} == {7}


def test_no_documents_hold_no_items(spark, documents):
    benchmark = spark.createDataFrame([(1, "an item")], "item_id long, text string")
    assert decontaminate.remove_contaminated(documents([]), benchmark).count() == 0
    docs = documents([(1, "an item")])
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == 1
