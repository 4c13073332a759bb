"""Aligned tokens against comparing the byte ranges of all pairs of tokens."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watershed.llm.token_alignment import Aligner, align_tokens, with_link_support
from watershed.llm.tokens import BYTE_OF, tokenizer_path

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_ranges():
    """Groups and links of a text from the byte range of every token."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True

    def ranges(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(spell(i))))
        return out, b"".join(map(spell, ids))

    def spell_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], "", []
        left, a_text = ranges(a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(BYTE_OF[c] for c in a.id_to_token(i)))
        right, b_text = ranges(b.encode(text), spell_b)
        if not a_text == b_text == (" " + text).encode():
            return [], "", []
        cuts = sorted({x[2] for x in left} & {x[2] for x in right})
        groups = [[[str(i) for i, begin, end in side if low <= begin and end <= high] for side in (left, right)]
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, a0, a1 in left for j, b0, b1 in right if a0 < b1 and b0 < a1]
        return groups, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups), links

    return align


def test_any_text_is_aligned_as_a_whole_one(by_ranges, odd_texts):
    # Invented strings of pieces that are hard to cut.
    rng = random.Random(9)
    parts = ["the", " ", " ", "  ", "\n", "'", "re", "ing", "é", "你", "12", "3", "!", "<|endoftext|>", "<s>", "😀", "\t", "İ", "ß",
             "▁", "\xa0", "tokenization", "Übergang", "<0x41>", "\x85", "\x1c", "́", "-", "ſ"]
    aligner = Aligner(*PATHS)
    plain = ["the", "ing", " of", " and", ", ", "\n", "'s ", "'", "é", " Übergang", "12", "!!", "%%%", " (x)", "-", "_"]
    texts = [x for x in odd_texts if x and len(x) < 100]
    texts += ["".join(rng.choices(x, k=rng.randint(1, 30))) for x in (parts, plain) for _ in range(1500)]
    for text, found in zip(texts, aligner.documents(texts)):
        groups, written, links = by_ranges(text)
        found = found or (0, 0, 0, "", b"")
        assert found[2:4] == (len(groups), written), text
        assert len(found[4]) == 8 * len(links), text


def test_documents_and_how_common_their_links_are(spark, documents, odd_texts, by_ranges, tmp_path):
    texts = [x if x is None or len(x) < 200 else x[:150] for x in odd_texts]
    texts += ["the tokenization of unbelievable words", "tokenization tokenization", "unbelievable tokenizations of the end"]
    docs = documents(list(enumerate(texts))).withColumns({"row": F.lit("x"), "links": F.lit(1), "n": F.lit(2)})
    align_tokens(docs, *PATHS).withColumn("row", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "aligned"))
    want = [by_ranges(x) for x in texts]
    counts = Counter(x for _, _, links in want for x in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    for limit in (0, 10**6):
        rows = with_link_support(spark.read.parquet(str(tmp_path / "aligned")), broadcast_links=limit).collect()
        assert len(rows) == len(texts)
        for r in rows:
            groups, written, links = want[r.doc_id]
            assert (r.n_groups, r.groups, r.n_links) == (len(groups), written, len(links))
            assert (r.n_a, r.n_b) == tuple(sum(len(x[side]) for x in groups) for side in (0, 1))
            assert {(x.link >> 32, x.link & (1 << 32) - 1): x.times for x in r.links} == Counter(links)
            assert r.count_sum == sum(counts[x] for x in links)
            assert r.n_best == sum(counts[x] == most[x[0]] for x in links)


def test_empty_table(documents):
    aligned = align_tokens(documents([]), *PATHS).withColumn("row", F.monotonically_increasing_id())
    assert with_link_support(aligned).count() == 0
