"""Which tokens of two tokenizers cover the same text.

Distilling a model into one with another vocabulary needs to know which
tokens stand for the same stretch. Two dictionaries lead from the byte
offsets where tokens end to the tokens; offsets in both are cuts that both
tokenizers make, and between neighbouring cuts lies a group of tokens for the
same bytes. Within a group, tokens that overlap are linked. How many
documents of the corpus hold a link tells chance from correspondence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watershed.llm.tokens import BYTE_OF, WORD, byte_letters, tokenizer_path
from watershed.session import new_run_dir, read_raw

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Different links that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_LINKS = 2_000_000
#: Characters of aligned words that a worker keeps, about.
KEPT_CHARS = 6_000_000
#: Everything but printable ASCII, line feeds and accented Latin letters.
_OTHER = re.compile("[^\n -~¡-įı-ɏ]")
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<link: long, times: int>>"

#: Numbers of a-tokens, b-tokens and groups; the groups as text; the links as 64-bit numbers.
Aligned = tuple[int, int, int, str, bytes]


def shared_cuts(a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """How many a-tokens and b-tokens lie before each offset where both end a token."""
    after_a = {end: i for i, end in enumerate(accumulate(a_sizes), 1)}
    after_b = {end: i for i, end in enumerate(accumulate(b_sizes), 1)}
    return [(after_a[end], after_b[end]) for end in sorted(after_a.keys() & after_b.keys())]


def overlapping(a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of tokens of one group whose bytes overlap."""
    i = j = 0
    a_end, b_end = a_sizes[0], b_sizes[0]
    while True:
        yield i, j
        if a_end == b_end:
            return
        if a_end < b_end:
            i += 1
            a_end += a_sizes[i]
        else:
            j += 1
            b_end += b_sizes[j]


class Aligner:
    """Aligns a byte-level vocabulary (a) with a SentencePiece model (b), which puts a space before a text."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.a_model = self.a.model
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = {i: bytes(BYTE_OF[c] for c in x) for x, i in self.a.get_vocab(False).items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.first = len(self.b.encode("a"))
        # Words can be encoded alone if no piece spans two of them, or letters and what is no letter.
        bare = [self.b.id_to_piece(i).lstrip("▁") for i in range(len(self.b_bytes)) if not self.b.is_byte(i) and not self.b.is_control(i)]
        self.cuts = not any("▁" in x or "\n" in x or any(c.isalpha() != d.isalpha() for c, d in zip(x, x[1:]))
                            for x in bare if x != "<unk>")
        self.words: dict[str, Aligned | None] = {}
        self.parts: dict[str, Aligned | None] = {}
        self.kept = 0

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, spaced: str, a: list[int], b: list[int]) -> Aligned | None:
        """Align the ids of a text, or None where they do not spell it."""
        a_bytes, b_bytes = [self.a_bytes.get(i, b"") for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            return None
        a_sizes, b_sizes = [*map(len, a_bytes)], [*map(len, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for next_i, next_j in shared_cuts(a_sizes, b_sizes):
            if next_i - i == next_j - j == 1:
                groups.append(f"{a[i]}|{b[j]}")
                links.append(a[i] << 32 | b[j])
            else:
                groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
                links += [a[i + x] << 32 | b[j + y] for x, y in overlapping(a_sizes[i:next_i], b_sizes[j:next_j])]
            i, j = next_i, next_j
        return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()

    def _whole(self, text: str) -> Aligned | None:
        return self.align(" " + text, self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text))

    def _learn(self, words: set[str]) -> None:
        """Align new words; a word of letters and the marks after it are aligned apart, as more words share them."""
        cut, new = {}, {}
        for word in words:
            found = WORD.fullmatch(word)
            cut[word] = (" " + found[1], found[2]) if found and found[2] else (word if word[0] == "\n" else " " + word,)
            for part in cut[word]:
                if part not in self.parts:
                    new[part] = bool(found)
        # Only a part with a space before it is encoded as a text; the others follow a letter.
        b = self.b.encode([x[1:] if x[0] == " " else "a" + x for x in new], num_threads=1)
        for (part, simple), ids in zip(new.items(), b):
            a = [x.id for x in self.a_model.tokenize(byte_letters(part))] if simple else self.a.encode(part, add_special_tokens=False).ids
            self.parts[part] = self.align(part, a, ids if part[0] == " " else ids[self.first :])
        for word, parts in cut.items():
            self.words[word] = _joined([self.parts[x] for x in parts])
            self.kept += len(word)

    def documents(self, texts: list[str | None]) -> list[Aligned | None]:
        """Align whole texts, each with a space before it.

        Neither tokenizer joins a word with what follows it, so each word
        is aligned once and remembered.
        """
        if self.kept > KEPT_CHARS:
            self.words.clear()
            self.parts.clear()
            self.kept = 0
        cut = [x.replace("\n", " \n").split(" ") if x and self.cuts and _has_plain_words(x) else None for x in texts]
        self._learn(set().union(*filter(None, cut)).difference(self.words))
        return [_joined([*map(self.words.__getitem__, c)]) if c else self._whole(x) if x else None for x, c in zip(texts, cut)]


def _has_plain_words(text: str) -> bool:
    """Whether the text is made of printable Latin words with one space or line feed between them."""
    return not (_OTHER.search(text) or "  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or text[0] in " \n" or text[-1] in " \n")


def _joined(parts: list[Aligned | None]) -> Aligned | None:
    """What stands in a row, as one; nothing if a part has no tokens."""
    if len(parts) == 1 or None in parts:
        return None if None in parts else parts[0]
    n_a, n_b, n_groups, groups, links = zip(*parts)
    return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id`` and the aligned tokens of every document's whole text.

    ``groups`` lists the groups in order, as ``a1,a2|b1;a3|b2,b3`` with the
    ids of both vocabularies. ``links`` has every pair of ids that overlap
    (``link``: the a-id times 2^32 plus the b-id) and how often (``times``).
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count them. Special
    strings in a text are ordinary text. A null or empty text, and one that
    the tokens do not spell byte by byte, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = [x or (0, 0, 0, "", b"") for x in aligner.documents(some.column("text").to_pylist())]
                n_a, n_b, n_groups, groups, links = zip(*found)
                unique = [np.unique(np.frombuffer(x, "<i8"), return_counts=True) for x in links]
                offsets = np.cumsum([0, *(len(x) for x, _ in unique)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([x for x, _ in unique])), pa.array(np.concatenate([n for _, n in unique]).astype(np.int32))],
                    ["link", "times"])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, [len(x) // 8 for x in links])),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(offsets), pairs)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"doc_id long, {_ALIGNED}")


def link_counts(links: DataFrame) -> DataFrame:
    """``link``, how many documents hold it (``n``), and whether no other link of its a-id is in more (``best``)."""
    counts = links.groupBy("link").agg(F.count("*").alias("n"))
    of_a = Window.partitionBy(F.shiftright("link", 32))
    return counts.select("link", "n", (F.col("n") == F.max("n").over(of_a)).alias("best"))


def with_link_support(aligned: DataFrame, broadcast_links: int = BROADCAST_LINKS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, which have to be stored and have a unique ``row``.

    ``count_sum`` adds up, over the links of a document, in how many
    documents of the corpus each is held; ``n_best`` counts those links that
    are their a-id's most common, ties included. The counts go to every
    executor while they are few, and through a shuffle when they are not.
    """
    spark = aligned.sparkSession
    links = aligned.select("row", F.inline("links"))
    path = f"{new_run_dir(spark, 'token_alignment')}/links"
    link_counts(links).write.parquet(path)
    counts = spark.read.parquet(path)
    if counts.count() <= broadcast_links:
        counts = F.broadcast(counts)
    support = links.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = {x: F.coalesce(x, F.lit(0).cast("long")) for x in ("n_best", "count_sum")}
    return aligned.drop("n_best", "count_sum").join(support, "row", "left").withColumns(zero)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all documents and describe each one's groups and links."""
    aligned = align_tokens(read_raw(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{new_run_dir(spark, 'token_alignment')}/documents"
    aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups").write.parquet(
        path, compression="zstd")
    return with_link_support(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
