"""Packing tokenized documents into training sequences of one length.

Documents are dealt into random groups, and each group is packed by
first-fit decreasing: the longest remainder goes first, always into the
first sequence that still has room. A tournament tree over the free room
of the sequences finds that one in logarithmic time. What room is left is
closed by cutting documents of the emptiest sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.tokens import MAX_PIECES, piece_encoder, tokenizer_path
from watershed.session import read_raw

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE = 4096
#: Documents in a group, on average.
GROUP = 2048
#: Encoded pieces that a worker keeps; it holds them through the jobs that follow.
KEPT_PIECES = 150_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

#: A run of a document's tokens: index of the document, first token, length.
Piece = tuple[int, int, int]


class FirstFit:
    """Finds the first bin with enough room through a tournament of capacities."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            node += room[node] < size
        room[node] -= size
        placed = node - self.leaves
        while node := node // 2:
            room[node] = max(room[2 * node], room[2 * node + 1])
        return placed


def _close(open_bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill bins with pieces cut from the emptiest ones.

    The last bin that stays open is split into bins whose sizes are powers
    of two, which need no padding.
    """
    size = lambda pieces: sum(x[2] for x in pieces)
    queue = sorted(open_bins, key=size)
    spare: list[Piece] = []
    closed = []
    while queue:
        target = queue.pop()
        room = capacity - size(target)
        while room and (spare or queue):
            if not spare:
                spare = queue.pop(0)
                continue
            doc, start, length = spare.pop()
            taken = min(room, length)
            target.append((doc, start, taken))
            if taken < length:
                spare.append((doc, start + taken, length - taken))
            room -= taken
        closed.append(target)
    while spare:
        closed.append([])
        for doc, start, length in spare[::-1]:
            closed[-1].append((doc, start, length))
        spare = []
    last = [x for x in closed if size(x) < capacity]
    done = [x for x in closed if size(x) == capacity]
    for pieces in last:
        left = size(pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            done.append([])
            while room:
                doc, start, length = pieces.pop()
                taken = min(room, length)
                done[-1].append((doc, start, taken))
                if taken < length:
                    pieces.append((doc, start + taken, length - taken))
                room -= taken
    return done


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of pieces that hold documents of these lengths exactly once."""
    full = [[(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = sorted(((n % capacity, i) for i, n in enumerate(lengths) if n % capacity), reverse=True)
    tree, bins = FirstFit(len(rest), capacity), [[] for _ in rest]
    for size, i in rest:
        bins[tree.place(size)].append((i, lengths[i] - size, size))
    room = [capacity - sum(x[2] for x in b) for b in bins]
    return full + [b for b, r in zip(bins, room) if b and not r] + _close([b for b, r in zip(bins, room) if b and r], capacity)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, kept: int = MAX_PIECES) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids and the end id, as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives the end id alone. Each worker
    remembers up to about ``kept`` encoded pieces, which changes no id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, kept)
        for batch in batches:
            for some in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
                ids = [x + end for x in encoder.encode([x or "" for x in some.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE,
                   group: int = GROUP) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    Every token, with the end id after each document, lies in one piece.
    ``offset`` runs without gaps from 0 in every ``sequence_id``. Groups are
    dealt by a hash of ``doc_id``, so neither a hot source nor many copies
    change their size; memory follows ``group`` documents. No documents
    give no rows.
    """
    groups = max(1, -(-docs.count() // group))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        docs_in = table.column("doc_id").to_pylist()
        rows = []
        for number, pieces in enumerate(pack_lengths([len(x) // 4 for x in ids], capacity)):
            offset = 0
            for i, start, length in pieces:
                crc = zlib.crc32(memoryview(ids[i])[4 * start : 4 * (start + length)])
                rows.append((docs_in[i], start, length, crc, len(ids[i]) // 4, (key[0].as_py() << 32) + number, offset))
                offset += length
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    ids = token_ids(docs, tokenizer, end_id, KEPT_PIECES)
    dealt = ids.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(pack, PIECES)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_raw(spark, data_dir, "documents"), tokenizer_path(TOKENIZER))
