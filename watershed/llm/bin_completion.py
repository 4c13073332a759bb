"""Packing whole documents into as few sequences as possible.

Only a document longer than a sequence is cut. Best-fit decreasing gives a
first packing, and the waste that no packing can avoid tells how much better
one could be. Where a sequence may still be saved, branch and bound
completes one sequence after the other around the largest document left: it
tries the fillings that no other filling dominates, the fullest first, and
turns back as soon as more is wasted than a better packing may waste.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.packing import KEPT_PIECES
from watershed.llm.tokens import piece_encoder, tokenizer_path
from watershed.session import new_run_dir, read_raw

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 4096
#: Pieces that are packed together, on average.
GROUP = 16_384
#: Fillings compared for one sequence, and sequences completed in one search; the best packing so far counts then.
FILLINGS, SEARCH = 64, 2_000
#: With fewer documents left than this, the waste they cannot avoid is worked out at every step.
BOUNDED = 128


def least_waste(sizes: list[int], capacity: int) -> int:
    """Room that stays free in any packing of ``sizes``, which are in descending order.

    Beside a large document only small ones fit. Where these are too few for
    all the room beside large ones, the rest of the room is lost.
    """
    waste = spare = 0
    small = len(sizes) - 1
    for i, size in enumerate(sizes):
        if i > small:
            break
        room = capacity - size
        while small > i and sizes[small] <= room:
            spare += sizes[small]
            small -= 1
        waste += max(0, room - spare)
        spare = max(0, spare - room)
    return waste


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, in descending order, into the bin with the least room that is enough."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for size in sizes:
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(size)
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


class Completion:
    """Branch and bound over sequences, each completed around the largest document left."""

    def __init__(self, sizes: list[int], capacity: int, allowed: int):
        self.capacity, self.allowed = capacity, allowed
        self.left: dict[int, int] = defaultdict(int)
        self.sizes, self.count = 0, 0  # bit s of sizes is set if a document of size s is left
        self.put_back(sizes)

    def put_back(self, sizes: list[int]) -> None:
        for size in sizes:
            self.left[size] += 1
            self.sizes |= 1 << size
        self.count += len(sizes)

    def take(self, sizes: list[int]) -> None:
        for size in sizes:
            self.left[size] -= 1
            if not self.left[size]:
                self.sizes ^= 1 << size
        self.count -= len(sizes)

    def _dominated(self, filling: list[int], room: int) -> bool:
        """Whether one unused document could replace one or two of the filling and leave no more room."""
        for i, size in enumerate(filling):
            if self.sizes >> (size + 1) & (1 << room) - 1:
                return True
            if any(self.sizes >> (size + other) & (2 << room) - 1 for other in filling[:i]):
                return True
        return False

    def fillings(self, allowed: int) -> list[tuple[int, list[int]]]:
        """Ways to fill a sequence with the largest document left, as free room and sizes, the fullest last."""
        first = self.sizes.bit_length() - 1
        found: list[tuple[int, list[int]]] = []
        tried = 0

        def extend(filling: list[int], room: int) -> None:
            nonlocal tried
            fitting = self.sizes & (2 << min(room, filling[-1])) - 1
            if not fitting:
                tried += 1
                # A document that still fits would make this filling part of another one.
                if room <= allowed and not self.sizes & (2 << room) - 1 and not self._dominated(filling[1:], room):
                    found.append((room, filling))
            while fitting and tried < FILLINGS and not (found and not found[-1][0]):
                size = fitting.bit_length() - 1
                self.take([size])
                extend([*filling, size], room - size)
                self.put_back([size])
                fitting ^= 1 << size

        self.take([first])
        extend([first], self.capacity - first)
        self.put_back([first])
        return sorted(found, key=lambda x: -x[0])

    def hopeless(self, allowed: int) -> bool:
        """Whether the documents left waste more than ``allowed`` however they are packed."""
        if self.count > BOUNDED:
            return False
        rest = [size for size in sorted(self.left, reverse=True) for _ in range(self.left[size])]
        return least_waste(rest, self.capacity) > allowed

    def search(self, steps: int) -> list[list[int]] | None:
        """Sequences that waste no more than allowed, or None if there are none or the steps run out."""
        allowed, path = self.allowed, []
        choices = [self.fillings(allowed)]
        while choices:
            if not self.count:
                return [filling for _, filling in path]
            if choices[-1] and steps:
                room, filling = choices[-1].pop()
                steps -= 1
                self.take(filling)
                path.append((room, filling))
                allowed -= room
                # What stays free in the last sequence counts as waste like any other room.
                choices.append(self.fillings(allowed) if self.count and not self.hopeless(allowed) else [])
            else:
                choices.pop()
                if path:
                    room, filling = path.pop()
                    self.put_back(filling)
                    allowed += room
        return None


def pack_sizes(sizes: list[int], capacity: int = SEQUENCE, steps: int = SEARCH) -> list[list[int]]:
    """Bins with all ``sizes``, as few as the search finds in ``steps``."""
    sizes = sorted(sizes, reverse=True)
    bins = best_fit(sizes, capacity)
    fewest = -(-(sum(sizes) + least_waste(sizes, capacity)) // capacity)
    while len(bins) > fewest:
        # Full bins stay; the documents of all others are packed anew, into one bin less.
        full = [x for x in bins if sum(x) == capacity]
        rest = sorted((size for x in bins if sum(x) < capacity for size in x), reverse=True)
        better = Completion(rest, capacity, (len(bins) - len(full) - 1) * capacity - sum(rest)).search(steps)
        if better is None:
            break
        bins = full + better
    return bins


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces that are to be packed.

    A document's ids are those of its text and the end id. Each piece has
    ``capacity`` ids, the last one what remains.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer, KEPT_PIECES), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [x or "" for x in some.column("text").to_pylist()]
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc_id, number, number * capacity, len(own) // 4, zlib.crc32(own)))
            columns = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def pack_whole_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE,
                         group: int = GROUP) -> DataFrame:
    """One row for each piece of a document with its ``sequence_id`` and ``offset`` there.

    Texts are encoded once; only the pieces' lengths are shuffled. Groups of
    about ``group`` pieces are packed on their own, which costs at most part
    of one sequence each; pieces are dealt by row, so repeated ids and very
    long documents spread like others. A null text counts as empty and gives
    the end id alone. No documents give no rows.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'whole_documents')}/pieces"
    document_pieces(docs, tokenizer, end_id, capacity).withColumn(
        "row", F.xxhash64(F.monotonically_increasing_id())).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, -(-pieces.count() // group))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        of_size: dict[int, list[int]] = defaultdict(list)
        lengths = table.column("length").to_pylist()
        for i, length in enumerate(lengths):
            of_size[length].append(i)
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for number, sizes in enumerate(pack_sizes(lengths, capacity)):
            at = 0
            for size in sizes:
                i = of_size[size].pop()
                sequence[i], offset[i] = (key[0].as_py() << 32) + number, at
                at += size
        kept = table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        return kept.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    dealt = pieces.withColumn("part", F.pmod("row", F.lit(groups)))
    packed = dealt.groupBy("part").applyInArrow(
        pack, "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return packed.withColumn("piece", F.col("piece").cast("int"))


def run_whole_document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed whole into sequences of at most 4,096 tokens."""
    return pack_whole_documents(read_raw(spark, data_dir, "documents"), tokenizer_path(TOKENIZER))
