"""Near-duplicate documents by SimHash fingerprints and Golay-coded keys.

Two fingerprints that differ in at most 4 of 64 bits agree wholly in one
of five blocks. The other four blocks then hold all differences, so one
half of them holds at most two. The binary Golay code absorbs these: two
23-bit words at distance two or less always have a codeword in common
among those within distance four, and a word has one or six of these.
A key is the exact block with such a codeword's index; fingerprints that
share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.operators.graph import connected_components
from watershed.session import checkpointed, read_raw

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of the five blocks.
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Generator polynomial of the binary Golay code of length 23.
_GOLAY = 0b110001110101
#: Buckets up to this size are compared pair by pair at once.
_SMALL = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words.

    ASCII letters are lower-cased and words split by ASCII white space. A
    bit is set when it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(x) + 1 for x in words)]
    ends = starts[min(shingle, len(words)) :]
    hashes = map(xxhash.xxh64_intdigest, [joined[a : b - 1] for a, b in zip(starts, ends)], repeat(SEED))
    found = np.fromiter(hashes, "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(found), 65536):
        ones += np.unpackbits(found[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(found), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of each bit, and by remainder the errors to the codewords within distance four, with their number."""
    bits = []
    for i in range(23):
        rest = 1 << i
        for k in range(i, 10, -1):
            if rest >> k & 1:
                rest ^= _GOLAY << (k - 11)
        bits.append(rest)
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            rest = 0
            for i in places:
                rest ^= bits[i]
            errors[rest].append(sum(1 << i for i in places))
    table = np.array([x + x[:1] * (6 - len(x)) for x in errors], np.uint32)
    return np.array(bits, np.uint32), table, np.array([len(x) for x in errors])


def _codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within distance four of 23-bit words, and how many of the six columns count."""
    bits, table, number = _golay()
    rest = np.zeros(len(words), np.uint32)
    for i, own in enumerate(bits):
        rest ^= np.where(words >> np.uint32(i) & np.uint32(1), own, np.uint32(0))
    return (words[:, None] ^ table[rest]) >> np.uint32(11), number[rest]


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the position of each key's fingerprint."""
    values = prints.astype(np.uint64)
    blocks = [(values >> np.uint64(at)) & np.uint64((1 << width) - 1) for at, width in _BLOCKS]
    keys, owners = [], []
    for i, exact in enumerate(blocks):
        others = [b for j, b in enumerate(blocks) if j != i]
        for half in (0, 1):
            word = (others[2 * half] | others[2 * half + 1] << np.uint64(13)) & np.uint64((1 << 23) - 1)
            index, number = _codewords(word.astype(np.uint32))
            row, column = np.nonzero(np.arange(6) < number[:, None])
            kind = np.int64((2 * i + half) << 25)
            keys.append(kind | exact[row].astype(np.int64) << 12 | index[row, column].astype(np.int64))
            owners.append(row)
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` would.

    A fingerprint leaves the search once it is reached, so a large cluster
    takes about one comparison for each member.
    """
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            some = reached.pop()
            for one in some:
                near = np.bitwise_count(rest ^ one) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    links.append((np.repeat(one, len(found)), found))
                    reached.append(found)
    return links


def _bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    sizes = np.diff(starts, append=len(keys))
    small = np.repeat(sizes <= _SMALL, sizes)
    links = []
    for step in range(1, min(_SMALL, int(sizes.max()))):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= max_bits]
        links.append((prints[near], prints[near + step]))
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        links += _spanning_links(prints[start : start + size], max_bits)
    if not links:
        return prints[:0], prints[:0]
    return np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of ``fingerprint`` (long).

    They connect whatever differs in at most ``max_bits`` (four or fewer)
    bits, though not by every single pair.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find up to four differing bits")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            keys, owners = fingerprint_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[owners])], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def found(upto: int) -> pa.RecordBatch:
            a, b = _bucket_links(keys[:upto], own[:upto], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            own = np.concatenate([own, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last run may go on in the next batch.
            if whole := int(np.searchsorted(keys, keys[-1])) if len(keys) else 0:
                yield found(whole)
                keys, own = keys[whole:], own[whole:]
        if len(keys):
            yield found(len(keys))

    distinct = prints.select("fingerprint").distinct()
    keyed = distinct.mapInArrow(expand, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach. Documents
    with the same fingerprint, as all those without words, are linked too;
    they are compared once, however many they are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    prints = checkpointed(docs.select("doc_id", "text").mapInArrow(add, "doc_id long, fingerprint long"))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = near_fingerprints(first, max_bits)
    for end in ("a", "b"):
        links = links.join(first, F.col(end) == F.col("fingerprint")).drop(end, "fingerprint").withColumnRenamed("first", end)
    groups = first.join(connected_components(links), F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_raw(spark, data_dir, "documents"))
