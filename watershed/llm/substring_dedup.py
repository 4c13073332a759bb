"""Removal of long passages that an earlier document already holds.

Thirteen consecutive words are an edge of a De Bruijn graph over the
corpus. Documents lie in blocks of neighbouring ids; each block sends the
distinct hashes of its edges, packed, to the buckets that join them with
those of all other blocks, and learns which earlier block had them last.
Neighbouring repeated edges compact into paths. A path's words travel to
that block, which compares them with the words at its own coordinates, so
equal hashes alone remove nothing.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.ranges import free_name, with_id_range
from watershed.session import read_raw

WINDOW = 13
#: Documents in a block, about.
BLOCK = 2048


def _pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as compressed byte planes of their differences."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


class _Edges:
    """The words of a block's documents and the hash of each window of words."""

    def __init__(self, table: pa.Table, window: int):
        self.ids = np.array(table.column("doc_id").to_pylist(), object)
        texts = table.column("text").to_pylist()
        self.order = sorted(range(len(texts)), key=lambda i: (self.ids[i] is not None, self.ids[i] or 0))
        self.words = [(texts[i] or "").encode().split() for i in self.order]
        self.flat = list(chain.from_iterable(self.words))
        sizes = np.array([len(x) for x in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.flat), np.uint64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        count = max(0, len(hashes) - window + 1)
        mixed = np.zeros(count, np.uint64)
        for k in range(window):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        inside = owner[:count] == owner[window - 1 :][:count]
        self.at, self.hash, self.owner = np.flatnonzero(inside), mixed[inside], owner[:count][inside]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where each occurs first, and each value's place among them.

    The same as ``np.unique`` gives, in half the time.
    """
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.minimum.reduceat(order, np.flatnonzero(new)) if len(values) else order
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], first, place


def _runs(*coordinates: np.ndarray, steps: tuple[int, ...]) -> list[tuple[int, int]]:
    """First and end index of the stretches in which each coordinate moves by its step."""
    size = len(coordinates[0])
    breaks = np.zeros(max(0, size - 1), bool)
    for x, step in zip(coordinates, steps):
        breaks |= np.diff(x) != step
    cuts = [0, *(np.flatnonzero(breaks) + 1).tolist(), size]
    return list(zip(cuts, cuts[1:])) if size else []


def same_words(words: list[bytes], at: np.ndarray, others: list[bytes], place: np.ndarray, window: int) -> np.ndarray:
    """Whether the windows at ``at`` in ``words`` equal those at ``place`` in ``others``.

    Windows that follow each other on both sides are compared as one path.
    """
    same = np.ones(len(at), bool)
    for begin, end in _runs(at, place, steps=(1, 1)):
        a, b, size = int(at[begin]), int(place[begin]), end - begin + window - 1
        if words[a : a + size] != others[b : b + size]:
            same[begin:end] = [words[a + i : a + i + window] == others[b + i : b + i + window] for i in range(end - begin)]
    return same


def _known(flags: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which of a block's distinct edges an earlier block has, and the last such block of each."""
    flags = flags.sort_by("bucket")
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
            for x, n in zip(flags.column("earlier").to_pylist(), flags.column("size").to_pylist())]
    last = np.frombuffer(b"".join(x or b"" for x in flags.column("last").to_pylist()), "<i4")
    return np.concatenate([*bits, np.zeros(0, bool)]), last


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Cut every word in a window of words that also starts in a document with a smaller ``doc_id``.

    Returns the documents with ``n_words`` and ``n_removed`` of the original
    and ``kept_sha256``, the digest of the words left, joined by single
    spaces. Where something was removed, these words replace ``text``; other
    texts stay as they are. Windows are judged on the input. Words are split by ASCII white space. A null text
    has no words; texts under ``window`` words stay
    whole. Rows with one and the same ``doc_id`` do not repeat each other.

    A window that most documents share is sent once by each block, so no
    task receives a row for each occurrence. Its words go to the last block
    that had it, not to the first, so each block compares a window once.
    """
    kept = docs.drop("n_words", "n_removed", "kept_sha256")
    block_name = free_name(kept, "_block")
    placed, blocks = with_id_range(kept, block_name, block)
    shift = np.uint64(64 - max(1, (blocks // 2).bit_length()))

    def edges(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = np.sort(_Edges(table, window).hash)
        own = own[np.diff(own, prepend=~own[:1]) != 0]
        buckets, starts = np.unique(own >> shift, return_index=True)
        packed = [_pack(x) for x in np.split(own, starts[1:])] if len(own) else []
        return pa.table({"bucket": pa.array(buckets.astype(np.int64)), "_block": pa.array([key[0].as_py()] * len(packed), pa.int32()),
                         "edges": pa.array(packed, pa.binary())})

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("_block")
        parts = [_unpack(x) for x in table.column("edges").to_pylist()]
        values = np.concatenate(parts)
        rank = np.argsort(values, kind="stable")
        ranked = values[rank]
        earlier = np.zeros(len(values), bool)
        earlier[rank[1:]] = ranked[1:] == ranked[:-1]
        last = np.repeat(table.column("_block").to_numpy().astype("<i4"), [len(x) for x in parts])
        last[rank[1:]] = last[rank[:-1]]
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        flags = [np.packbits(x).tobytes() for x in np.split(earlier, cuts)]
        blocks = [x[own].tobytes() for x, own in zip(np.split(last, cuts), np.split(earlier, cuts))]
        return pa.table({"_block": table.column("_block"), "bucket": table.column("bucket"), "size": pa.array([len(x) for x in parts], pa.int64()),
                         "earlier": pa.array(flags, pa.binary()), "last": pa.array(blocks, pa.binary())})

    def paths(key: tuple[pa.Scalar, ...], table: pa.Table, flags: pa.Table) -> pa.Table:
        own = _Edges(table, window)
        earlier, last = _known(flags)
        at = own.at[_distinct(own.hash)[1][earlier]]
        order = np.argsort(at)
        at, last = at[order], last[order]
        runs = _runs(at, last, steps=(1, 0))
        texts = [b" ".join(own.flat[at[a] : at[b - 1] + window]).decode() for a, b in runs]
        return pa.table({"_block": pa.array([int(last[a]) for a, _ in runs], pa.int32()), "doc_id": pa.array([key[0].as_py()] * len(runs), pa.int64()),
                         "text": pa.array(texts, pa.string())})

    def differ(key: tuple[pa.Scalar, ...], table: pa.Table, sent: pa.Table) -> pa.Table:
        own, theirs = _Edges(table, window), _Edges(sent, window)
        distinct, first, _ = _distinct(own.hash)
        place = own.at[first[np.searchsorted(distinct, theirs.hash)]] if len(theirs.hash) else theirs.at
        wrong = ~same_words(theirs.flat, theirs.at, own.flat, place, window)
        senders = theirs.ids[theirs.order][theirs.owner[wrong]].astype(np.int64)
        found = [(int(x), theirs.hash[wrong][senders == x]) for x in np.unique(senders)]
        return pa.table({"_block": pa.array([x for x, _ in found], pa.int32()), "bucket": pa.array([-1] * len(found), pa.int64()),
                         "size": pa.array([len(x) for _, x in found], pa.int64()), "earlier": pa.array([x.tobytes() for _, x in found], pa.binary())})

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, flags: pa.Table) -> pa.Table:
        own = _Edges(table, window)
        distinct, first, place = _distinct(own.hash)
        wrong = pc.less(flags.column("bucket"), 0)
        earlier, _ = _known(flags.filter(pc.invert(wrong)))
        # Edges whose words turned out to differ from those of the earlier block.
        for x in flags.filter(wrong).column("earlier").to_pylist():
            earlier &= ~np.isin(distinct, np.frombuffer(x, np.uint64))
        ids = own.ids[own.order] if len(own.order) else own.ids
        source = own.owner[first][place]
        repeated = earlier[place] | (ids[source] != ids[own.owner])
        repeated[repeated] = same_words(own.flat, own.at[repeated], own.flat, own.at[first][place][repeated], window)
        # Overlapping repeated edges become one path of words.
        steps = np.zeros(int(own.ends[-1]) + 1 if len(own.ends) else 1, np.int64)
        np.add.at(steps, own.at[repeated], 1)
        np.add.at(steps, own.at[repeated] + window, -1)
        gone = np.cumsum(steps) > 0
        table = table.take(pa.array(own.order, pa.int64())).drop_columns([block_name])
        texts, sizes, removed, digests = [], [], [], []
        for text, words, end in zip(table.column("text").to_pylist(), own.words, own.ends.tolist()):
            mask = gone[end - len(words) : end]
            cut_words = int(mask.sum())
            left = b" ".join([words[i] for i in np.flatnonzero(~mask)] if cut_words else words)
            texts.append(left.decode() if cut_words else text)
            digests.append(hashlib.sha256(left).hexdigest())
            sizes.append(len(words))
            removed.append(cut_words)
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        for name, column in (("n_words", pa.array(sizes, pa.int64())), ("n_removed", pa.array(removed, pa.int64())),
                             ("kept_sha256", pa.array(digests, pa.string()))):
            table = table.append_column(name, column)
        return table

    sent = placed.groupBy(block_name).applyInArrow(edges, "bucket long, _block int, edges binary")
    flags = "_block int, bucket long, size long, earlier binary"
    known = sent.groupBy("bucket").applyInArrow(join, f"{flags}, last binary")
    by_block = placed.groupBy(block_name)
    spans = by_block.cogroup(known.groupBy("_block")).applyInArrow(paths, "_block int, doc_id long, text string")
    wrong = by_block.cogroup(spans.groupBy("_block")).applyInArrow(differ, flags)
    judged = known.drop("last").unionByName(wrong).withColumn("last", F.lit(None).cast("binary"))
    schema = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "kept_sha256": F.lit("")}).schema
    return by_block.cogroup(judged.groupBy("_block")).applyInArrow(cut, schema)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
