"""Token ids in files, compressed by one Huffman code.

The code is canonical and length-limited: lengths follow from the counts
of all ids in the corpus, and a table with the lengths is all that a
reader needs. Every document is a block that decodes independently. A block lists the
bit length of each 128 ids, so a reader can start at any of these
checkpoints, and decodes all of them side by side by table.

A folder of token files holds two Parquet tables: ``code`` (id, length of
its code) and ``blocks`` (shard, doc_id, n_ids, checkpoints, payload), in
ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watershed.llm.packing import token_ids
from watershed.llm.ranges import with_id_range
from watershed.llm.tokens import tokenizer_path
from watershed.session import new_run_dir, read_raw

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: Longest code in bits, unless the ids are too many for it.
LONGEST = 16
#: Ids between two checkpoints.
STRIDE = 128
#: Documents in a shard, about.
SHARD = 8192


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code in which no code is longer than ``longest`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    longest = max(longest, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        is_leaf.append(rank < n)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    out = np.zeros(n, np.uint8)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical code from the lengths of its codes, at most 24 bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        share = 1 << (self.width - lengths)
        starts = np.cumsum(share) - share
        self.code = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
        self.length = np.zeros(len(self.code), np.uint8)
        self.code[ids], self.length[ids] = starts >> (self.width - lengths), lengths
        self.symbol = np.repeat(ids, share).astype(np.uint32)
        self.step = np.repeat(lengths, share).astype(np.uint8)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The payload of a block, and the bits of each stretch between checkpoints."""
        length = self.length[ids].astype(np.int64)
        ends = np.cumsum(length)
        at = ends - length
        value = self.code[ids].astype(np.int64) << (32 - length - (at & 7))
        first, size = at >> 3, int(ends[-1] + 7) // 8 + 4 if len(ids) else 4
        out = np.zeros(size, np.float64)
        for k in range(3 if self.width <= 17 else 4):
            out += np.bincount(first + k, (value >> (24 - 8 * k)) & 255, size)
        marks = np.add.reduceat(length, np.arange(0, len(ids), STRIDE)) if len(ids) else length
        return out.astype(np.uint8)[:-4].tobytes(), marks.astype("<u2").tobytes()

    def decode(self, payloads: list[bytes], checkpoints: list[bytes], n_ids: list[int]) -> list[np.ndarray]:
        """The ids of several blocks; all their checkpoints are decoded side by side."""
        marks = [np.frombuffer(x, "<u2").astype(np.int64) for x in checkpoints]
        begin = np.cumsum([0, *map(len, payloads)])[:-1] * 8
        at = np.concatenate([b + np.cumsum(m) - m for b, m in zip(begin, marks)] or [np.zeros(0, np.int64)])
        data = np.frombuffer(b"".join([*payloads, bytes(4)]), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        out, last = np.empty((len(at), STRIDE), "<u4"), len(words) - 1
        for k in range(STRIDE):
            seen = words[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.width)
            out[:, k] = self.symbol[seen]
            at += self.step[seen]
        rows = np.cumsum([0, *map(len, marks)])
        return [out[a:b].reshape(-1)[:n] for a, b, n in zip(rows, rows[1:], n_ids)]


def _count(ids: DataFrame) -> DataFrame:
    """How often each id occurs; each task sends one row per id at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(ids: DataFrame, path: str) -> None:
    """Write documents' ids (``doc_id``, ``ids``) to a folder of token files.

    Only the counts reach the driver: one row for each id of the
    vocabulary. Each document is one block, however long.
    """
    spark = ids.sparkSession
    counts = _count(ids).orderBy("id").toPandas()
    lengths = code_lengths(counts["n"].to_numpy())
    code = pa.table({"id": pa.array(counts["id"], pa.int64()), "length": pa.array(lengths, pa.int32())})
    spark.createDataFrame(code).coalesce(1).write.parquet(f"{path}/code")
    used = counts["id"].to_numpy()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCode(used, lengths)
        for batch in batches:
            own = [np.frombuffer(x, "<u4") for x in batch.column("ids").to_pylist()]
            payloads, marks = zip(*map(coder.encode, own)) if own else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), pa.array(map(len, own), pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(payloads, pa.binary())], ["shard", "doc_id", "n_ids", "checkpoints", "payload"])

    # Shards are ranges of ids found beforehand: sorting by range would encode everything twice.
    placed, shards = with_id_range(ids.select("doc_id", "ids"), "shard", SHARD)
    blocks = placed.mapInArrow(encode, "shard int, doc_id long, n_ids long, checkpoints binary, payload binary")
    ordered = blocks.repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id")
    ordered.write.parquet(f"{path}/blocks", compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents in a folder of token files."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    used, lengths = code["id"].to_numpy(), code["length"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = HuffmanCode(used, lengths)
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = coder.decode(*(some.column(x).to_pylist() for x in ("payload", "checkpoints", "n_ids")))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select("doc_id", "n_ids", "checkpoints", "payload")
    return blocks.mapInArrow(decode, "doc_id long, ids binary")


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``start``: how many ids precede the document in the files.

    Sums run within each shard; only the shards' totals meet in one task.
    """
    blocks = spark.read.parquet(f"{path}/blocks").select("shard", "doc_id", "n_ids")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    own = blocks.withColumn("own", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
    return own.join(shards, "shard").select("doc_id", (F.col("first") + F.col("own")).alias("start"))


def _checksums(ids: DataFrame) -> DataFrame:
    """Number and CRC-32 of each document's ids."""
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files, read them back and describe what they hold."""
    run = new_run_dir(spark, "token_files")
    ids = token_ids(read_raw(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), END_ID)
    ids.write.parquet(f"{run}/ids", compression="zstd")
    write_token_files(spark.read.parquet(f"{run}/ids"), f"{run}/files")
    found = _checksums(read_token_files(spark, f"{run}/files"))
    return found.join(document_starts(spark, f"{run}/files"), "doc_id").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
