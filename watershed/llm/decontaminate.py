"""Documents that hold benchmark items, exactly or with small changes.

An item may differ from its copy in a few characters. Cut into one piece
more than these edits, at least one piece is unharmed; an automaton finds
the pieces of all items in one pass over a text, and Myers' bit-parallel
algorithm measures the edit distance where a piece hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from watershed.session import read_raw

#: Edits allowed, as a share of an item's characters.
MAX_EDITS = 0.05
#: Shorter items are looked for as whole words and without edits, since parts of them occur by chance.
MIN_CHARS = 32
#: Characters of items that are searched at once.
BLOCK_CHARS = 500_000


def plain(text: str | None) -> str:
    """Lower case with single spaces, as items and documents are compared."""
    return " ".join((text or "").lower().split())


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some stretch of ``text`` (Myers' algorithm)."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << max(0, len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            best = min(best, score)
        rise, fall, same = rise << 1 & full, fall << 1 & full, same | down
        up, down = fall | ~(same | rise) & full, rise & same
    return best


class ItemFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], max_edits: float):
        self.items = [(i, x, int(len(x) * max_edits) if len(x) >= MIN_CHARS else 0) for i, x in items]
        places = defaultdict(list)
        for number, (_, item, edits) in enumerate(self.items):
            cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places[item[a:b]].append((number, a))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Items in a text and their fewest edits."""
        text = plain(text)
        spans: dict[int, list[list[int]]] = defaultdict(list)
        for end, (size, where) in self.pieces.iter(text):
            for number, offset in where:
                _, item, edits = self.items[number]
                start = end + 1 - size - offset
                if len(item) < MIN_CHARS and (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue
                low, high = max(0, start - edits), start + len(item) + edits
                own = spans[number]
                if own and low <= own[-1][1]:
                    # Overlapping hits of an item are measured together.
                    own[-1] = [min(own[-1][0], low), max(own[-1][1], high)]
                else:
                    own.append([low, high])
        found = {}
        for number, own in spans.items():
            item_id, item, edits = self.items[number]
            least = min(0 if item in text[a:b] else edit_distance_within(item, text[a:b]) for a, b in own)
            if least <= edits:
                found[item_id] = min(least, found.get(item_id, least))
        return found


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], max_edits: float) -> ItemFinder:
    return ItemFinder(items, max_edits)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items, in blocks of bounded size."""
    block, chars = [], 0
    for r in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if item := plain(r.text):
            if block and chars + len(item) > BLOCK_CHARS:
                yield tuple(block)
                block, chars = [], 0
            block.append((r.item_id, item))
            chars += len(item)
    if block:
        yield tuple(block)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item that a document holds.

    Case and white space do not count. Documents are read once for each
    block of items, and nothing is shuffled, so neither many items nor a
    passage that many documents share needs more memory. Null or empty
    texts hold nothing. Items under 32 characters have to be there exactly,
    between word borders; empty ones are in no document.
    """
    schema = "doc_id long, item_id long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = _finder(items, max_edits)
            for batch in batches:
                hits = [(d.as_py(), i, e) for d, x in zip(batch.column("doc_id"), batch.column("text"))
                        for i, e in finder.find(x.as_py()).items()]
                columns = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "edits"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    hits = find_benchmark_items(docs, benchmark, max_edits).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_benchmark_items(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))
