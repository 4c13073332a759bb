"""Hard negatives for contrastive training: rows of another label that score nearly as well.

For an anchor, the best rows of its own label are its positives. A hard
negative has another label and a score in a given range below that of the
positive. Both are searches for large inner products, done by coordinate
pruning: rows lie in buckets of similar length, and a bucket keeps a sorted
list for each coordinate. A row can only reach the score that is still
asked for if its coordinates lie in certain ranges around those of the
anchor. The ranges of the anchor's largest coordinates are looked up in the
lists, and only rows in all of them are scored, exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watershed.session import new_run_dir

#: Whole numbers that stand for 1.0 in a component.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Scores of hard negatives, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Components that a task holds of the rows and of the anchors, about.
BLOCK_NUMBERS = 1 << 19
#: Rows in a bucket at most, and how much shorter than its longest row its shortest may be.
BUCKET_ROWS, BUCKET_SHRINK = 2048, 0.9
#: Coordinates of an anchor that are looked up, its largest ones.
FOCUS = 5
#: Room for rounding in the bounds; scores themselves are exact.
_SLACK = 1e-9

#: A score asked for: at least, at most.
Range = tuple[float, float]
#: Scores and ids of the best rows so far, best first.
Best = tuple[np.ndarray, np.ndarray]


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest, self.shortest = lengths[0], lengths[-1]
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0, kind="stable").T
        self.lists = np.take_along_axis(self.directions.T, self.order, 1)

    def candidates(self, anchor: np.ndarray, focus: np.ndarray, length: float, least: float) -> np.ndarray | slice | None:
        """Rows that may score ``least`` with the anchor, or None if none can.

        With the angles a and b of two directions to an axis, their cosine is
        at most cos(a - b); so a row's coordinate has to lie within the angle
        that the score allows around the anchor's coordinate.
        """
        norm = length * (self.longest if least > 0 else self.shortest)
        if norm == 0:
            return slice(None) if least <= 0 else None
        cosine = least / norm - _SLACK
        if cosine > 1:
            return None
        if cosine <= -1:
            return slice(None)
        spread, angle = np.arccos(cosine), np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(angle + spread, np.pi)) - _SLACK
        high = np.cos(np.maximum(angle - spread, 0)) + _SLACK
        spans = [(np.searchsorted(self.lists[f], a), np.searchsorted(self.lists[f], b, "right")) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0])
        begin, end = spans[first]
        if 2 * (end - begin) > len(self.ids):
            return slice(None)  # scoring all is cheaper than picking most
        found = self.order[focus[first], begin:end]
        for f, a, b in zip(focus, low, high):
            own = self.directions[found, f]
            found = found[(own >= a) & (own <= b)]
        return found


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """The rows in buckets, longest first."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, labels, vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
    buckets, start = [], 0
    while start < len(ids):
        end = start + int(np.searchsorted(-lengths[start : start + BUCKET_ROWS], -BUCKET_SHRINK * lengths[start], "right"))
        buckets.append(Bucket(ids[start:end], labels[start:end], vectors[start:end], lengths[start:end]))
        start = end
    return buckets


def best_rows(buckets: Iterable[Bucket], anchor: np.ndarray, ranges: list[Range], count: int, *,
              not_id: int | None = None, not_label: int | None = None) -> list[Best]:
    """For each range of scores, the ``count`` best rows with such a score; ties go to the smaller id.

    Once a range has its rows, the last one's score is the least that others have to reach.
    """
    length = float(np.sqrt(anchor @ anchor))
    focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
    best: list[Best] = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ranges]
    least = [low for low, _ in ranges]
    for bucket in buckets:
        rows = bucket.candidates(anchor, focus, length, min(least))
        if rows is None:
            continue
        scores, ids = bucket.vectors[rows] @ anchor, bucket.ids[rows]
        usable = scores >= min(least)
        if not_id is not None:
            usable &= ids != not_id
        if not_label is not None:
            usable &= bucket.labels[rows] != not_label
        scores, ids = scores[usable], ids[usable]
        for i, (_, high) in enumerate(ranges):
            fit = (scores >= least[i]) & (scores <= high)
            if fit.any():
                own, names = np.append(best[i][0], scores[fit]), np.append(best[i][1], ids[fit])
                order = np.lexsort((names, -own))[:count]
                best[i] = own[order], names[order]
                if len(order) == count:
                    least[i] = max(least[i], own[order[-1]])
    return best


def _whole(table: pa.Table, size: int) -> np.ndarray:
    """The vectors as whole numbers of 1/``SCALE``, missing components as 0."""
    column = table.column("embedding").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    np.floor(out * SCALE, out)
    if len(out) and (out * out).sum(1).max() >= 2.0**53:
        raise ValueError("vectors are too long for exact scores: their squared length has to stay below 2^53 / 65536")
    return out


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _search_blocks(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search, schema: str) -> DataFrame:
    """Apply ``search(anchors, rows)`` to every block of anchors with every block of rows.

    Both are dealt by a hash of the id, so no label and no repeated vector
    makes a block larger than others.
    """
    n_anchors, n_rows = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.select("*", deal(n_anchors).alias("anchor_block"), every(n_rows).alias("row_block"))
    right = rows.select("*", deal(n_rows).alias("row_block"), every(n_anchors).alias("anchor_block"))
    keys = ("anchor_block", "row_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The best ``count`` rows of each key, numbered from 1 in ``rank``; each task sends no more than these."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """One row for each anchor, positive and hard negative, with their scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns
    are ignored. Components become whole numbers of 1/256, rounded down, and
    a score is the inner product of these. An anchor's positives are the
    ``positives`` best other rows of its label. For each, ``rank`` numbers
    the ``negatives`` best rows of other labels that score between
    ``least_percent`` and ``most_percent`` of it. Ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null or
    not finite, take no part. Of rows with one ``vec_id``, the one with the
    smallest label and vector counts. A shorter vector is filled with zeros.
    An anchor without positives or negatives gives no rows. Vectors whose
    scores would not be exact raise an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row")
    kept = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")
    folder = new_run_dir(vectors.sparkSession, "hard_negatives")
    kept.write.parquet(f"{folder}/rows")
    # Read twice, so that joining the two leaves no column ambiguous.
    rows, anchors = (vectors.sparkSession.read.parquet(f"{folder}/rows") for _ in range(2))
    anchors = anchors.where(is_anchor)
    size = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0] or 1
    blocks = tuple(max(1, -(-x.count() * size // BLOCK_NUMBERS)) for x in (anchors, rows))

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        labels, ids, numbers = _numbers(right, "label"), _numbers(right, "vec_id"), _whole(right, size)
        order = np.argsort(labels, kind="stable")
        cuts = np.flatnonzero(np.diff(labels[order])) + 1
        of_label = {int(labels[x[0]]): x for x in np.split(order, cuts) if len(x)}
        buckets: dict[int, list[Bucket]] = {}
        out = []
        for vec_id, label, anchor in zip(_numbers(left, "vec_id").tolist(), _numbers(left, "label").tolist(), _whole(left, size)):
            if label in of_label:
                if label not in buckets:
                    own = of_label[label]
                    buckets[label] = length_buckets(ids[own], labels[own], numbers[own])
                [(scores, names)] = best_rows(buckets[label], anchor, [(-np.inf, np.inf)], positives, not_id=vec_id)
                out += [(vec_id, name, int(score)) for score, name in zip(scores, names.tolist())]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    found = _search_blocks(rows, anchors, blocks, same_label, "anchor_id long, positive_id long, positive_score long")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).write.parquet(
        f"{folder}/positives")
    chosen = vectors.sparkSession.read.parquet(f"{folder}/positives").withColumnRenamed("anchor_id", "vec_id")

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        buckets = length_buckets(_numbers(right, "vec_id"), _numbers(right, "label"), _whole(right, size)) if right.num_rows else []
        out = []
        for vec_id, label, wanted, anchor in zip(_numbers(left, "vec_id").tolist(), _numbers(left, "label").tolist(),
                                                 left.column("positives").to_pylist(), _whole(left, size)):
            ranges = [(-(-least_percent * x["positive_score"] // 100), most_percent * x["positive_score"] // 100) for x in wanted]
            for x, (scores, names) in zip(wanted, best_rows(buckets, anchor, ranges, negatives, not_label=label)):
                out += [(vec_id, x["positive_id"], name, x["positive_score"], int(score)) for score, name in zip(scores, names.tolist())]
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _search_blocks(rows, anchors.join(chosen, "vec_id"), blocks, other_labels,
                           "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    columns: Iterator = zip(*rows) if rows else ((),) * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in columns], names)
