"""A quality classifier learned without labels.

Several rough rules vote on every document, or abstain. Expectation
maximisation over the patterns of votes estimates how far each rule can be
trusted, and so how likely a document with some pattern is good. These
likelihoods label a sample, on which a linear model over hashed byte
trigrams is trained; it then scores every document, also where all rules
abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.session import read_raw

#: Documents that the linear model is trained on (about).
SAMPLE = 6000
BITS = 16
EPOCHS = 6
#: Features for how often a text uses its trigrams, on average; the last one has no upper end.
REPETITIONS = 24
#: Words among which repetition is measured; longer stretches repeat more by nature.
VOCABULARY_WORDS = 400
GOOD, BAD, ABSTAIN = 2, 1, 0
_LOWER = bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_MARKS = b"#*$%&|<>{}[]=~^_\\@!"


def votes(text: str | None) -> str:
    """One digit for each rule: 2 for good, 1 for bad, 0 where it abstains."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)

    def judge(value: float, good: float, bad: float) -> int:
        """A vote by thresholds; small values are good."""
        return GOOD if value <= good else BAD if value >= bad else ABSTAIN

    if n < 5:
        return "00000"
    size = len(raw)
    marks = size - len(raw.translate(None, _MARKS))
    upper = size - len(raw.translate(None, _UPPER))
    lower = size - len(raw.translate(None, _LOWER))
    same = sum(map(bytes.__eq__, words, words[1:]))
    bare = sum(not x.translate(None, _MARKS) for x in words)
    different = sum(len(set(words[i : i + VOCABULARY_WORDS])) for i in range(0, n, VOCABULARY_WORDS))
    return "".join(map(str, (
        judge(marks / size, 0.005, 0.04),
        judge(same / n, 0.02, 0.2),
        judge(upper / (upper + lower + 1), 0.15, 0.5),
        judge(1 - different / n, 0.45, 0.7),
        judge(bare / n, 0.05, 0.3),
    )))


def estimate_accuracies(patterns: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """How likely documents with each pattern are good, and each rule's vote rates.

    ``patterns`` counts the documents for each pattern of votes. The rates
    have the axes class (bad, good), rule and vote. It starts from the
    majority and stops when nothing moves.
    """
    names = list(patterns)
    weight = np.array([patterns[x] for x in names], float)
    cast = np.array([[int(c) for c in x] for x in names])
    one_hot = np.eye(3)[cast]
    lead = (cast == GOOD).sum(1) - 2.0 * (cast == BAD).sum(1)
    good = 1 / (1 + np.exp(-lead))
    rates = np.zeros((2, cast.shape[1], 3))
    for _ in range(rounds):
        share = np.stack([1 - good, good]) * weight
        rates = np.einsum("cp,prv->crv", share, one_hot) + 0.5
        rates /= rates.sum(2, keepdims=True)
        prior = (share.sum(1) + 1) / (weight.sum() + 2)
        odds = np.log(prior)[:, None] + np.einsum("prv,crv->cp", one_hot, np.log(rates))
        new = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -500, 500)))
        done, good = np.abs(new - good).max() < 1e-6, new
        if done:
            break
    return dict(zip(names, good.tolist())), rates


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the whole text with their weights, which have length one."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0)
    grams = ((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    counts = np.bincount(grams, minlength=1 << BITS)
    used = np.flatnonzero(counts)
    value = np.sqrt(counts[used])
    # How often the text uses a trigram again tells repetition; one more feature says so, for each half power of two.
    again = min(REPETITIONS - 1, int(2 * np.log2(len(grams) / len(used))))
    return np.append(used, (1 << BITS) + again), np.append(value / np.sqrt(value @ value), 0.5)


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a logistic model, the last one the bias, by adaptive gradient steps."""
    size = (1 << BITS) + REPETITIONS + 1
    weights, scale = np.zeros(size), np.full(size, 1e-3)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            used, value, target = rows[i]
            off = 1 / (1 + np.exp(-(weights[used] @ value + weights[-1]))) - target
            step = np.append(off * value, off)
            at = np.append(used, len(weights) - 1)
            scale[at] += step * step
            weights[at] -= 0.3 * step / np.sqrt(scale[at])
    return weights


def score_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``weak_label``, ``score`` and ``kept`` of every document.

    ``weak_label`` is what the rules say together, ``score`` what the
    linear model says (both 0 to 1), and ``kept`` is a score of at least
    a half. Vote patterns are counted over all documents; there are at
    most 3^5 of them. The model is trained on at most about ``sample``
    different texts, chosen by a hash of the text, so neither copies nor
    null texts enlarge that sample. On a null or very short text all
    rules abstain; without documents the result is empty.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(x.as_py()) for x in batch.column("text")], pa.string())], ["pattern"])

    counted = docs.select("text").mapInArrow(vote, "pattern string").groupBy("pattern").count().collect()
    total = sum(r["count"] for r in counted)
    schema = "doc_id long, weak_label double, score double, kept boolean"
    if not total:
        return docs.sparkSession.createDataFrame([], schema)
    labels, _ = estimate_accuracies({r.pattern: r["count"] for r in sorted(counted)})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [features(x) for x in texts]
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0].astype("<u4").tobytes() for x in found], pa.binary()),
                pa.array([x[1].astype("<f4").tobytes() for x in found], pa.binary()),
                pa.array([labels[votes(x)] for x in texts], pa.float64())], ["used", "value", "label"])

    dice = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = docs.where(F.col("text").isNotNull() & (dice < int(min(1.0, sample / total) * (1 << 30)))).select("text").distinct()
    rows = chosen.mapInArrow(describe, "used binary, value binary, label double").collect()
    weights = train_scorer(sorted(
        ((np.frombuffer(r.used, "<u4").astype(np.int64), np.frombuffer(r.value, "<f4").astype(float), r.label) for r in rows),
        key=lambda x: (x[2], len(x[0]), float(x[1].sum()))))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sums = np.array([weights[used] @ value + weights[-1] for used, value in map(features, texts)], float)
            scores = 1 / (1 + np.exp(-sums))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([labels[votes(x)] for x in texts], pa.float64()), pa.array(scores),
                pa.array(scores >= 0.5)], ["doc_id", "weak_label", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def run_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from rules alone."""
    return score_quality(read_raw(spark, data_dir, "documents"))
