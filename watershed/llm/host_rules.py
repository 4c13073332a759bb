"""Quality rules for documents and for the hosts they come from.

Each document is measured by simple rules. How often a host's documents
fail is then shrunk towards the rate that hosts usually have: a beta prior
is fitted to all hosts, each of which counts once, so a host with few
documents is judged by the others' experience, and one with many by its own. Documents of hosts that
mostly publish junk are dropped even when they pass the rules themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.ranges import free_name
from watershed.session import new_run_dir, read_raw

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A host is rejected when it is expected to fail more often than this.
MAX_HOST_RATE = 0.7
#: Priors that are compared: mean failure rates, and how many documents a prior weighs.
PRIOR_RATES = np.linspace(0.01, 0.99, 50)
PRIOR_WEIGHTS = 2.0 ** np.arange(-1, 8)
_SYMBOLS = b"#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows.

    Words are split by ASCII white space only, which is what splitting
    bytes does.
    """
    raw = (text or "").encode()
    words = raw.split()
    chars = len(b"".join(words).decode())
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def document_rules(docs: DataFrame) -> DataFrame:
    """Add the five measures of ``measure`` and ``base_failed`` to the documents.

    A document fails with under 50 words, or when over half of its words
    stand in repeated windows. A null text has no words and fails.
    """
    kept = docs.drop(*_MEASURES, "base_failed")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(x.as_py()) for x in batch.column("text")]
            columns = [pa.array([x[i] for x in found], pa.int64()) for i in range(len(_MEASURES))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *_MEASURES])

    measured = kept.mapInArrow(add, kept.withColumns({x: F.lit(0).cast("long") for x in _MEASURES}).schema)
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (F.col("n_repeat_words") > F.col("n_words") * MAX_REPEATED))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from 8 on."""
    low = np.minimum(x, 8)
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.where(x < 8, np.log(low + k), 0)
    y = np.where(x < 8, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Failures and passes (alpha, beta) of the beta prior under which the hosts' counts are likeliest.

    ``hosts`` has ``n`` and ``failed``. Each task adds up the likelihoods of
    its hosts for a grid of priors, so only these sums reach the driver.
    """
    rate, weight = (x.ravel() for x in np.meshgrid(PRIOR_RATES, PRIOR_WEIGHTS))
    alpha, beta = rate * weight, (1 - rate) * weight
    beta_of = lambda a, b: _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(alpha))
        for batch in batches:
            for some in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                n, failed, alike = (some.column(x).to_numpy()[:, None].astype(float) for x in ("n", "failed", "alike"))
                total += (alike * (beta_of(alpha + failed, beta + n - failed) - beta_of(alpha, beta))).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["prior", "likelihood"])

    alike = hosts.groupBy("n", "failed").agg(F.count("*").alias("alike"))
    sums = alike.mapInArrow(likelihoods, "prior int, likelihood double").groupBy("prior").agg(F.sum("likelihood").alias("l"))
    best = sums.orderBy(F.col("l").desc(), "prior").first()
    return (float(alpha[best.prior]), float(beta[best.prior])) if best else (1.0, 1.0)


def host_verdicts(rules: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host``, its documents and failures, the shrunk failure rate and ``host_rejected``.

    The rate is what the beta prior and the host's own documents say
    together. However large a host is, it moves the prior like any other.
    """
    hosts = rules.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    alpha, beta = fit_prior(hosts)
    shrunk = (F.col("failed") + alpha) / (F.col("n") + alpha + beta)
    return hosts.select("host", "n", "failed", shrunk.alias("fail_rate"), (shrunk > max_rate).alias("host_rejected"))


def judge_by_host(rules: DataFrame, host: str = "source") -> DataFrame:
    """Measured documents with their host's failure rate and ``kept``.

    ``rules`` is read three times, so store it first when it is costly.
    """
    rules = rules.drop("fail_rate", "kept", "host_rejected")
    judged = free_name(rules, "_host")
    verdicts = host_verdicts(rules, host).select(F.col("host").alias(judged), "fail_rate", "host_rejected")
    joined = rules.join(verdicts, F.col(host).eqNullSafe(F.col(judged)), "left").drop(judged)
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents with their measures, their host's failure rate and ``kept``.

    ``kept`` is false when the document fails or its host is rejected.
    Documents without a host are judged together, as one host.
    """
    return judge_by_host(document_rules(docs), host)


def run_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text", "source")
    path = f"{new_run_dir(spark, 'host_rules')}/measures"
    document_rules(docs).drop("text").write.parquet(path)
    return judge_by_host(spark.read.parquet(path)).select("doc_id", *_MEASURES, "base_failed", "kept", "fail_rate")
