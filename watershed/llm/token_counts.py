"""Token counts at every prefix of a text.

Byte-level BPE encodes each piece of a text by itself, and the encoding of
a longer prefix ends in the one token that fits behind the encoding of a
shorter one. Dynamic programming over these endings gives the exact token
count of *every* prefix in one pass. Stored as one signed byte for each
character (the change from the prefix before), the counts answer how many
tokens a cut text has, or where a token budget ends, without encoding
anything again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.llm.tokens import BYTE_OF, MAX_PIECES, WORD, PieceEncoder, Remembered, byte_letters, tokenizer_path
from watershed.session import read_raw

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
_SPACE = "\t-\r \x85\xa0  -     　"
_RUNS = re.compile(f"([{_SPACE}]*)([^{_SPACE}]*)")
#: Contractions are pieces of their own only when complete.
_CONTRACTIONS = ("'re", "'ve", "'ll")


def _sums(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


class PrefixCounter:
    """Exact token counts for all prefixes, for byte-level BPE tokenizers."""

    def __init__(self, path: str):
        self.encoder = PieceEncoder(path)
        if self.encoder.cuts != "joined":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer that keeps its text as it is")
        self.vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.fits = Remembered(self._fits)
        self.parts = Remembered(self._part)
        self.steps = Remembered(lambda piece: self._steps(piece if piece[:1] == "\n" else " " + piece))

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether the second token can follow the first in an encoding."""
        return [x.value for x in self.encoder.model.tokenize("".join(pair))] == list(pair)

    def _part(self, part: str) -> bytes:
        """Changes of the count at each character of a piece that the tokenizer leaves whole."""
        if part in _CONTRACTIONS:
            return np.array([1, 1, len(self.encoder.model.tokenize(part)) - 2], np.int8).tobytes()
        letters = byte_letters(part)
        known, fits, longest = self.vocabulary, self.fits, self.longest
        count, last, begin = [0], [""], 0
        for end in range(1, len(letters) + 1):
            # Only one token fits; it is mostly the last one grown by a letter, or the letter alone.
            for start in chain((begin, end - 1), range(max(0, end - longest), end)):
                token = letters[start:end]
                if token in known and (not start or fits[last[start], token]):
                    break
            begin = start
            count.append(count[start] + 1)
            last.append(token)
        if len(letters) != len(part):
            ends = accumulate(len(x.encode()) for x in part)
            count = [0, *(count[x] for x in ends)]
        return bytes([(b - a) & 255 for a, b in pairwise(count)])

    def _cut(self, piece: str) -> list[str]:
        """The tokenizer's own cutting of a piece, as plain text."""
        if piece[0] in " \n" and (word := WORD.fullmatch(piece, 1)):
            letters, marks = word.groups()
            first = [" " + letters] if piece[0] == " " else ["\n", letters]
            return [*first, marks] if marks else first
        found = self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return [bytes(BYTE_OF[c] for c in x).decode() for x, _ in found]

    def _steps(self, piece: str) -> bytes:
        return b"".join([self.parts[x] for x in self._cut(piece)])

    def _ordinary(self, text: str) -> np.ndarray:
        """Counts for a text with runs of white space, whose last space joins the next word."""
        out, base = [np.zeros(0, np.int64)], 0
        for run, word in _RUNS.findall(text):
            if run:
                out.append(base + _sums(self.parts[run]))
            if word:
                base += int(_sums(self.parts[run[:-1]])[-1]) if run[1:] else 0
                out.append(base + _sums(self._steps(run[-1:] + word))[len(run[-1:]) :])
            base = int(out[-1][-1]) if run or word else base
        return np.concatenate(out)

    def deltas(self, text: str) -> bytes:
        """The change of the token count at each character, as signed bytes."""
        for memory in (self.steps, self.parts, self.fits):
            if len(memory) > MAX_PIECES:
                memory.clear()
        if not text:
            return b""
        if (pieces := self.encoder.pieces(text)) is not None:
            out = b"".join(map(self.steps.__getitem__, pieces))
            return out[1:] if text[0] not in " \n" else out
        counts, base, start = [], 0, 0
        special = "|".join(map(re.escape, self.encoder.special)) or "(?!)"
        for found in re.finditer(special, text):
            # A special string counts as ordinary text until it is complete.
            part = self._ordinary(text[start : found.end()])
            done = self._ordinary(text[start : found.start()])[-1:].sum() + 1
            part[-1] = done
            counts.append(base + part)
            base, start = base + done, found.end()
        counts.append(base + self._ordinary(text[start:]))
        return np.diff(np.concatenate(counts), prepend=0).astype(np.int8).tobytes()


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_steps``, the stored token counts of all prefixes, and ``n_tokens``.

    ``token_steps`` holds one signed byte per character; its running sum is
    the number of tokens of the text up to there. A null text counts as
    empty: no steps and no tokens. Other columns stay; columns of these two
    names are replaced. Works row by row, so memory follows the longest text.
    """
    kept = docs.drop("token_steps", "n_tokens")
    steps = kept.withColumns({"token_steps": F.lit(b""), "n_tokens": F.lit(0).cast("long")})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            found = [counter.deltas(x.as_py() or "") for x in batch.column(text)]
            totals = [int(np.frombuffer(x, np.int8).sum(dtype=np.int64)) for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary()), pa.array(totals, pa.int64())],
                                             [*batch.schema.names, "token_steps", "n_tokens"])

    return kept.mapInArrow(count, steps.schema)


def fit_to_budget(counted: DataFrame, budget: int) -> DataFrame:
    """Add ``fitting_chars``: the longest prefix of at most ``budget`` tokens, in characters."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            within = (_sums(x.as_py() or b"") <= budget for x in batch.column("token_steps"))
            ends = [int(np.flatnonzero(x)[-1]) + 1 if x.any() else 0 for x in within]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.int64())],
                                             [*batch.schema.names, "fitting_chars"])

    kept = counted.drop("fitting_chars")
    return kept.mapInArrow(fit, kept.withColumn("fitting_chars", F.lit(0).cast("long")).schema)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    docs = read_raw(spark, data_dir, "documents").select("doc_id", "text")
    counted = prefix_token_counts(docs, tokenizer_path(TOKENIZER))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
