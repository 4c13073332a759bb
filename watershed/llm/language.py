"""Language identification by compression.

A text shrinks most when the compressor already knows its language. Each
language gets a raw-content zstandard dictionary made of labelled texts;
a text is compressed with every dictionary, and the smallest result names
its language. Where the two smallest hardly differ, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.session import read_raw

#: Labelled texts in a language's dictionary (about), and characters of each.
SAMPLE_TEXTS = 200
SAMPLE_CHARS = 500
#: How much larger the second best result must be, as a share of the best. With dictionaries
#: of four languages, nearly all labelled texts of 20 bytes or more reach 0.1; with the
#: dictionary of their own language left out, 98 of 100 texts stay under 0.07.
MARGIN = 0.08
#: Bytes compressed at once, about. In a longer piece the text itself becomes the dictionary.
PIECE = 2048
#: A level at which a few words suffice; lower ones tell short texts apart much worse.
LEVEL = 12
UNKNOWN = "und"
#: ASCII letters in lower case, other bytes of UTF-8 as they are, the rest as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _plain(text: str) -> bytes:
    """The text's words in lower case, without digits and ASCII marks."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def fit_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary's content for every value of ``lang``, from ``text``.

    It is fitted on a bounded sample: about ``texts`` different texts of
    each language, chosen by a hash of the text, with ``chars`` characters
    of each from a place that the hash chooses too, so neither copies nor
    common openings fill the sample. Rows without a language or text do not
    count. What reaches the driver is bounded by the number of languages.
    """
    usable = labelled.where("lang is not null and text is not null and length(text) > 0").select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("different")).collect()
    counts = {r.lang: r.n for r in sizes}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, texts / r.different))))
    dice = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    chosen = usable.where(dice < share[F.col("lang")]).select("lang", F.substring("text", start.cast("int"), chars).alias("text"))
    found: dict[str, set[bytes]] = {lang: set() for lang in counts}
    for r in chosen.distinct().collect():
        found[r.lang].add(_plain(r.text))
    return {lang: b" ".join(sorted(x)) for lang, x in sorted(found.items(), key=lambda x: (-counts[x[0]], x[0]))}


class LanguageSizes:
    """Compresses a text with the dictionary of every language."""

    def __init__(self, content: dict[str, bytes]):
        self.names = list(content)
        self.coders = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False,
            dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(x) > 8 else None)
            for x in content.values()]

    def judge(self, text: str | None) -> tuple[str, float, float]:
        """Language, share of the evidence that speaks for it, and its margin over the second best."""
        if not self.names or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        plain = _plain(text)
        count = max(1, round(len(plain) / PIECE))
        cuts = [len(plain) * i // count for i in range(count + 1)]
        pieces = [plain[a:b] for a, b in zip(cuts, cuts[1:])]
        sizes = [sum(len(x.compress(y)) for y in pieces) for x in self.coders]
        best = min(sizes)
        ranked = sorted(sizes)
        score = 1 / sum(2.0 ** max(best - x, -1000) for x in sizes)
        return self.names[sizes.index(best)], score, ranked[1] / best - 1 if ranked[1:] else 1.0


def identify_language(docs: DataFrame, content: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected`` to the documents.

    Only ``text`` is looked at, whole. A null text or one without a letter
    is ``und`` with score 0. Rejected are those, and texts for which the
    second best language needs less than ``margin`` more bytes, as a share
    of the best; that is how texts in a language without labels show. With
    one language there is no second, and all texts with letters are kept.
    Ties go to the language with more labelled texts. Columns of these
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "lang_rejected")
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "lang_rejected": F.lit(True)}).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(content)
        for batch in batches:
            found = [sizes.judge(x.as_py()) for x in batch.column("text")]
            names = pa.array([x[0] for x in found], pa.string())
            scores = pa.array([x[1] for x in found], pa.float64())
            rejected = pa.array([x[0] == UNKNOWN or x[2] < margin for x in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores, rejected],
                                             [*batch.schema.names, "lang_pred", "score", "lang_rejected"])

    return kept.mapInArrow(judge, schema)


def held_out() -> Column:
    """The third of all documents that no language is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels."""
    docs = read_raw(spark, data_dir, "documents")
    content = fit_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), content).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", F.col("lang_rejected").alias("rejected"))
