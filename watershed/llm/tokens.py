"""Exact tokenization of whole texts with remembered pieces.

Most tokenizers first cut a text at white space and then encode every
piece by itself. A corpus repeats its pieces, so a worker asks the
``tokenizers`` library once for each piece and joins the remembered ids;
both happen column-wise, for all pieces of many texts at a time.
Texts for which cutting at white space might differ from what the library
does (other alphabets, runs of white space, special strings) go to the
library whole, so the ids are always the library's own.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Everything but printable ASCII, line feeds and accented Latin letters.
_OTHER = re.compile("[^\n -~¡-įı-ɏ]")
#: A word of letters and the marks after it; an apostrophe may belong to either.
WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ƺ]+)([!-&(-/:-@[-`{-~]*)")
#: Pieces kept by one worker, unless its caller asks for fewer.
MAX_PIECES = 800_000
#: Characters of the texts that are looked up together, about; a longer text stands alone.
TOGETHER = 8_000_000


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()
#: The byte that each letter stands for.
BYTE_OF = {_LETTERS.get(b, chr(b)): b for b in range(256)}


def byte_letters(text: str) -> str:
    """The text as byte-level vocabularies spell it."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", _LETTERS[32])
    return text.encode().decode("latin-1").translate(_LETTERS)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(config: dict) -> str:
    """How the tokenizer treats the space before a word.

    ``joined``: a word keeps one leading space (byte-level BPE).
    ``dropped``: white space only separates words, letters are lower-cased.
    ``none``: unknown, so nothing is cut here.
    """
    pre, norm = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
    if pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") and not norm:
        return "joined"
    steps = [x.get("type") for x in norm.get("normalizers", [])]
    split = (pre.get("pretokenizers") or [{}])[0]
    if steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed" and split.get("invert"):
        return "dropped"
    return "none"


class Remembered(dict):
    """Values by key, made when first asked for."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class PieceEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, kept: int = MAX_PIECES):
        self.kept = kept
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.cuts = _cuts(config)
        self.special = [x["content"] for x in config.get("added_tokens", [])]
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {}
        # The remembered pieces and, in the same order, their ids.
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _library(self, texts: list[str]) -> Iterable[bytes]:
        for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(x.ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of a piece that the tokenizer's own cutting leaves whole."""
        ids = self.parts.get(part)
        if ids is None:
            got = self.model.tokenize(byte_letters(part))
            ids = self.parts[part] = struct.pack(f"<{len(got)}I", *[x.id for x in got])
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of what stands between two spaces, with the space before it if the tokenizer keeps that."""
        space = "" if self.cuts == "dropped" or piece[:1] == "\n" else " "
        if word := WORD.fullmatch(piece):
            letters, marks = word.groups()
            return self._part(space + letters) + (self._part(marks) if marks else b"")
        return next(iter(self._library([space + piece])))

    def _spaced(self, text: str) -> str | None:
        """The text with one space between its pieces, or None where the library must see it whole."""
        if not text:
            return text
        if self.cuts == "none" or _OTHER.search(text) or any(x in text for x in self.special):
            return None
        if self.cuts == "dropped":
            return text.lower().replace("\n", " ")
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[-1:] in (" ", "\n"):
            return None
        return (text if text[0] in " \n" else "\n" + text).replace("\n", " \n")[1:]

    def pieces(self, text: str) -> list[str] | None:
        """The text cut at white space, or None where the library must see it whole."""
        spaced = self._spaced(text)
        return None if spaced is None else [x for x in spaced.split(" ") if x]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, in order."""
        out: list[bytes] = []
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > TOGETHER:
                out += self._encode_some(texts[start:i])
                start, size = i, 0
            size += len(text)
        return out + self._encode_some(texts[start:])

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        spaced = [self._spaced(x) for x in texts]
        whole = self._library([x for x, s in zip(texts, spaced) if s is None])
        joined = iter(self._joined([s for s in spaced if s]))
        out = []
        for text, s in zip(texts, spaced):
            ids = next(whole) if s is None else next(joined) if s else b""
            # The line feed put before the first word is one id of its own.
            added = s and self.cuts == "joined" and text[0] not in " \n"
            out.append(ids[4:] if added else ids)
        return out

    def _joined(self, spaced: list[str]) -> list[bytes]:
        """The ids of texts whose pieces stand between single spaces."""
        if not spaced:
            return []
        rows = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        pieces = rows.flatten().dictionary_encode()
        ids = self._remembered(pieces.dictionary).take(pieces.indices)
        # Ids of neighbouring pieces lie side by side, so those of a text are one stretch of them.
        _, ends, data = ids.buffers()
        own = np.frombuffer(ends, np.int64)[rows.offsets.to_numpy()]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(own), data]).to_pylist()

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """The ids of different pieces; those not known yet are encoded and kept."""
        if len(self.parts) > self.kept:
            self.parts.clear()
        if len(self.known) > self.kept:
            self.known, self.ids = self.known[:0], self.ids[:0]
        at = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().copy()
        if len(new := np.flatnonzero(at < 0)):
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            unknown = pieces.take(pa.array(new))
            ids = pa.array([self._piece(x) for x in unknown.to_pylist()], pa.large_binary())
            self.known, self.ids = pa.concat_arrays([self.known, unknown]), pa.concat_arrays([self.ids, ids])
        return self.ids.take(pa.array(at))


@lru_cache(maxsize=2)
def piece_encoder(path: str, kept: int = MAX_PIECES) -> PieceEncoder:
    """The worker's own encoder for a tokenizer file; its pieces, about ``kept`` at most, outlive a task."""
    return PieceEncoder(path, kept)
