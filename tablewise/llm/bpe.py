"""Byte-pair encoding and decoding with certain cuts.

A merge can only join two neighbouring bytes if that pair occurs inside some vocabulary entry.
Every other pair marks a certain cut: the text may be split there, each fragment encoded on its
own and the results concatenated. Fragments repeat endlessly, so each process encodes a
fragment once and then reuses its ids.

Two kinds of pairs are never cut even if no entry holds them, because the vocabulary's split
pattern looks across them: those that follow white space, and those around non-ASCII
characters or apostrophes whose class a single byte does not tell.

Token ids travel as little-endian unsigned 32-bit integers in one binary value per text, the
layout of training shards. A null text is empty and has no ids. Very long texts are encoded
fragment by fragment; memory is bounded by the text itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewise.llm.text import REMEMBERED, read, utf8

_SPACE = [9, 10, 11, 12, 13, 32]


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: the byte's
    own Latin-1 character where it is visible, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: From the Latin-1 reading of a text's bytes to those characters.
_STAND_INS = {byte: char for char, byte in _byte_alphabet().items()}


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes each id stands for."""
    alphabet = _byte_alphabet()
    return {i: bytes(alphabet[c] for c in token)
            for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}


def certain_cuts(entries: Iterator[bytes]) -> np.ndarray:
    """256 x 256 table: whether a text may always be cut between two neighbouring bytes."""
    inside = np.zeros((256, 256), bool)
    for entry in entries:
        pair = np.frombuffer(entry, np.uint8)
        inside[pair[:-1], pair[1:]] = True
    kind = np.zeros(256, np.uint8)  # 0: unknown, 1: letter, 2: digit, 3: white space, 4: other
    kind[33:127] = 4
    kind[[*range(65, 91), *range(97, 123)]] = 1
    kind[48:58] = 2
    kind[_SPACE] = 3
    before, after = kind[:, None], kind[None, :]
    apart = ((before == 1) | (before == 2)) & (after > 0) & (before != after)
    return ~inside & (apart | (after == 3))


class FragmentEncoder:
    """Encodes UTF-8 texts fragment by fragment, remembering the ids of recent fragments."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        raise NotImplementedError

    def single_word(self, fragment: str) -> str | None:
        """What the merges run on if the fragment is one word of Latin letters, else None."""
        raise NotImplementedError

    def encode(self, text: bytes) -> bytes:
        parts = self.fragments(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known, self.older = {}, self.known
            for part in set(parts):
                if part not in self.known:
                    self.known[part] = self.older.get(part) or self._ids(part.decode())
            return b"".join(map(self.known.__getitem__, parts))

    def _ids(self, fragment: str) -> bytes:
        letters = fragment.rstrip(".,;:!?")
        if letters and letters != fragment and letters[-1:].isalpha():  # a certain cut, too
            known = self.known.get(letters.encode())
            return (known or self._ids(letters)) + self._ids(fragment[len(letters):])
        word = self.single_word(fragment)
        if word is None:
            ids = self.tokenizer.encode(fragment, add_special_tokens=False).ids
        else:
            ids = [token.id for token in self.merge(word)]
        return struct.pack(f"<{len(ids)}I", *ids)


class ByteLevelEncoder(FragmentEncoder):
    """For byte-level vocabularies: cuts wherever the table of certain cuts allows it."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        by_id = token_bytes(self.tokenizer)
        self.cuts = certain_cuts(by_id.values()).ravel()
        self.tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    def fragments(self, text: bytes) -> list[bytes]:
        if not text:
            return []
        raw = np.frombuffer(text, np.uint8).astype(np.uint16)
        at = (np.flatnonzero(self.cuts[raw[:-1] * 256 + raw[1:]]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *at], [*at, len(text)])]

    def single_word(self, fragment: str) -> str | None:
        letters = fragment[1:] if fragment[0] == " " else fragment
        if letters.isalpha() and max(letters) < "\u0100":
            return fragment.encode().decode("latin-1").translate(_STAND_INS)
        return None

    def decode(self, ids: bytes) -> str:
        known = self.tokens
        joined = b"".join(map(known.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace")


class WordEncoder(FragmentEncoder):
    """For vocabularies that drop white space and case: no entry holds any white space, so it cuts
    at every word. ASCII letters are lowered first, unless that could make up a special token."""

    def fragments(self, text: bytes) -> list[bytes]:
        return text.split() if b"<|" in text else text.lower().split()

    def single_word(self, fragment: str) -> str | None:
        if fragment.isalpha() and max(fragment) < "\u0100":
            return fragment.lower().encode().decode("latin-1").translate(_STAND_INS)
        return None


@lru_cache(maxsize=4)
def encoder(kind: type, vocabulary: str) -> FragmentEncoder:
    """One encoder per process and vocabulary, kept between tasks."""
    return kind(vocabulary)


def load_vocabulary(path: str) -> str:
    """The tokenizer file's text; a few megabytes that travel with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: str | Column, vocabulary: str, kind: type = ByteLevelEncoder) -> Column:
    """Token ids of a text column."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        known = encoder(kind, vocabulary)
        return pa.array([known.encode(t) for t in texts.to_pylist()], pa.binary())

    return ids(utf8(text))


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text of a column of token ids; bytes that are not UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        known = encoder(ByteLevelEncoder, vocabulary)
        return pa.array([known.decode(v) for v in values.to_pylist()], pa.string())

    return text(F.col(ids) if isinstance(ids, str) else ids)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of ids and SHA-256 digests of
    the ids and of the decoded text, to audit a tokenised copy of the corpus.

    ``tokenizers`` is the folder of vocabulary files, by default ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = load_vocabulary(path)
    encoded = read(spark, folder, "documents").select(
        "doc_id", encode("text", vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"))
