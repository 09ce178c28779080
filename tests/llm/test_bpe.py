import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewise.llm import bpe


def _encoder(name, kind):
    return kind(bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)))


BYTE_LEVEL = _encoder("byte_bpe_50k.json", bpe.ByteLevelEncoder)
WORDS = _encoder("word_bpe_49k.json", bpe.WordEncoder)

PIECES = st.lists(st.one_of(
    st.sampled_from([" ", "  ", "\n", "\t", "\r\n", " ", "　", "\u0085", "'s", "'", "'LL",
                     "<|endoftext|>", "<|startoftext|>", "don't", "word,", "Ñandú", "é",
                     "Σ", "中文", "###", "a1b2", "...", "|", "\x00", "\x1c"]),
    st.text(max_size=6)), max_size=14).map("".join)


@pytest.mark.parametrize("encoder", [BYTE_LEVEL, WORDS])
@settings(max_examples=400, deadline=None)
@given(text=PIECES)
def test_fragments_encode_like_the_whole_text(encoder, text):
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == struct.pack(f"<{len(expected)}I", *expected)


@settings(max_examples=200, deadline=None)
@given(text=PIECES)
def test_decoding_restores_the_text(text):
    assert BYTE_LEVEL.decode(BYTE_LEVEL.encode(text.encode())) == text


def test_cuts_respect_the_vocabulary():
    cuts = bpe.certain_cuts([b"ab", b" a", b"a."])
    assert cuts[ord("b"), ord(" ")] and cuts[ord("b"), ord(".")]
    assert not cuts[ord("a"), ord("b")] and not cuts[ord("a"), ord(".")]
    assert not cuts[ord(" "), ord("b")] and not cuts[0xC3, ord(".")]


def test_forgetting_fragments_keeps_results(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    encoder = _encoder("byte_bpe_50k.json", bpe.ByteLevelEncoder)
    for _ in range(2):
        for text in ("one two three four", "five six, two", "one"):
            assert encoder.decode(encoder.encode(text.encode())) == text


def test_digests(spark, workdir):
    long = "long words " * 20_000
    spark.createDataFrame(
        [(1, "Hi there, hi!", "x"), (2, None, "x"), (3, "", None), (4, long, "x"), (4, long, "x")],
        "doc_id bigint, text string, ids string").write.parquet(f"{workdir}/documents.parquet")
    found = sorted(tuple(r) for r in bpe.token_digests(spark, workdir).collect())
    empty = hashlib.sha256(b"").hexdigest()
    assert found[1:3] == [(2, 0, empty, empty), (3, 0, empty, empty)]
    for row, text in ((found[0], "Hi there, hi!"), (found[3], long), (found[4], long)):
        ids = BYTE_LEVEL.tokenizer.encode(text).ids
        assert row[1:] == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                           hashlib.sha256(text.encode()).hexdigest())
