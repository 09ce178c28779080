import itertools
import os
import random
import struct
from collections import defaultdict

from tablewise.llm.bpe import load_vocabulary
from tablewise.llm.packing import difference, pack_documents, pack_pieces, packed_pieces


def test_differencing_balances():
    assert sorted(total for total, _ in difference([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(total for total, _ in difference([4, 5, 6, 7, 8], 3)) == [8, 11, 11]


def test_every_token_is_placed_once_within_capacity():
    draw = random.Random(5)
    for n, least in itertools.product((1, 2, 3, 40, 400), (1, 10, 100)):
        lengths = [draw.randint(1, 100) for _ in range(n)]
        sets = pack_pieces(lengths, 100, least)
        assert all(sum(length for _, _, length in s) <= 100 for s in sets)
        ends = [0] * n
        for i, start, length in sorted(piece for s in sets for piece in s):
            assert start == ends[i] and length >= min(least, lengths[i])
            ends[i] += length
        assert ends == lengths


def test_sequences_rise_when_capacity_is_exceeded():
    assert len(pack_pieces([60, 60, 60], 100, least=100)) == 3
    assert len(pack_pieces([60, 60, 60], 100, least=31)) == 3
    assert len(pack_pieces([60, 60, 60], 100, least=20)) == 2


def test_little_padding_and_few_short_pieces():
    draw = random.Random(7)
    lengths = [min(2047, int(draw.lognormvariate(6, 0.8)) + 65) for _ in range(512)]
    sets = pack_pieces(lengths, 2048, least=32)
    pieces = [length for s in sets for _, _, length in s]
    assert sum(lengths) > 0.98 * 2048 * len(sets)
    assert sum(length for length in pieces if length <= 64) < 0.01 * sum(lengths)


def test_pieces_restore_every_document(spark):
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i, "some plain words " * (i % 50)) for i in range(300)]
    rows += [(500, None), (501, ""), (502, "very long text, " * 3000), (7, "again"), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("start", docs_start())
    pieces = pack_documents(docs, vocabulary, end_id=1, capacity=256, batch=64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        joined = b"".join(part for _, part in sorted(documents[key, len(ids)]))
        assert joined == struct.pack(f"<{len(ids)}I", *ids)
    used = sum(p.length for p in pieces)
    assert used > 0.9 * 256 * len(sequences)


def docs_start():
    """A column of the input that has the name of a result column."""
    from pyspark.sql import functions as F
    return F.lit("x")


def test_empty_table(spark, workdir):
    (spark.createDataFrame([], "doc_id bigint, text string")
     .write.parquet(f"{workdir}/documents.parquet"))
    assert packed_pieces(spark, workdir).collect() == []
