"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents are labelled. A document is taken to be toxic if any of its sentences is: with
``p`` the probability of each sentence, a logistic function of its words, the document's is
``1 - product(1 - p)`` (noisy-or). Fitting that to document labels teaches the sentences' words,
and the same model then points to the offending sentences.

Words are compared in lower case without surrounding punctuation, by themselves and by how they
begin, so that inflected forms are recognised. A sentence ends at a word that
ends in a full stop, exclamation or question mark, or at a line break. The model is learnt from a
bounded sample of labelled documents; without toxic ones in it nothing scores above its prior.
Null and empty texts have no sentence and score 0.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.labels import labelled_sample
from tablewise.llm.text import LOWER, REMEMBERED, read, training_rows, utf8

_AROUND = b".,;:!?\"'()[]{}<>*#|&$%-_"


def traits(word: bytes) -> list[bytes]:
    """What a word can be known by: itself and its first four to seven letters."""
    letters = word.decode("utf-8", "replace")
    return [word, *(b"^" + letters[:n].encode() for n in range(4, min(8, len(letters) + 1)))]


class SentenceWords(dict):
    """The code of each word: the number of its set of known traits (0 for none) times two, plus
    one if it ends a sentence."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.places = {trait: i for i, trait in enumerate(vocabulary, 1)}
        self.sets: list[tuple[int, ...]] = [()]
        self.numbers: dict[tuple[int, ...], int] = {(): 0}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        known = tuple(self.places[t] for t in traits(word.strip(_AROUND)) if t in self.places)
        if known not in self.numbers:
            self.numbers[known] = len(self.sets)
            self.sets.append(known)
        code = self[word] = (2 * self.numbers[known]
                             + (word.rstrip(b"\"')]")[-1:] in (b".", b"!", b"?")))
        return code

    def read(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """A text's words, their sets of traits and the number of the sentence each one is in."""
        text = text.replace(b"\n", b" .\n")
        codes = np.fromiter(map(self.__getitem__, text.translate(LOWER).split()), np.int64)
        ends = codes & 1
        return text.split(), codes >> 1, np.cumsum(ends) - ends


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[float, Counter] = defaultdict(Counter)
    for batch in batches:
        for label, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = {w.strip(_AROUND) for w in set(text.translate(LOWER).split())}
            counts[label].update({trait for word in words for trait in traits(word)})
    for label, found in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array([label] * len(found), pa.float64()),
             pa.array(list(found.values()), pa.int64())], ["word", "label", "documents"])


def telling_traits(labelled: DataFrame, limit: int, least_gain: float = 9.0) -> list[bytes]:
    """Up to ``limit`` traits of words that toxic documents show more often than others, by a
    log-likelihood ratio of at least ``least_gain``; ``labelled`` has ``key, label, text``."""
    totals = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    if not toxic:
        return []
    per_word = (labelled.mapInArrow(_word_counts, "word binary, label double, documents bigint")
                .groupBy("word").agg(F.sum(F.when(F.col("label") == 1, F.col("documents"))
                                           .otherwise(0)).alias("a"),
                                     F.sum("documents").alias("n")))
    a, n = F.col("a"), F.col("n")
    share = toxic / (toxic + clean)
    gain = a * F.log(a / (n * share)) + F.when(n > a, (n - a) * F.log((n - a) / (n * (1 - share)))
                                               ).otherwise(0.0)
    rows = (per_word.where((a > 1) & (a > n * share)).withColumn("gain", gain)
            .where(F.col("gain") >= least_gain)
            .orderBy(F.desc("gain"), "word").limit(limit).select("word").collect())
    return [bytes(row.word) for row in rows]


def fit_noisy_or(documents: list[tuple[float, int, np.ndarray, np.ndarray]], traits: int,
                 steps: int = 400, rate: float = 0.1, penalty: float = 0.3) -> tuple[float, np.ndarray]:
    """The bias and trait weights of a sentence's log-odds.

    A document is its label, its number of sentences, and the sentence and place of each known
    trait in it. Gradient steps (Adam) on the mean log-loss, with a small quadratic penalty.
    """
    labels = np.array([d[0] for d in documents])
    sentences = np.array([d[1] for d in documents], np.int64)
    first = np.concatenate(([0], np.cumsum(sentences)))
    at = np.concatenate([d[2] + start for d, start in zip(documents, first)]).astype(np.int64)
    place = np.concatenate([d[3] for d in documents]).astype(np.int64)
    told, sentence = np.unique(at, return_inverse=True)  # sentences with a known trait
    owner = np.searchsorted(first, told, side="right") - 1
    plain = sentences - np.bincount(owner, minlength=len(labels))
    weights = np.zeros(traits + 1)
    weights[0] = -6.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = weights[0] + np.bincount(sentence, weights[place], len(told))
        risk = np.bincount(owner, np.logaddexp(0, z), len(labels)) + plain * np.logaddexp(0, weights[0])
        pull = np.where(labels == 1, -1 / np.expm1(np.maximum(risk, 1e-9)), 1.0) / len(labels)
        slope = pull[owner] / (1 + np.exp(-z))
        gradient = np.bincount(place, slope[sentence], traits + 1) + penalty / len(labels) * weights
        gradient[0] = slope.sum() + (pull * plain).sum() / (1 + np.exp(-weights[0]))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    bias, weights[0] = weights[0], 0.0
    return float(bias), weights


class ToxicityModel:
    def __init__(self, vocabulary: list[bytes], bias: float, weights: np.ndarray):
        self.vocabulary, self.bias, self.weights = vocabulary, bias, weights

    def scores(self, text: str | Column, offending: float = 0.3) -> Column:
        """``score`` of each text, and ``sentences``: number, score and text of those that score
        at least ``offending``."""
        bias, weights = self.bias, self.weights
        codes = SentenceWords(self.vocabulary)
        kind = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([
            ("number", pa.int32()), ("score", pa.float64()), ("text", pa.string())])))])

        @F.arrow_udf("struct<score: double, sentences: array<struct<number: int, score: double, "
                     "text: string>>>")
        def score(texts: pa.Array) -> pa.Array:
            by_set, out = [0.0], []
            for data in texts.to_pylist():
                words, sets, sentence = codes.read(data)
                if not words:
                    out.append({"score": 0.0, "sentences": []})
                    continue
                while len(by_set) < len(codes.sets):
                    by_set.append(weights[list(codes.sets[len(by_set)])].sum())
                told = np.flatnonzero(sets)
                z = bias + np.bincount(sentence[told], [by_set[i] for i in sets[told]],
                                       int(sentence[-1]) + 1)
                found = [{"number": int(i), "score": float(1 / (1 + np.exp(-z[i]))), "text": b" ".join(
                    words[np.searchsorted(sentence, i):np.searchsorted(sentence, i, "right")]).decode()}
                    for i in np.flatnonzero(z >= np.log(offending / (1 - offending)))]
                out.append({"score": float(-np.expm1(-np.logaddexp(0, z).sum())), "sentences": found})
            return pa.array(out, kind)

        return score(utf8(text))


def fit_toxicity(docs: DataFrame, sample: DataFrame, traits_kept: int = 2000) -> ToxicityModel:
    """Learn from the documents in ``sample`` (``key, label``), which has a bounded size."""
    labelled = docs.select(F.col("doc_id").alias("key"), utf8("text").alias("text")).join(
        F.broadcast(sample), "key").select("key", "label", "text")
    vocabulary = telling_traits(labelled, traits_kept)
    if not vocabulary:
        return ToxicityModel([], -12.0, np.zeros(1))
    codes = SentenceWords(vocabulary)

    def read_sentences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for label, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                _, sets, sentence = codes.read(text)
                known = [(int(at), place) for at, number in zip(sentence, sets)
                         for place in codes.sets[number]]
                rows.append((label, int(sentence[-1]) + 1 if len(sentence) else 0,
                             [at for at, _ in known], [place for _, place in known]))
            if rows:
                kinds = (pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["label", "sentences", "sentence", "place"])

    rows = labelled.mapInArrow(read_sentences, "label double, sentences bigint, "
                               "sentence array<bigint>, place array<bigint>").collect()
    documents = sorted((r.label, r.sentences, r.sentence, r.place) for r in rows)
    bias, weights = fit_noisy_or([(label, n, np.array(s, np.int64), np.array(p, np.int64))
                                  for label, n, s, p in documents], len(vocabulary))
    return ToxicityModel(vocabulary, bias, weights)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                    threshold: float = 0.3, fit_rows: int = 20_000) -> DataFrame:
    """Score every document; ``labels`` has ``doc_id, toxic``. Returns ``doc_id, held_out, score,
    predicted, sentences``. At most about ``fit_rows`` labelled documents are learnt from."""
    model = fit_toxicity(docs, labelled_sample(labels, "toxic", folds, held_out, fit_rows))
    return (docs.select("doc_id", model.scores("text").alias("_found"))
            .select("doc_id", (~training_rows("doc_id", folds, held_out)).alias("held_out"),
                    F.col("_found.score").alias("score"),
                    (F.col("_found.score") >= threshold).cast("int").alias("predicted"),
                    F.col("_found.sentences").alias("sentences")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document and list its offending sentences."""
    return toxicity_scores(read(spark, folder, "documents").select("doc_id", "text"),
                           read(spark, folder, "labels").select("doc_id", "toxic"))
