"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels say which documents are toxic, not which words. Words that occur in toxic
documents far more often than chance allows are taken for the toxic tokens of
those documents, and the field is trained on them: a weight for each word and one
for each pair of neighbouring tags. The forward-backward algorithm gives every
word of a text its probability of being toxic in context. A document's score
rests on the largest and on the sum of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import Words, find_words, held_out, sample_by_label, slices, steps

#: Toxic, and other, labelled documents from which at most is learned.
LEARN_FROM = 1500
WORDS = 1 << 18
#: Standard deviations above chance, and documents, at which a word counts as toxic.
ABOVE_CHANCE, LEAST_DOCUMENTS = 6.0, 5
EPOCHS = 30
#: Characters of the texts whose words are tagged together: with more, fewer steps are taken one by one.
CHARS_AT_ONCE = 4_000_000


@dataclass
class Model:
    weights: np.ndarray  # by hashed word: log odds of the toxic tag
    moves: np.ndarray  # factor for each pair of neighbouring tags
    document: np.ndarray  # weights of a document's features and a constant


def word_numbers(words: Words) -> np.ndarray:
    """A number below WORDS for every word, equal for equal words."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    lengths = words.ends - words.starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    codes = words.codes[words.codes > 0].astype(np.uint64)
    mixed = (codes * np.uint64(0x9E3779B97F4A7C15)) ^ ((place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (np.add.reduceat(mixed, begins) >> np.uint64(40)).astype(np.int64) % WORDS


def marginals(weights: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of the toxic tag for every word, and the expected number of each pair of neighbouring tags.

    ``weights`` are log odds of single words; sequence i has the words from ``first[i]`` to ``first[i + 1]``.
    """
    own = np.stack([np.ones(len(weights)), np.exp(np.clip(weights, -30, 30))], axis=1)
    before, after = np.zeros_like(own), np.full((len(first) - 1, 2), 0.5)
    state, pairs = np.ones((len(first) - 1, 2)), np.zeros((2, 2))
    for t, at in enumerate(steps(first)):
        now = (state[: len(at)] @ moves if t else state[: len(at)]) * own[at]
        state[: len(at)] = before[at] = now / now.sum(axis=1, keepdims=True)
    toxic = np.zeros(len(weights))
    starts = np.zeros(len(weights) + 1, bool)
    starts[first] = True
    for at in steps(first, backwards=True):
        both = before[at] * after[: len(at)]
        toxic[at] = both[:, 1] / both.sum(axis=1)
        right = own[at] * after[: len(at)]
        if not starts[at[0]]:
            joint = before[at - 1][:, :, None] * moves * right[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = right @ moves.T
        after[: len(at)] = back / back.sum(axis=1, keepdims=True)
    return toxic, pairs


def features(toxic: np.ndarray, words: Words) -> np.ndarray:
    """For each text: the largest probability of a word, and the logarithm of one plus their sum."""
    top = np.zeros(len(words.counts))
    some = words.counts > 0
    if some.any():
        top[some] = np.maximum.reduceat(toxic, words.first[:-1][some])
    return np.stack([top, np.log1p(words.total(toxic)), np.ones(len(top))], axis=1)


def _toxic_words(numbers: np.ndarray, texts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Whether each hashed word stands in toxic documents far more often than chance allows."""
    seen = np.unique(numbers * len(labels) + texts)
    where, of = seen // len(labels), labels[seen % len(labels)]
    toxic, every = np.bincount(where, of, WORDS), np.bincount(where, minlength=WORDS)
    share = labels.mean()
    return (toxic - every * share > ABOVE_CHANCE * np.sqrt(np.maximum(every, 1) * share * (1 - share))) & (toxic >= LEAST_DOCUMENTS)


def learn(documents: list[tuple[str, int]]) -> Model:
    """The model of texts with their label, 1 for toxic. Without both labels every text is clean."""
    labels = np.array([label for _, label in documents], float)
    if not 0 < labels.sum() < len(labels):
        return Model(np.full(WORDS, -9.0), np.ones((2, 2)), np.array([0.0, 0.0, -3.0]))
    words = find_words([text for text, _ in documents])
    numbers, text_of = word_numbers(words), np.repeat(np.arange(len(labels)), words.counts)
    tags = _toxic_words(numbers, text_of, labels)[numbers] & (labels[text_of] == 1)

    weights, moves = np.full(WORDS, -4.0), np.zeros((2, 2))
    steepness, steepness_moves = np.full(WORDS, 1e-6), np.full((2, 2), 1e-6)
    same = np.repeat(words.first[:-1], words.counts) != np.arange(len(tags))  # not the first of its text
    later = np.flatnonzero(same)
    pairs = np.bincount(tags[later - 1] * 2 + tags[later], minlength=4).reshape(2, 2)
    for _ in range(EPOCHS):
        toxic, expected = marginals(weights[numbers], np.exp(moves), words.first)
        slope = np.bincount(numbers, tags - toxic, WORDS) - 0.01 * (weights + 4)
        slope_moves = (pairs - expected) - 0.01 * moves
        steepness += slope**2
        steepness_moves += slope_moves**2
        weights += slope / np.sqrt(steepness)
        moves += 0.5 * slope_moves / np.sqrt(steepness_moves)
    toxic, _ = marginals(weights[numbers], np.exp(moves), words.first)
    return Model(weights, np.exp(moves), _logistic(features(toxic, words), labels))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def judge(model: Model, texts: list[str]) -> Iterator[tuple[float, list[dict]]]:
    """Score and toxic spans of each text; spans are runs of words that are more likely toxic than not."""
    words = find_words(texts)
    toxic, _ = marginals(model.weights[word_numbers(words)], model.moves, words.first)
    scores = 1 / (1 + np.exp(-features(toxic, words) @ model.document))
    marked = np.flatnonzero(toxic > 0.5)
    of_text = np.searchsorted(marked, words.first)
    for i, begin in enumerate(words.texts):
        own = marked[of_text[i] : of_text[i + 1]]
        runs = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1) if len(own) else []
        yield float(scores[i]), [{"start": int(words.starts[r[0]] - begin), "end": int(words.ends[r[-1]] - begin)} for r in runs]


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``docs(doc_id, text)``.

    ``score`` lies between 0 and 1; ``spans`` are the code points of toxic words.
    A null text counts as empty and gets the score of a text without toxic words.
    Repeated rows stay; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts, CHARS_AT_ONCE):
                scores, spans = zip(*judge(sent.value, texts[part]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def toxic_documents(spark: SparkSession, data_dir: str, each: int = LEARN_FROM) -> DataFrame:
    """The toxicity of every document, learned from at most ``each`` documents of each label, none of them held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn(sample_by_label(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "toxic", each))
    found = score_documents(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
