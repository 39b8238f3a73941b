"""Language identification of whole texts, also where languages change within one.

Each word gets a score for each language from its character trigrams. The script
of a word leaves only the languages that use it. The Viterbi algorithm then finds
the best language of every word of a text, where a change costs a penalty, and so
labels spans rather than single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.words import Words, find_words, held_out, sample_by_label, slices, steps

#: First code point of each script's range, and the script; 0 stands for all others.
SCRIPTS = [
    (0x0, 1), (0x250, 0), (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x700, 0), (0x900, 7), (0x980, 0),
    (0xE00, 8), (0xE80, 0), (0x10A0, 9), (0x1100, 10), (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 11),
    (0x3100, 0), (0x3400, 12), (0xA000, 0), (0xAC00, 10), (0xD7B0, 0), (0xF900, 12), (0xFB00, 1), (0xFB07, 0), (0x20000, 12), (0x323B0, 0),
]
#: Documents of each language from which at most is learned.
LEARN_FROM = 500
TRIGRAMS = 1 << 16
SWITCH = 12.0
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    trigrams: np.ndarray  # log probability by hashed trigram and language
    uses: np.ndarray  # whether a language uses a script


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram around every letter, and where each word's begin."""
    at = np.flatnonzero(words.codes)
    c = words.codes
    hashed = ((c[at - 1] * 0x9E3779B1 + c[at]) * 0x85EBCA6B + c[at + 1]) & 0xFFFFFFFF
    lengths = words.ends - words.starts
    return (hashed * 0xC2B2AE35 >> 11) % TRIGRAMS, np.cumsum(lengths) - lengths


def _scripts(words: Words) -> np.ndarray:
    begins, scripts = np.array(SCRIPTS).T
    return scripts[np.searchsorted(begins, words.codes[words.starts], side="right") - 1]


def learn(texts: list[tuple[str, str]]) -> Model:
    """The model of texts with their language."""
    languages = sorted({lang for _, lang in texts})
    counts, scripts = np.full((TRIGRAMS, len(languages)), 0.1), np.zeros((13, len(languages)))
    for i, lang in enumerate(languages):
        own = [t for t, x in texts if x == lang]
        for part in slices(own):
            words = find_words(own[part])
            counts[:, i] += np.bincount(_trigrams(words)[0], minlength=TRIGRAMS)
            scripts[:, i] += np.bincount(_scripts(words), minlength=13)
    return Model(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), scripts > 0.01 * scripts.sum(axis=0))


def label_words(model: Model, words: Words, switch: float = SWITCH) -> np.ndarray:
    """The number of the language of every word, -1 where no language uses its script."""
    hashed, begins = _trigrams(words)
    scores = np.add.reduceat(model.trigrams[hashed], begins, axis=0) if len(begins) else np.zeros((0, len(model.languages)), np.float32)
    allowed = model.uses[_scripts(words)]
    scores[~allowed] = -1e6
    scores[~allowed.any(axis=1)] = 0
    best, moves = np.zeros((len(words.first) - 1, len(model.languages))), np.zeros(scores.shape, np.int8)
    own = np.arange(len(model.languages), dtype=np.int8)
    for at in steps(words.first):
        now = best[: len(at)]
        top = now.argmax(axis=1)
        leap = now[np.arange(len(at)), top][:, None] - switch
        moves[at] = np.where(now >= leap, own, top[:, None])
        np.maximum(now, leap, out=now)
        now += scores[at]
    labels, state = np.zeros(len(scores), np.int8), best.argmax(axis=1)
    for at in steps(words.first, backwards=True):
        labels[at] = state[: len(at)]
        state[: len(at)] = moves[at, state[: len(at)]]
    labels[~allowed.any(axis=1)] = -1
    return labels


def identify(model: Model, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
    """Language, score and labelled spans of each text."""
    words = find_words(texts)
    labels, lengths = label_words(model, words), words.ends - words.starts
    letters = words.total((labels[:, None] == np.arange(len(model.languages))) * lengths[:, None])
    letters_all = words.total(lengths)
    changes = np.flatnonzero(np.diff(labels, prepend=-2) != 0)
    changes = np.union1d(changes, words.first[:-1][words.counts > 0])
    stops = np.append(changes[1:], len(labels)) - 1
    of_text = np.searchsorted(changes, words.first)
    for i, begin in enumerate(words.texts):
        if not letters_all[i]:
            yield UNKNOWN, 0.0, []
            continue
        spans = [
            {"start": int(words.starts[a] - begin), "end": int(words.ends[b] - begin), "lang": model.languages[labels[a]]}
            for a, b in zip(changes[of_text[i] : of_text[i + 1]], stops[of_text[i] : of_text[i + 1]])
            if labels[a] >= 0
        ]
        top = int(letters[i].argmax())
        yield model.languages[top], float(letters[i, top] / letters_all[i]), spans


def identify_languages(docs: DataFrame, model: Model, keep: str = "doc_id") -> DataFrame:
    """``lang_pred, score, spans`` of every row of ``docs(text)``, beside its column ``keep``.

    ``lang_pred`` has most of the text's letters, ``score`` is its share of them;
    ``spans`` are code points with their language. A text that is null or has no
    letter is ``und`` with score 0. Texts in a script that no language uses get
    the first language with score 0. Repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts):
                langs, scores, found = zip(*identify(sent.value, texts[part]))
                columns = [batch.column(0)[part], pa.array(langs), pa.array(scores), pa.array(found, spans)]
                yield pa.RecordBatch.from_arrays(columns, [keep, "lang_pred", "score", "spans"])

    texts = docs.select(keep, F.coalesce("text", F.lit("")).alias("_text"))
    found = StructType.fromDDL("lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
    return texts.mapInArrow(run, StructType([texts.schema[keep], *found]))


def learn_from(docs: DataFrame, each: int = LEARN_FROM) -> Model:
    """The model of at most ``each`` documents of each language of ``docs(doc_id, text, lang)``, none of them held out."""
    texts = sample_by_label(docs, docs, "lang", each)
    return learn(texts or [("", UNKNOWN)])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, learn_from(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
