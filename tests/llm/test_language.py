import os

import numpy as np

from riskloom.llm import language
from riskloom.llm.words import find_words, held_out

# Texts made up for the tests.
SAMPLES = {
    "en": "the river runs through the old town and people walk there with their dogs when the weather is good",
    "de": "der fluss fließt durch die alte stadt und die leute gehen dort mit ihren hunden wenn das wetter schön ist",
    "ru": "река течет через старый город и люди гуляют там со своими собаками когда погода хорошая",
}


def model():
    return language.learn([(t, lang) for lang, t in SAMPLES.items()])


def test_best_path_equals_all_paths():
    from itertools import product

    m, words = model(), find_words(["the old stadt und город wenn", "", "dogs"])
    hashed, begins = language._trigrams(words)
    scores = np.add.reduceat(m.trigrams[hashed], begins, axis=0)
    scores[~m.uses[language._scripts(words)]] = -1e6
    for a, b in zip(words.first, words.first[1:]):
        paths = {p: sum(scores[a + i, x] for i, x in enumerate(p)) - 3 * sum(x != y for x, y in zip(p, p[1:])) for p in product(range(3), repeat=b - a)}
        assert tuple(language.label_words(m, words, 3.0)[a:b]) == max(paths, key=paths.get)


def test_mixed_texts_get_spans():
    text = SAMPLES["en"] + ". 12 " + SAMPLES["de"] + " !! " + SAMPLES["ru"]
    lang, score, spans = next(language.identify(model(), [text]))
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert [text[s["start"] : s["end"]] for s in spans] == list(SAMPLES.values())
    assert lang == "de" and 0.3 < score < 0.5


def test_odd_rows(spark, documents):
    odd = [(1, None), (2, "123 ..."), (3, ""), (None, "the old town"), (5, "ἀρχή λόγος"), (6, "die alte stadt " * 30_000), (6, "İ der fluss")]
    rows = language.identify_languages(documents([(*r, "xx", 9.0) for r in odd], ", score double"), model()).collect()
    assert [(r.doc_id, r.lang_pred) for r in rows if r.doc_id != 5] == [(1, "und"), (2, "und"), (3, "und"), (None, "en"), (6, "de"), (6, "de")]
    assert all(0 <= r.score <= 1 for r in rows) and next(r.score for r in rows if r.doc_id == 5) == 0
    assert language.identify_languages(documents([]), language.learn_from(documents([]))).count() == 0


def test_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{d}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = language.document_languages(spark, d).join(docs, "doc_id").where(held_out()).collect()
    assert len(rows) > 100 and all(r.held_out for r in rows)
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
