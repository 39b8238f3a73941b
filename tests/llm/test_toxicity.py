import os
from itertools import product

import numpy as np

from riskloom.llm import toxicity

# Texts made up for the tests; "grumble" stands for a toxic word.
RNG = np.random.default_rng(6)
PLAIN = [" ".join("w%s" % "abcdefghij"[i] for i in RNG.integers(0, 10, 30)) for _ in range(120)]
LABELLED = [(t, 0) for t in PLAIN[:80]] + [(t + " grumble " + t, 1) for t in PLAIN[80:]]


def test_marginals_equal_a_sum_over_all_taggings():
    weights, moves, first = RNG.normal(size=9), np.array([[2.0, 0.3], [0.5, 1.5]]), np.array([0, 4, 4, 5, 9])
    toxic, pairs = toxicity.marginals(weights, moves, first)
    expected, expected_pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        total, sums, joint = 0, np.zeros(b - a), np.zeros((2, 2))
        for tags in product((0, 1), repeat=b - a):
            p = np.exp(sum(weights[a + i] for i, t in enumerate(tags) if t)) * np.prod([moves[x] for x in zip(tags, tags[1:])])
            total, sums = total + p, sums + p * np.array(tags)
            for x in zip(tags, tags[1:]):
                joint[x] += p
        expected[a:b], expected_pairs = sums / total, expected_pairs + joint / total
    assert np.allclose(toxic, expected) and np.allclose(pairs, expected_pairs)


def test_toxic_words_are_found_in_new_texts(spark, documents):
    model = toxicity.learn(LABELLED)
    odd = [(1, "Oh GRUMBLE, you"), (2, "wa wb wc"), (3, None), (3, ""), (None, "wa " * 90_000 + "grumble"), (5, "12 !")]
    rows = toxicity.score_documents(documents([(*r, "en", "x") for r in odd], ", score string"), model).collect()
    assert [r.score >= 0.5 for r in rows] == [True, False, False, False, True, False]
    assert [(s.start, s.end) for s in rows[0].spans] == [(3, 10)]
    assert [(s.start, s.end) for s in rows[4].spans] == [(270_000, 270_007)]
    assert toxicity.score_documents(documents([]), toxicity.learn([])).count() == 0


def test_held_out_documents_are_told_apart(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxic_documents(spark, d).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    wins = np.mean([(t > c) + 0.5 * (t == c) for t in toxic for c in clean])
    print("AUC", wins, "recall", np.mean(np.array(toxic) >= 0.5), "false", np.mean(np.array(clean) >= 0.5))
    assert wins > 0.8
    assert np.mean(np.array(clean) >= 0.5) < 0.1
