import hashlib
import random
import re

import numpy as np
import pytest

from riskloom.llm import repeats


def brute_runs(words):
    """Every run, by trying each period at each place."""
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, p, n) for (s, n), p in runs.items())


def texts(seed):
    """Word lists with planted repeats of all lengths, over few and over many words."""
    rng = random.Random(seed)
    words = []
    while len(words) < rng.choice([3, 40, 150]):
        unit = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 60)]
    return words


def by_hand(runs):
    return [(int(s), int(p), int(n)) for s, n, p in runs]


def test_runs_equal_brute_force_in_any_steps():
    every = [texts(seed) for seed in range(600)]
    for words, runs in zip(every, repeats.runs_of([np.array(w) for w in every])):
        assert by_hand(runs) == brute_runs(words)
    for seed, words in enumerate(every[:200]):
        rng, catcher, at = random.Random(seed), repeats.SquareCatcher(), 0
        while at < len(words):
            step = rng.randint(1, 20)
            catcher.append(np.array(words[at : at + step]))
            at += step
            assert by_hand(catcher.runs()) == brute_runs(words[:at])


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_runs(words)
    gone = {i for s, p, n in runs for i in range(s + p, s + n)}
    lines = "".join(f"{s},{n},{p}\n" for s, p, n in runs)
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, " ".join(w for i, w in enumerate(words) if i not in gone))]
    return len(runs), *digests


def test_report_of_odd_texts(spark, documents):
    # Texts made up for the test.
    odd = ["", None, " \n", "no no no no no no no", "a b " * 4 + "c", "\x0ba\x0cb a\x1cb é　é", "x y z " * 5 + "x y z z z z z z z", "a a a a a", "one " * 3000 + "end", *(" ".join(map(str, texts(s))) for s in range(60))]
    rows = repeats.run_report(documents([(i, t, "en", "?") for i, t in enumerate(odd)] + [(None, odd[4], None, "?")] * 2, ", strongest string")).collect()
    assert len(rows) == len(odd) + 2 and rows[-1] == rows[-2]
    for r in rows[:-2]:
        assert (r.n_runs, r.runs_sha256, r.collapsed_sha256) == expected(odd[r.doc_id]), odd[r.doc_id]
    # "x y z" five times and "x y z" again make 18 words; the z at their end then run seven times.
    assert rows[6][1:6] == (2, 17, 7, 1, 7000)
    assert rows[4][1:6] == (1, 0, 8, 2, 4000)
    assert rows[0][1:6] == (0, None, None, None, None)
    assert repeats.run_report(documents([])).count() == 0


@pytest.mark.parametrize("unit", [1, 7, 100_000])
def test_a_million_words(unit):
    """Long texts are appended in steps, and runs go on across them."""
    words = np.concatenate([np.arange(500), 600 + np.arange(1_200_000) % unit, [5]])
    (runs,) = repeats.runs_of([words])
    assert runs.tolist() == [[500, 1_200_000, unit]]


def test_equal_shares_go_to_the_first():
    assert repeats.strongest(np.array([[9, 8, 2], [3, 12, 3], [3, 16, 4]])).tolist() == [3, 12, 3]
