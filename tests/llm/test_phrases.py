import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import phrases


def brute_phrases(rows, longest, least, top):
    """The same rule over plain counters, for (text, lang) rows."""
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in frequent.items():
            longer = (b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * b < 50 * a for b in longer):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up(seed, size):
    rng = random.Random(seed)
    words = ["Of", "the", "THE", "a", "é", "É", "new", "york", "city", "x\xa0y", "z\x1c"] + [f"w{i}" for i in range(40)]
    signs = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " : "]
    return [("".join(rng.choice(words[: rng.choice([3, 9, 50])]) + rng.choice(signs) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None])) for _ in range(size)]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 25), (2, 2, 5)])
def test_phrases_equal_plain_counting(spark, documents, longest, least, top):
    rows = [*made_up(longest, 400), (None, "en"), ("", None), ("solo", "fr")]
    docs = documents([(i, t, lang, 7) for i, (t, lang) in enumerate(rows)], ", rank int")
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, longest, least, top).collect())
    assert got == brute_phrases(rows, longest, least, top) and len(got) > 10


def test_very_frequent_prefixes_are_split(spark, documents, monkeypatch):
    """With nearly every prefix counted as very frequent, the result is the same."""
    monkeypatch.setattr(phrases, "HEAVY", 100_000)
    rows = made_up(9, 300)
    got = sorted(tuple(r) for r in phrases.mine_phrases(documents([(i, *r) for i, r in enumerate(rows)]), 3, 5).collect())
    assert got == brute_phrases(rows, 3, 5, 2000)


def test_words_of_odd_texts():
    words, of, piece = phrases.pieces(pa.array(["A b.C", None, "", "\tÉa ,, ", "d"])[1:])
    assert (words.to_pylist(), of.tolist()) == (["Éa", "d"], [2, 3])
    words, of, piece = phrases.pieces(pa.array(["A b.C", "d e\n"]))
    assert words.to_pylist() == ["a", "b", "c", "d", "e"] and of.tolist() == [0, 0, 0, 1, 1]
    assert [int(x) for x in piece[1:] != piece[:-1]] == [0, 1, 1, 0]


def test_scores_past_64_bits(spark):
    big = 3_000_000_000_017
    rows = [(["a"], big), (["b"], big + 5), (["a", "b"], big - 1)]
    table = spark.createDataFrame([("en", w, f) for w, f in rows], "lang string, words array<string>, f long")
    table = table.withColumn("phrase", F.array_join("words", " ")).withColumn("heavy", F.lit(False))
    (r,) = phrases.score_phrases(table).collect()
    assert r.score == 10**6 * (big - 1) ** 2 // (big * (big + 5))


def test_no_words(spark, documents):
    assert phrases.mine_phrases(documents([])).count() == 0
    assert phrases.mine_phrases(documents([(1, None), (2, " .")])).count() == 0


def test_a_long_text(spark, documents):
    rows = [("red blue " * 400_000, "en"), ("red " * 12, "en")]
    got = sorted(tuple(r) for r in phrases.mine_phrases(documents([(i, *r) for i, r in enumerate(rows)])).collect())
    assert got == brute_phrases(rows, 3, 10, 2000)
