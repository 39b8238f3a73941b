import hashlib
import re

import numpy as np

from riskloom.llm import pii
from riskloom.llm.bilstm import Tagger

# Personal data made up for the tests.
CARD = "4111 1111 1111 1111"
TEXT = f"é Write to a.b+c@mail.example.com, x@y or @z.de. From 10.0.255.1 and 1.2.3.456, {CARD}; 4111111111111112. Call +1 (555) 010-9999 or +12."


def plain_spans(text):
    """The patterns as they are written, one after the other."""
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and pii.luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    return [(k, *m.span()) for k, pattern, good in kinds for m in re.finditer(pattern, text) if good(m[0])]


def test_strict_spans_equal_the_plain_patterns():
    assert [TEXT[a:b] for _, a, b in pii.strict_spans(TEXT)] == ["a.b+c@mail.example.com", "10.0.255.1", CARD, "+1 (555) 010-9999"]
    rng = np.random.default_rng(8)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1124.@+- (")) for _ in range(40))
        assert pii.strict_spans(text) == plain_spans(text), text


def test_long_runs_take_no_time():
    for piece in ("1", "a", "a@", "1.", "+1 ", "1-"):
        pii.strict_spans(piece * 300_000)


def test_slopes_equal_differences():
    rng, tagger = np.random.default_rng(2), Tagger.fresh(3)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    windows, tags = rng.integers(0, 9, (4, 7)), rng.integers(0, 3, (4, 7))
    slopes, _ = tagger.slopes(windows, tags)
    for name, weights in tagger.p.items():
        for at in list(zip(*(rng.integers(0, min(n, 9), 4) for n in weights.shape))):
            old, losses = weights[at], []
            for change in (1e-2, -1e-2):
                weights[at] = old + change
                losses.append(tagger.slopes(windows, tags)[1])
            weights[at] = old
            assert abs((losses[0] - losses[1]) / 2e-2 - slopes[name][at]) < 2e-3


def made_up_texts(n, seed):
    rng = np.random.default_rng(seed)
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    word = lambda: "".join(rng.choice(list("abcdeno"), rng.integers(2, 9)))
    texts = []
    for _ in range(n):
        card = digits(15)
        card += next(d for d in "0123456789" if pii.luhn(card + d))
        items = [f"{word()}@{word()}.example.com", ".".join(str(x) for x in rng.integers(0, 256, 4)), card, f"+1 ({digits(3)}) 555-{digits(4)}", f"in {digits(4)}", f"token {digits(3)}ab{digits(9)}c"]
        texts.append(" ".join(w for item in items for w in [*(word() for _ in range(8)), item]) + ".")
    return texts


def test_tagger_finds_looser_forms_and_leaves_the_rest(spark, documents):
    tagger = pii.learn(made_up_texts(150, 1))
    rng, found, every = np.random.default_rng(3), 0, 0
    for text in made_up_texts(60, 4):
        kind, start, end = pii.strict_spans(text)[rng.integers(2, 4)]
        item = pii._looser(kind, text[start:end], rng)
        text = text[:start] + item + text[end:]
        every += 1
        found += any(k == kind and a < start + len(item) and start < b for k, a, b in next(pii.find_spans(tagger, [text]))[1])
    assert found > 0.7 * every
    clean = ["one two three. In 1984 we were 25 people, 3 of them new.", "token abc123def456 and 12:30 o'clock", "word " * 1000]
    assert [spans for _, spans in pii.find_spans(tagger, clean)] == [[], [], []]
    new = made_up_texts(40, 2)
    tagged = list(pii.tagged_spans(tagger, new))
    labelled = [pii.strict_spans(t) for t in new]
    found = sum(any(k == k2 and a < b2 and a2 < b for k2, a2, b2 in own) for own, real in zip(tagged, labelled) for k, a, b in real)
    assert found > 0.9 * sum(map(len, labelled))

    odd = [(1, None), (2, ""), (3, TEXT), (3, TEXT), (None, "x " * 100_000 + "a@b.de")]
    rows = pii.redact(pii.find_personal_data(documents([(*r, "en", 4) for r in odd], ", spans int"), tagger)).collect()
    assert [r.text for r in rows[:2]] == [None, ""] and len(rows) == 5
    assert "Write to [EMAIL], x@y" in rows[2].text and "From [IP] and" in rows[2].text and "Call [PHONE] or" in rows[2].text
    assert rows[4].text == "x " * 100_000 + "[EMAIL]"
    assert pii.find_personal_data(documents([]), pii.learn_from(documents([]))).count() == 0


def test_counts_and_digest_of_strict_spans(spark, tmp_path):
    # Made-up addresses and numbers.
    text = "é a@b.co, 10.0.0.1 and 10.0.0.2; 4111 1111 1111 1111; +44 20 7946 0958"
    rows = [(1, text), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    spans = "email:2:8,ip:10:18,ip:23:31,card:33:52,phone:54:70"
    assert got[1][1:5] == (1, 2, 1, 1)
    assert got[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert set(spans.split(",")) <= set(got[1].spans.split(","))
    assert got[2][1:] == got[3][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_very_long_numbers():
    # Made up for the test.
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1 and 000.0.0.255"
    found = [(kind, text[a:b]) for kind, a, b in pii.strict_spans(text) if kind == "ip"]
    assert found == [("ip", "0" * 5000 + ".1.1.1"), ("ip", "000.0.0.255")]
