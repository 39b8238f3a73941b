import hashlib
import re

import numpy as np
import pytest

from riskloom.llm import exact, fuse
from riskloom.llm.rows import named_rows


def brute(rows):
    groups = {}
    for i, (doc_id, text, *_) in enumerate(rows):
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, i, doc_id))
    out = []
    for text, members in groups.items():
        keep = min(members)
        out += [(m[4], keep[4], len(members), hashlib.sha256(text.encode()).hexdigest()) for m in members]
    return sorted(out, key=str), len(groups)


def odd_rows():
    # Texts made up for the test.
    rng = np.random.default_rng(4)
    words = ["a b", "ab", "a\x0bb ", "c", "", None, " ", "\xa0", "ä d", "äd"] + ["t%d" % i for i in range(60)]
    rows = [(i, words[rng.integers(len(words))]) for i in range(300)]
    return rows + rows[:5] + [(None, "ab"), (None, "only here"), (1000, "long " * 50_000), (1001, "long" * 50_000)]


@pytest.mark.parametrize("digits", [64, 1])  # one hex digit: nearly all digests are shared by different texts
def test_decisions_equal_brute_force(spark, documents, digits):
    rows = odd_rows()
    got = exact.find_copies(named_rows(documents([(*r, "en", True) for r in rows], ", kept boolean")), digits).collect()
    expected, groups = brute(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark, documents):
    assert exact.find_copies(named_rows(documents([]))).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 17, 3000, 100_000])
def test_filters_miss_no_key_and_let_few_others_through(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 2**64, (2, max(n, 20_000)), np.uint64)
    made = fuse.build(np.r_[keys[:n], keys[: n // 2]])
    assert fuse.contains(made, keys[:n]).all()
    assert fuse.contains(made, others).mean() < 0.01
    assert len(made) < 1.4 * n + 100  # small sets need more room for a key


def test_screening_keeps_every_known_digest(spark, documents, monkeypatch):
    monkeypatch.setattr(exact, "FILTER_KEYS", 50)  # several filters
    rows = exact.numbered_texts(named_rows(documents([(i, "text %d" % i) for i in range(600)])))
    snapshot = exact.take_snapshot(rows.where("doc_id < 300"))
    assert snapshot.buckets == 6
    screened = exact.screen(exact.group_rows(rows), snapshot).select("best.doc_id", "maybe").collect()
    assert len(screened) == 600
    assert all(r.maybe for r in screened if r.doc_id < 300)
    assert sum(r.maybe for r in screened) < 330
