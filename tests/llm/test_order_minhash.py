import hashlib

import numpy as np
import pytest

from riskloom.llm import order_minhash as omh


def words(seed, n=400):
    # Texts made up for the tests.
    return " ".join("%x" % i for i in np.random.default_rng(seed).integers(0, 1 << 20, n))


def test_likeness_follows_edits_and_order():
    text = words(1)
    near = [omh.likeness(omh.fingerprint(text), omh.fingerprint(text[:k] + words(2)[: len(text) - k])) for k in (len(text), 2500, 1800, 1000, 0)]
    assert near[0] == 1 and near[-1] < 0.05 and near == sorted(near, reverse=True)
    halves = text[len(text) // 2 :] + text[: len(text) // 2]
    assert omh.likeness(omh.fingerprint(text), omh.fingerprint(halves)) < 0.75  # the same k-mers in another order
    assert omh.likeness(omh.fingerprint("ab" * 50), omh.fingerprint("ab" * 500)) < 0.5  # the same k-mers in another number


@pytest.mark.parametrize("ids", [[4, 9, 2, 700, None, 2, 31], [5], []])
def test_next_documents_and_odd_rows(spark, documents, ids):
    texts = [words(i, 20 * i) for i in range(len(ids))]
    if len(ids) > 2:
        texts[1], texts[2] = None, "é"
    docs = documents([(i, t, "en", 1) for i, t in zip(ids, texts)], ", after int")
    rows = {(r.doc_id, r.n_chars): r for r in omh.compare_with_next(docs).collect()}
    assert len(rows) == len(ids)
    # Rows with the same id stand in any order, but always the same one.
    order = sorted(zip(ids, texts), key=lambda r: (r[0] is not None, r[0] or 0))
    for i, (doc_id, text) in enumerate(order):
        following = order[(i + 1) % len(order)]
        row = rows[doc_id, len(text or "")]
        if 2 not in (doc_id, following[0]):
            assert row.edited == omh.edited(text or "", following[1] or "")
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_digest_of_the_edited_text(spark, documents, tmp_path):
    documents([(1, "abcde"), (2, "x")]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in omh.document_fingerprints(spark, str(tmp_path)).collect()}
    assert rows[1].edited_sha256 == hashlib.sha256(b"abcx").hexdigest()
    assert rows[2].edited_sha256 == hashlib.sha256(b"x").hexdigest() and rows[2].near_edited == 1


def test_a_far_off_id_leaves_ranges_even(spark, documents):
    docs = documents([(i, "x") for i in [*range(1000), 10**15]]).select("doc_id", "text")
    rows = omh.in_ranges(docs, 10).where("not after").groupBy("range").count().collect()
    assert sum(r["count"] for r in rows) == 1001 and max(r["count"] for r in rows) < 200
