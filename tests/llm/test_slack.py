import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa

from riskloom.llm import slack

from .test_packing import TEXTS, plain_ids


def test_fullest_equals_trying_every_choice():
    rng = random.Random(1)
    for _ in range(500):
        capacity = rng.choice([5, 12, 30])
        counts = np.zeros(capacity + 1, int)
        for _ in range(rng.randint(1, 5)):
            counts[rng.randint(1, capacity)] += rng.randint(1, 3)
        lengths = np.flatnonzero(counts).tolist()
        sums = (dict(zip(lengths, c)) for c in product(*(range(counts[n] + 1) for n in lengths)))
        best = max(t for c in sums if c[lengths[-1]] and (t := sum(n * k for n, k in c.items())) <= capacity)
        taken = slack.fullest(counts, capacity)
        assert taken[lengths[-1]] >= 1 and all(1 <= k <= counts[n] for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == best


def check(rows, capacity):
    """Every document is whole, and every sequence full or a power of two without gaps."""
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in documents.values():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert {sum(r.length for r in own)} == {r.doc_tokens for r in own}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert total == capacity or (total < capacity and total & (total - 1) == 0)
    return documents


def test_pieces_hold_the_tokenizers_ids(spark, documents, tokenizer_dir, tmp_path):
    texts = [*TEXTS, "Été... é! ß, naïve\xa0café;", ". , a.b ...,"]
    documents([(i, t, "en", 3) for i, t in enumerate(texts)], ", length int").write.parquet(str(tmp_path / "documents.parquet"))
    rows = slack.documents_without_slack(spark, str(tmp_path), tokenizer_dir).collect()
    for doc_id, own in check(rows, 2048).items():
        ids = plain_ids(tokenizer_dir, texts[doc_id])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_few_documents_are_cut():
    rng, packer, placed = np.random.default_rng(2), slack.SlackPacker(2048), []
    lengths = rng.lognormal(6.3, 1.1, 20_000).astype(int) + 1
    for i, n in enumerate(lengths.tolist()):
        placed += packer.add(i, n)
        if i % 1000 == 999:
            placed += packer.place(512 * 2048)
    placed += packer.place()
    whole = {p[0] for p in placed if p[2] == lengths[p[0]]}
    assert len(whole) >= 0.998 * (lengths <= 2048).sum()
    assert sum(p[2] for p in placed) == lengths.sum()
    assert packer.sequences <= lengths.sum() // 2048 + 11


def test_lengths_that_never_fit_are_cut():
    packer = slack.SlackPacker(100)
    placed = [*packer.add("a", 60), *packer.add("b", 60), *packer.add("c", 60), *packer.place()]
    used = {}
    for _, _, length, sequence, _ in placed:
        used[sequence] = used.get(sequence, 0) + length
    assert sorted(used.values()) == [16, 64, 100]


def test_repeated_rows_nulls_and_empty_table(spark, documents, tokenizer_dir):
    file = f"{tokenizer_dir}/{slack.TOKENIZER_FILE}"
    rows = slack.pack_documents(documents([(1, "a b c")] * 3 + [(None, None)] * 2), file).collect()
    assert sum(r.length for r in rows) == 3 * 4 + 2
    assert slack.pack_documents(documents([]), file).count() == 0


def test_ids_are_remembered_within_bounds(tokenizer_dir):
    with open(f"{tokenizer_dir}/{slack.TOKENIZER_FILE}", encoding="utf-8") as f:
        encode = slack.WordIds(f.read(), remembered=5)
    texts = ["one two three", "four, FIVE six.", "seven One", "x" * 99]
    for _ in range(3):
        assert [np.frombuffer(x, "<u4").tolist() + [1] for x in encode(pa.array(texts))] == [plain_ids(tokenizer_dir, t) for t in texts]
    assert len(encode.known) <= 10
