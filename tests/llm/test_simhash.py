import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import simhash
from riskloom.llm.components import connected_components
from riskloom.llm.rows import named_rows


def brute_components(values, bits):
    values, names = sorted(set(values)), {}
    for v in values:
        if v in names:
            continue
        names[v], todo = v, [v]
        while todo:
            x = todo.pop()
            for y in values:
                if y not in names and ((x ^ y) & (2**64 - 1)).bit_count() <= bits:
                    names[y] = v
                    todo.append(y)
    return names


def clustered(seed, centres=30, each=12):
    rng = np.random.default_rng(seed)
    values = []
    for centre in rng.integers(-(2**63), 2**63, centres):
        x = int(centre)
        for _ in range(each):
            values.append(x)
            for bit in rng.integers(0, 63, rng.integers(1, 4)):
                x ^= 1 << int(bit)
    return values


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four five  one\x0btwo three FOUR Ünder"
    words = "one two three four five one two three four Ünder".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint(" Two Words ") == xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("count,bits", [(10, 4), (10**6, 4), (10**10, 4), (1000, 2)])
def test_close_values_agree_under_a_mask(count, bits):
    rng, masks = np.random.default_rng(3), simhash.block_masks(count, bits)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
        assert any(not flipped & m & (2**64 - 1) for m in masks)


@pytest.mark.parametrize("group", [50_000, 5])
def test_components_equal_brute_force(spark, group):
    values = clustered(5) + [0, 1, 3, -1]
    frame = spark.createDataFrame([(v,) for v in values * 2], "fingerprint long")
    got = {r.vertex: r.component for r in simhash.close_components(frame, 4, group).collect()}
    assert {v: got.get(v, v) for v in set(values)} == brute_components(values, 4)


def test_connected_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = spark.createDataFrame([*chain, (7, 7), (None, 3), (9, 8), (8, 9)], "x long, y long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), 8: 8, 9: 8}


def test_documents_with_copies_and_odd_rows(spark, documents):
    # Texts made up for the test: long enough that one changed word moves few bits.
    rng = np.random.default_rng(9)
    text = " ".join("w%d" % i for i in rng.integers(0, 900, 3000))
    odd = [(5, text), (3, text + " more"), (8, "something else"), (9, None), (4, " "), (None, text), (8, "something else")]
    docs = documents([(*r, "en", "x") for r in odd], ", component_id string")
    rows = simhash.near_duplicates(named_rows(docs)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 3), (3, 3), (4, 4), (5, 3), (8, 8), (8, 8), (9, 4)]
    assert {r.fingerprint for r in rows if r.component_id == 4} == {"0" * 16}
    assert simhash.near_duplicates(named_rows(documents([]))).count() == 0
