import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from riskloom.llm import packing

# Texts made up for the tests.
TEXTS = ["", None, "Der Ärger, it's 42!", "a\x1cb \x1f c", "<|endoftext|> is text", "Word, WORD... wörter: ÄRGER; İ, x²! a.b, |c| d's, s%%% (e). ́f,", "word " * 9000, "é" * 3000, " 　 é x y"]


def plain_ids(folder, text):
    t = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def sequences_of(rows):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    return by


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, documents, tokenizer_dir, tmp_path):
    docs = documents([(i, t, "en", 3) for i, t in enumerate(TEXTS)], ", length int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = packing.packed_documents(spark, str(tmp_path), tokenizer_dir).collect()
    sequences_of(rows)
    for i, text in enumerate(TEXTS):
        ids, own = plain_ids(tokenizer_dir, text), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // packing.SEQUENCE_TOKENS)))
        for r in own:
            part = np.array(ids[r.start : r.start + packing.SEQUENCE_TOKENS], "<u4").tobytes()
            assert (r.length, r.ids_crc32) == (len(part) // 4, zlib.crc32(part))


def test_place_makes_the_squared_counts_smallest():
    rng, bins = np.random.default_rng(1), packing.SumOfSquares(50)
    for length in rng.integers(1, 51, 400):
        before = bins.counts.copy()

        def total(gap):
            after = before.copy()
            after[gap] -= gap < 50
            after[gap - length] += 1
            return int((after[1:50] ** 2).sum())

        choices = {g: total(g) for g in range(length, 51) if g == 50 or before[g]}
        _, offset = bins.place(int(length))
        assert choices[50 - offset] == min(choices.values())


def test_few_sequences_for_many_pieces(spark):
    lengths = np.minimum(4096, np.random.default_rng(2).lognormal(6.3, 1.1, 20_000).astype(int) + 1)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    used = len(sequences_of(packing.pack_sequences(pieces).collect()))
    assert used <= 1.005 * lengths.sum() / 4096 + 8


def test_repeated_rows_and_empty_table(spark):
    kind = "doc_id long, piece int, length long, offset string"
    rows = packing.pack_sequences(spark.createDataFrame([(1, 0, 3000, "x")] * 3 + [(None, 0, 1000, None)], kind)).collect()
    assert len(rows) == 4 and len(sequences_of(rows)) == 3
    assert packing.pack_sequences(spark.createDataFrame([], kind)).count() == 0
