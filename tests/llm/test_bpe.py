import base64
import hashlib
import os

import tiktoken

from riskloom.llm import bpe

# Texts made up for the tests.
TEXTS = ["", None, "It's  a test\n\n of 123 ids...", " \t ", "naïve ßtraße 北京 \U0001f600", "a1 " * 40_000, "x" * 100_000, " " * 70_000 + "we'll '" + "s" * 9]


def plain_encoding(folder):
    lines = open(os.path.join(folder, bpe.RANK_FILE), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_plain_tiktoken_and_decode_to_the_text(spark, documents, tokenizer_dir):
    docs = documents([(i, t, "en", 7) for i, t in enumerate(TEXTS)] + [(None, "again", "en", 7)] * 2, ", ids int")
    path = os.path.join(tokenizer_dir, bpe.RANK_FILE)
    rows = bpe.decode_ids(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    plain = plain_encoding(tokenizer_dir)
    for r in rows:
        text = "again" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert list(r.ids) == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_pieces_of_long_texts_end_at_safe_places(tokenizer_dir):
    plain = plain_encoding(tokenizer_dir)
    text = "It's 42nd, we'll   see!\n\n  'tis x1'll " * 30
    for size in range(1, 60):
        pieces = list(bpe.safe_pieces(text, size))
        assert len(pieces) > 1 and "".join(pieces) == text
        assert [i for p in pieces for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text)


def test_round_trip_digests(spark, documents, tokenizer_dir, tmp_path):
    documents([(1, "Two words"), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in bpe.token_round_trip(spark, str(tmp_path), tokenizer_dir).collect()}
    ids = plain_encoding(tokenizer_dir).encode_ordinary("Two words")
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Two words").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_empty_table(spark, documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, bpe.RANK_FILE)
    assert bpe.decode_ids(bpe.encode_texts(documents([]), path), path).count() == 0


def test_very_long_white_space(tokenizer_dir):
    """Up to some length the plain encoder can do it too; far beyond, the ids still give the text back."""
    plain = plain_encoding(tokenizer_dir)
    for before, after in (("", ""), ("a", ""), ("", "b"), ("a.", "\u00e9"), ("a ", "!"), ("x", "9 y")):
        for blank in (" ", "\n", " \t", "\u3000", " \n"):
            text = before + blank * 40_000 + after + " more" * 9 + blank * 9000 + blank * 20_000
            assert bpe.encode_text(plain, text) == plain.encode_ordinary(text)
    text = "one" + " " * 2_000_000 + "two" + "\n" * 1_500_000
    assert plain.decode(bpe.encode_text(plain, text)) == text
    assert bpe.encode_text(plain, " " * 2_000_000 + "two")[-1:] == plain.encode_ordinary(" two")
