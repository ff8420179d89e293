"""Tokenisation against the tokenizers library, and exact round trips of the token files."""

import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweave.llm import bpe, jobs, token_counts, token_files
from riskweave.llm.word_ids import WordEncoder, tokenizer_file

# Made-up texts with unusual characters, white space and special strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "  a\t b\x1cc",
    "Don't STOP<|endoftext|>now <|startoftext|> ",
    "a  \n\n b \n",
    "ΑΣ ΣΑΣ. İstanbul ǅ 12345 a1b2",
    "é ́x ab\u0085cd ef",
    "'s 'S it's 're're we'll",
    "漢字かな交じり 🎉🎉 ½²",
    "ſt ﬁne ẞÿ",
    "=" * 50 + " " * 20 + "x",
    "x" * 5000,
    "aaaaaaa aaaaaaaaaaaa",
    "same words same words",
    "same words same words",
]


def random_texts(n: int) -> list[str]:
    r = random.Random(4)
    mixed = ["".join(r.choice("ab e'\n\t.1é漢|<") for _ in range(r.randint(1, 60))) for _ in range(n)]
    return mixed + ["".join(r.choice("etaonihrs ") for _ in range(r.randint(1, 200))) for _ in range(n)]


def library_ids(vocabulary: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_file(vocabulary))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_word_ids_equal_the_library():
    texts = ODD_TEXTS + random_texts(1000)
    encoder = WordEncoder(tokenizer_file(jobs.WORD_VOCABULARY))
    found = [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts]
    assert found == library_ids(jobs.WORD_VOCABULARY, texts)


def test_bpe_equals_the_library_and_decodes_like_it():
    texts = ODD_TEXTS + random_texts(1000)
    encoder = bpe.ByteBpe(tokenizer_file(jobs.BYTE_VOCABULARY))
    found = [np.frombuffer(ids, "<u4") for ids in encoder.encode(texts)]
    expected = library_ids(jobs.BYTE_VOCABULARY, texts)
    assert [ids.tolist() for ids in found] == expected
    tokenizer = Tokenizer.from_str(tokenizer_file(jobs.BYTE_VOCABULARY))
    assert [encoder.decode(ids) for ids in found] == [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]
    assert encoder.decode(found[10][:-1]) == tokenizer.decode(expected[10][:-1], skip_special_tokens=False)


def test_compatible_pairs_are_those_that_merging_keeps():
    tables = bpe.ByteBpe(tokenizer_file(jobs.BYTE_VOCABULARY))._tables
    r = np.random.default_rng(3)
    tokens = np.array([i for i in range(50256) if tables.merge(tables.token_bytes[i]) == [i]])
    left, right = r.choice(tokens, (2, 20000))
    expected = [tables.merge(tables.token_bytes[a] + tables.token_bytes[b]) == [a, b] for a, b in zip(left, right)]
    assert tables.compatible(left, right).tolist() == expected


def test_long_word_merges_like_short_ones():
    tables = bpe.ByteBpe(tokenizer_file(jobs.BYTE_VOCABULARY))._tables
    word = random.Random(1).choices(b"etaonihrsdl", k=50)
    assert tables.merge(bytes(word)) == tables._merge_long([tables.byte_ids[b] for b in word])


def test_token_counts_of_a_table(spark):
    rows = [(i, text, "kept") for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens string")
    found = token_counts.token_counts(docs, tokenizer_file(jobs.WORD_VOCABULARY))
    assert found.columns == ["doc_id", "text", "n_bytes", "n_tokens"]
    counts = {row.doc_id: (row.n_bytes, row.n_tokens) for row in found.collect()}
    expected = library_ids(jobs.WORD_VOCABULARY, ODD_TEXTS)
    assert counts == {i: (len((text or "").encode()), len(expected[i])) for i, text in enumerate(ODD_TEXTS)}
    assert token_counts.token_counts(docs.limit(0), tokenizer_file(jobs.WORD_VOCABULARY)).count() == 0


def test_encode_and_decode_a_table(spark):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, text string")
    found = bpe.encode_and_decode(docs, tokenizer_file(jobs.BYTE_VOCABULARY)).orderBy("doc_id").collect()
    assert [row.ids for row in found] == library_ids(jobs.BYTE_VOCABULARY, ODD_TEXTS)
    assert [row.decoded for row in found] == [text or "" for text in ODD_TEXTS]
    assert bpe.encode_and_decode(docs.limit(0), tokenizer_file(jobs.BYTE_VOCABULARY)).count() == 0


def brute_force_bits(counts: list[int], max_bits: int) -> int:
    """Fewest bits of any code whose lengths satisfy Kraft's inequality."""
    best = None

    def place(i: int, room: int, bits: int) -> None:
        nonlocal best
        if best is not None and bits >= best:
            return
        if i == len(counts):
            best = bits
            return
        for size in range(1, max_bits + 1):
            if room >= 1 << (max_bits - size):
                place(i + 1, room - (1 << (max_bits - size)), bits + size * counts[i])

    place(0, 1 << max_bits, 0)
    return best


@pytest.mark.parametrize("max_bits", [3, 4])
def test_code_lengths_are_the_shortest_within_the_limit(max_bits):
    r = np.random.default_rng(max_bits)
    for _ in range(20):
        counts = r.integers(1, 200, r.integers(2, 7))
        lengths = token_files.code_lengths(counts, max_bits).astype(int)
        assert lengths.max() <= max_bits
        assert int((lengths * counts).sum()) == brute_force_bits(counts.tolist(), max_bits)


@pytest.mark.parametrize("n", [1, 127, 128, 129, 4000])
def test_huffman_round_trip(n):
    counts = (1e9 / np.arange(1, 50000) ** 1.3).astype(np.int64)
    code = token_files.HuffmanCode(token_files.code_lengths(counts))
    ids = np.random.default_rng(n).choice(len(counts), n, p=counts / counts.sum())
    assert (code.decode(*code.encode(ids), n) == ids).all()


def test_token_files_return_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    texts = ODD_TEXTS + random_texts(200)
    rows = [(1000 - i, text) for i, text in enumerate(texts)] + [(None, "no key"), (500, "repeated key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = tempfile.mkdtemp() + "/files"
    token_files.write_token_files(docs, tokenizer_file(jobs.WORD_VOCABULARY), path)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    keys = [row.doc_id for row in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(keys) == len(rows)
    at = 0
    for row in found:
        assert row.start == at
        at += len(row.ids) // 4
    expected = library_ids(jobs.WORD_VOCABULARY, [text for _, text in rows])
    written = sorted((key is not None, key or 0, [*ids, 1]) for (key, _), ids in zip(rows, expected))
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == written


def test_token_files_of_an_empty_table(spark):
    path = tempfile.mkdtemp() + "/files"
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file(jobs.WORD_VOCABULARY), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_long_units_are_not_remembered():
    """Texts with blank lines are encoded as a whole; a worker must not keep them."""
    content = tokenizer_file("byte_bpe_50k.json")
    encoder, library = bpe.ByteBpe(content), Tokenizer.from_str(content)
    for i in range(20):
        texts = ["\n\n".join(f"word {i}-{j}-{k} " + "x" * k for k in range(150)) for j in range(5)] * 2 + ["short one", "y" * 5000]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    for memory in (encoder._tables._units, encoder._tables._words):
        assert max(map(len, memory)) <= bpe.REMEMBERED_CHARS
