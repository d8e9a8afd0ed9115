"""Tests that merge-tree BPE encoding matches tokenizing the full text in one call."""

import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import create_corpus_df, generate_words
from tickerloom.llm.bpe import (
    BpeCodec,
    MergeTreeSettings,
    merge_leaf_tokens,
    decode_ids,
    encode_texts,
)
from tickerloom.llm.merges import WordMerger
from tickerloom.llm.queries import token_digests, tokenizer_path

TEXT_FRAGMENTS = (
    *"a A ab the ing ' 's 're ! 1 é e Σ İ 😀 字 <|endoftext|> <|".split(),
    *"\u0301\u0323\u1100\u1161 \n\u00a0\x1c\x00",
)


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in sample_documents:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(map(tuple, token_digests(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_leaf_merge_matches_reference_at_any_boundary(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    codec = BpeCodec(Path(tokenizer_file).read_text("utf-8"))
    rng = random.Random(0)
    texts = [
        "a" * 3001,
        "ab" * 900,
        "e" + "\u0316" * 400 + "\u0301",
        "".join(generate_words("glued", 500)),
    ]
    for _ in range(120):
        runs = [
            rng.choice(TEXT_FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 50])
            for _ in range(60)
        ]
        texts.append("".join(runs))
    for text in texts:
        settings = MergeTreeSettings(
            leaf_chars=rng.randint(20, 300), window_chars=rng.randint(1, 40)
        )
        starts = range(0, len(text), settings.leaf_chars)
        leaves = [
            codec.encode(text[start : start + settings.leaf_chars]) for start in starts
        ]
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert merge_leaf_tokens(codec, settings, text, leaves).tolist() == expected


def test_batch_encoding_matches_per_text_encoding(tokenizer_file, monkeypatch):
    monkeypatch.setattr("tickerloom.llm.bpe._REMEMBERED_WORDS", 200)
    monkeypatch.setattr("tickerloom.llm.bpe._LASTING_WORDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(1)
    codec = BpeCodec(Path(tokenizer_file).read_text("utf-8"))
    fragments = (*TEXT_FRAGMENTS, "x" * 31, *" " * 9)
    for batch_size in (0, 1, 2, 1000, 1000):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 40)))
            for _ in range(batch_size)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in codec.encode_all(texts)] == expected


def test_word_merger_matches_reference_across_character_range():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(2)
    chars = [chr(code_point) for code_point in range(0x21, 0x500)]
    words = [
        template.replace("_", char)
        for char in chars
        for template in ("_", "a_", "_____", "'_1_!")
    ]
    words += ["".join(rng.choices(chars, k=rng.randint(2, 32))) for _ in range(5000)]
    merger = WordMerger.of(Path(tokenizer_path()).read_text("utf-8"))
    ids_by_word = dict(merger.encode(word.encode() for word in words))
    for word in words:
        ids = np.frombuffer(ids_by_word[word.encode()], np.int32).tolist()
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids


def test_encodes_and_decodes_edge_cases(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    long_text = "😀\r\n".join(generate_words("long", 9000))
    rows = [(1, None), (2, ""), (3, " "), (None, long_text)]
    rows += [(4, long_text), (4, long_text), (4, long_text[1:]), (4, "é")]
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    encoded_df = encode_texts(
        create_corpus_df(spark, rows),
        tokenizer_file,
        MergeTreeSettings(leaf_chars=5000),
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == Counter(
        (doc_id, *tokens) for (doc_id, _), tokens in zip(rows, ids)
    )
    decoded = Counter(
        row.text for row in decode_ids(encoded_df, tokenizer_file).collect()
    )
    assert decoded == Counter(tokenizer.decode_batch(ids, skip_special_tokens=False))
    if tokenizer.decoder:
        assert decoded == Counter(text or "" for _, text in rows)


def test_null_and_unknown_ids_are_skipped(spark):
    df = create_corpus_df(
        spark, [(1, None), (2, [None, 0, -1, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert [row.text for row in decode_ids(df, tokenizer_path()).collect()] == [
        "",
        '! "',
    ]


def test_empty_table(spark):
    assert encode_texts(create_corpus_df(spark, []), tokenizer_path()).collect() == []
