"""Tokenising, packing and token files against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import byte_bpe, packing, token_files, word_ids
from eventide.sources.tables import new_run_dir

PARTS = ["a", "'s", " ", "  ", "\n", "'", "re", "1", "é", "ß", ".", "\t", "\x1c", "Σ", " the", "́", "!!", "<|endoftext|>", "日本"]


def random_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(count)]


def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(tokenizer: Tokenizer, text: str | None, end: int) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_tree_reduction_equals_whole_encoding(tokenizer_dir):
    encoding = byte_bpe.rank_encoding(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    for leaf, text in enumerate(random_texts(4000)):
        ids = byte_bpe.encode(encoding, text, leaf=1 + leaf % 9)
        assert ids == encoding.encode_ordinary(text), repr(text)
        assert byte_bpe.decode(encoding, np.array(ids, "<u4"), leaf=3) == text.encode()


@pytest.mark.parametrize("name, encoder", [("byte_bpe_50k.json", word_ids.byte_level_ids),
                                           ("word_bpe_49k.json", word_ids.spaceless_ids)])
def test_word_ids_equal_the_library(tokenizer_dir, name, encoder):
    path = os.path.join(tokenizer_dir, name)
    encode, tokenizer = encoder(path), library(path)
    for text in random_texts(3000) + ["Ünder, CAFÉ. x́yz, İstanbul. 3,5"]:
        assert encode(text) == word_ids.packed(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_column_ids_equal_the_library(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(word_ids, "SPLIT_BYTES", 5000)
    path, rng = os.path.join(tokenizer_dir, "word_bpe_49k.json"), random.Random(6)
    parts = [*PARTS, "The", "J", "\u030c", "İ", "\u0307", "<", "\u0338", ".\n", ",", "’", "É", "'S", "_", "\x00", "٣"]
    texts, tokenizer = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(5000)], library(path)
    found = list(word_ids.column_ids(pa.array(texts), word_ids.spaceless_words(path)))
    assert found == [word_ids.packed(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    assert list(word_ids.column_ids(pa.array([], pa.string()), word_ids.spaceless_words(path))) == []


def test_a_word_of_a_column_is_encoded_once_whatever_marks_surround_it(tokenizer_dir):
    path, asked = os.path.join(tokenizer_dir, "word_bpe_49k.json"), []
    encode, whole = word_ids.spaceless_words(path), word_ids.spaceless_ids(path)
    texts = ["sun, moon.\nsun!! (moon)", "moon%%% sun&&& “sun”", ""]
    found = list(word_ids.column_ids(pa.array(texts), lambda word: asked.append(word) or encode(word)))
    assert found == [whole(text) for text in texts]
    assert (asked.count("sun"), asked.count("moon")) == (1, 1)
    assert not [word for word in asked if len(word) > 3 and word != "moon"]


def test_round_trip_digests(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    encoding = byte_bpe.rank_encoding(path)
    got = sorted(map(tuple, byte_bpe.round_trip_digests(odd_documents, path).collect()))
    expected = []
    for row in odd_documents.collect():
        ids = encoding.encode_ordinary(row.text or "")
        expected.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert got == sorted(expected)
    assert byte_bpe.round_trip_digests(no_documents, path).count() == 0


def test_packing_holds_every_id_once(documents, odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = library(path)
    docs = odd_documents.dropDuplicates(["doc_id"]).unionByName(documents([(100 + i, "word " * i) for i in range(200)]))
    pieces, sequences, whole = packing.pack_documents(docs, path, length=256).collect(), defaultdict(list), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert (len(ids), crc(ids)) == (p.length, p.ids_crc32)
        sequences[p.sequence_id].append((p.offset, p.length))
        whole[p.doc_id][p.start] = ids
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    for row in docs.collect():
        assert sum((ids for _, ids in sorted(whole[row.doc_id].items())), []) == library_ids(tokenizer, row.text, 0)
    used = sum(p.length for p in pieces)
    assert len(sequences) * 256 - used < 0.02 * used + 256
    assert packing.pack_documents(no_documents, path).count() == 0


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = random.Random(2)
    for _ in range(200):
        sizes, room, expected = [rng.randint(1, 20) for _ in range(rng.randrange(1, 40))], [], {}
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            place = next((b for b, left in enumerate(room) if left >= sizes[i]), len(room))
            if place == len(room):
                room.append(20)
            expected[i] = place, 20 - room[place]
            room[place] -= sizes[i]
        assert packing.first_fit_decreasing(sizes, 20) == [expected[i] for i in range(len(sizes))]


def test_token_files_round_trip(spark, odd_documents, no_documents, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    path, tokenizer = new_run_dir(spark, "test_token_files"), os.path.join(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(odd_documents, path, tokenizer)
    at, expected = 0, []
    for row in sorted(odd_documents.collect(), key=lambda r: r.doc_id):
        ids = library_ids(library(tokenizer), row.text, 1)
        expected.append((row.doc_id, at, len(ids), crc(ids)))
        at += len(ids)
    rows = token_files.read_token_files(spark, path)
    assert sorted(map(tuple, rows.drop("ids").collect())) == expected
    asked = spark.createDataFrame([(5,), (6,), (999,), (-10,)], "doc_id long")
    fetched = {r.doc_id: crc(np.frombuffer(r.ids, "<u4").tolist()) for r in
               token_files.fetch_documents(spark, path, asked).collect()}
    assert fetched == {doc_id: digest for doc_id, _, _, digest in expected if doc_id in (5, 6, -10)}
    empty = new_run_dir(spark, "test_token_files")
    token_files.write_token_files(no_documents, empty, tokenizer)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    assert sorted(token_files.PerfectHash.build(keys)(keys).tolist()) == list(range(5000))
