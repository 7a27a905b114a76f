"""Byte-level BPE encoding and decoding by tree reduction over the halves of a text.

A text is halved until its parts are short. A part is summarised as (head, ids, tail): the ids
of everything between its first and its last *sure cut*, and the text left over on both sides.
A sure cut lies between a letter or digit and a following space. No match of the split pattern
crosses it, and the pattern never looks back, so tokens on one side cannot depend on the other.
Neighbours are joined by encoding the window between their outermost sure cuts; a part without
one has no ids yet, and the window grows until a cut appears. The join is associative and exact.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import texts

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are encoded without halving.
LEAF_CHARS = 4096
#: Id sequences up to this length are decoded without halving.
LEAF_IDS = 4096

#: The text before the first sure cut, the ids between the first and the last one, and the text after it.
#: Without a cut, the ids are None and the first text is the whole part.
Part = tuple[str, list[int] | None, str]


@functools.lru_cache(maxsize=4)
def rank_encoding(ranks_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), loaded once per worker."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _first_cut(text: str) -> int:
    at = text.find(" ", 1)
    while at > 0 and not text[at - 1].isalnum():
        at = text.find(" ", at + 1)
    return at


def _last_cut(text: str) -> int:
    at = text.rfind(" ", 1)
    while at > 0 and not text[at - 1].isalnum():
        at = text.rfind(" ", 1, at)
    return at


def _leaf(encoding: tiktoken.Encoding, text: str) -> Part:
    first = _first_cut(text)
    if first <= 0:
        return text, None, ""
    last = _last_cut(text)
    return text[:first], encoding.encode_ordinary(text[first:last]), text[last:]


def _join(encoding: tiktoken.Encoding, left: Part, right: Part) -> Part:
    if left[1] is not None and right[1] is not None:
        return left[0], left[1] + encoding.encode_ordinary(left[2] + right[0]) + right[1], right[2]
    if left[1] is not None:
        return left[0], left[1], left[2] + right[0]
    if right[1] is not None:
        return left[0] + right[0], right[1], right[2]
    if left[0][-1:].isalnum() and right[0][:1] == " ":
        return left[0], [], right[0]
    return left[0] + right[0], None, ""


def _reduce(encoding: tiktoken.Encoding, text: str, leaf: int) -> Part:
    if len(text) <= leaf:
        return _leaf(encoding, text)
    half = len(text) // 2
    return _join(encoding, _reduce(encoding, text[:half], leaf), _reduce(encoding, text[half:], leaf))


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, equal to encoding it in one piece, special tokens read as text."""
    head, ids, tail = _reduce(encoding, text, leaf)
    if ids is None:
        return encoding.encode_ordinary(head)
    return encoding.encode_ordinary(head) + ids + encoding.encode_ordinary(tail)


def decode(encoding: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF_IDS) -> bytes:
    """Bytes of ``ids``: the decoded halves, concatenated up the tree."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(encoding, ids[:half], leaf) + decode(encoding, ids[half:], leaf)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) per row of ``docs``: ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows are encoded one by one, so repeated rows repeat.
    """
    @F.pandas_udf("binary")
    def encoded(column: pd.Series) -> pd.Series:
        encoding = rank_encoding(ranks_file)
        return column.map(lambda text: np.array(encode(encoding, text), "<u4").tobytes())

    return texts(docs).select("doc_id", encoded("text").alias("ids"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, text_bytes) per row of ``encoded``, the decoded bytes beside the ids."""
    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        encoding = rank_encoding(ranks_file)
        return column.map(lambda ids: decode(encoding, np.frombuffer(ids, "<u4")))

    return encoded.select("doc_id", "ids", decoded("ids").alias("text_bytes"))


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: token count, SHA-256 of the ids, and SHA-256 of the bytes they decode to."""
    return decode_documents(encode_documents(docs, ranks_file), ranks_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))
