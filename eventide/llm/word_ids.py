"""Token ids of whole texts, with every distinct word encoded once per Python worker.

Both kinds of vocabulary used here split a text so that no token crosses a single space between
words, so the ids of a text are the ids of its words, one after the other. Ids are kept as
little-endian unsigned 32-bit integers, ready to be joined, sliced, checksummed and written.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

from eventide.llm.byte_bpe import SPLIT_PATTERN

#: Words kept per worker (about 100 MB); beyond them the store starts anew.
KEPT_WORDS = 400_000
#: Longer words are encoded each time, never kept.
KEPT_CHARS = 48
#: Bytes of text that are split into words at a time; a longer text is split alone.
SPLIT_BYTES = 4 << 20
#: Latin letters and digits, and the marks that always end a run of them. An apostrophe may belong to what follows, and
#: the dotted capital I leaves its dot to the marks behind it when it becomes small.
_LATIN, _MARK = "[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ]", r"[\x00-\x1F!-&(-/:-@\[-`{-\x7F«»\x{2010}-\x{2027}]"
#: White space around a space: the runs in which a space need not start a token of its own.
_RUN = re.compile(r"\s (?:\s|\Z)")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids by word, filled on demand."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


@functools.lru_cache(maxsize=2)
def byte_level_ids(tokenizer_file: str) -> Callable[[str], bytes]:
    """The encoder of a byte-level BPE ``tokenizer.json``: every character counts, spaces included."""
    encoding = tiktoken.Encoding(tokenizer_file, pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(tokenizer_file),
                                 special_tokens={})
    following = _Words(lambda word: packed(encoding.encode_ordinary(" " + word)))

    def encode(text: str) -> bytes:
        if _RUN.search(text):
            return packed(encoding.encode_ordinary(text))
        first, *rest = text.split(" ")
        return packed(encoding.encode_ordinary(first)) + b"".join(map(following.__getitem__, rest))

    return encode


def _byte_symbols() -> list[str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


def _ranks(tokenizer_file: str) -> dict[bytes, int]:
    """Token bytes to ids, from a vocabulary whose merges are numbered in the order they apply."""
    with open(tokenizer_file, encoding="utf-8") as text:
        model = json.load(text)["model"]
    byte_of = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in merges]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {tokenizer_file} don't follow its merge order")
    tokens = {*byte_of, *(a + b for a, b in merges)}
    return {bytes(byte_of[c] for c in token): model["vocab"][token] for token in tokens}


@functools.lru_cache(maxsize=2)
def spaceless_words(tokenizer_file: str) -> Callable[[str], bytes]:
    """The word encoder of a ``tokenizer.json`` that ignores case, drops white space and marks word ends."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    with open(tokenizer_file, encoding="utf-8") as text:
        model = json.load(text)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model.pop("merges")]
    options = {name: value for name, value in model.items() if name not in {"type", "vocab"} and value is not None}
    # Words are kept here, so the model needs no store of its own.
    tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0, **options)
    tokenize, symbols = tokenizer.model.tokenize, _byte_symbols()

    def encode(word: str) -> bytes:
        # A word of Latin letters is one match of the split pattern, so its merges can be applied at once.
        lowered = word.lower()
        if lowered.isalpha() and (lowered.isascii() or max(lowered) < "\u0250"):
            if word != lowered:
                return words[lowered]
            if not word.isascii():
                word = "".join([symbols[b] for b in word.encode()])
            return packed([t.id for t in tokenize(word)])
        if word[-1:] in {",", "."} and lowered[:-1].isalpha():
            return words[word[:-1]] + words[word[-1]]
        return packed(tokenizer.encode(word, add_special_tokens=False).ids)

    words = _Words(encode)
    return words.__getitem__


def spaceless_ids(tokenizer_file: str) -> Callable[[str], bytes]:
    """The encoder of whole texts for the vocabularies of ``spaceless_words``."""
    encode = spaceless_words(tokenizer_file)
    return lambda text: b"".join(map(encode, text.split(" ")))


def column_ids(texts: pa.Array, encode: Callable[[str], bytes]) -> Iterator[bytes]:
    """The ids of each text, by an encoder of ``spaceless_words`` that is asked once for all places of a word nearby."""
    rows = max(1, SPLIT_BYTES * len(texts) // max(1, texts.nbytes))
    for start in range(0, len(texts), rows):
        yield from _ids_by_word(texts.slice(start, rows), encode)


def _ids_by_word(texts: pa.Array, encode: Callable[[str], bytes]) -> list[bytes]:
    """Every distinct word of ``texts`` is encoded once, apart from the marks around it.

    A space between a word and a mark changes no id, because such vocabularies drop white space and never join the two.
    """
    spaced = pc.replace_substring_regex(texts, f"({_LATIN})({_MARK})", r"\1 \2")
    words = pc.split_pattern(pc.replace_substring_regex(spaced, f"({_MARK})({_LATIN})", r"\1 \2"), " ")
    places = words.flatten().dictionary_encode()
    ids = pa.array(map(encode, places.dictionary.to_pylist()), pa.binary()).take(places.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()
