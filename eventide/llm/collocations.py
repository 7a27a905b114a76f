"""Phrases whose words stand together far more often than apart, per language.

Only the longest windows of words are counted: each word with the ``longest`` - 1 words after it in
its piece of text, padded where the piece ends. A phrase is the beginning of exactly one window per
occurrence, so ROLLUP over the window's columns sums the counts of all shorter phrases.

Most windows of a large vocabulary occur too rarely for any phrase. Two passes before the count
therefore add up runs of words by a hash: words and pairs, then the longer runs made of frequent pairs.
A run that is certainly too rare ends a window like the end of a piece does, so most windows are short
and alike. The hash filter has a fixed size. It never takes a frequent run for a rare one, so it changes
no result; it thins out less the fuller it gets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventide.llm.tables import slices, stored

#: A-Z in lower case, tabs as blanks, and every character that ends a piece as a line break.
_FOLDED = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bits of the filter for rare runs of words (16 MB, whatever the size of the corpus).
FILTER_BITS = 1 << 27
#: Neighbouring places of the filter that are counted together.
PART = 1 << 15
#: Stands for a word that is too rare to be in any phrase; no word is a tab.
RARE = b"\t"


def _tokens(texts: Iterable[bytes], ahead: int) -> Iterator[tuple[list[bytes], int]]:
    """Words in order with b"" after each piece, in blocks, and how many of a block's tokens start a window.

    The last ``ahead`` tokens of a block come again at the start of the next one.
    """
    held: list[bytes] = []
    for text in texts:
        for block in slices(text.translate(_FOLDED) + b"\n"):
            first, *pieces = block.split(b"\n")
            held += first.split()
            for piece in pieces:
                held.append(b"")
                held += piece.split()
            if len(held) > 500_000:
                yield held, len(held) - ahead
                held = held[-ahead:] if ahead else []
    yield held, len(held)


def _per_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Iterator[bytes]]]:
    languages, texts = batch["lang"].to_pylist(), batch["text"]
    for language in dict.fromkeys(languages):
        yield language, (text.as_py() for text, own in zip(texts, languages) if own == language)


def _numbered(tokens: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Each token's number among the distinct ones, and these: a block of text repeats most of its words."""
    encoded = pa.array(tokens, pa.binary()).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _places(language: str, numbers: np.ndarray, distinct: pa.Array, longest: int) -> list[np.ndarray]:
    """Where the runs of 1, 2, ... ``longest`` words from each token on are in the filter; -1 if a piece ends within one."""
    seed = crc32(language.encode("utf-8", "surrogatepass"))
    words = np.fromiter(map(crc32, distinct.to_numpy(zero_copy_only=False), repeat(seed)), np.uint64, len(distinct))[numbers]
    inside = (pc.binary_length(distinct).to_numpy() > 0)[numbers]
    codes, whole, places = words, inside, []
    for n in range(longest):
        if n:
            codes, whole = codes[:-1] * np.uint64(0xBF58476D1CE4E5B9) + words[n:], whole[:-1] & inside[n:]
        mixed = codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS.bit_length() + 1)
        places.append(np.where(whole, mixed.astype(np.int64), -1))
    return places


def _has(frequent: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (places >= 0) & (frequent[places >> 3] >> (places & 7) & 1 > 0)


def _common_runs(docs: DataFrame, least: int, longest: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """Bits, eight to a byte, set for runs of words that occur ``least`` times in their language.

    Without ``pairs``, these are words and pairs; with the bits of frequent pairs, the longer runs made of those.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _per_language(batch):
                for tokens, starts in _tokens(texts, longest - 1):
                    runs = _places(language, *_numbered(tokens), longest)
                    if pairs is not None:
                        linked = two = _has(pairs, runs[1])
                        for n in range(2, longest):
                            linked = linked[:-1] & two[n - 1:]
                            runs[n] = np.where(linked, runs[n], -1)
                        runs = runs[2:]
                    found = np.concatenate([places[:starts] for places in runs])
                    found, n = np.unique(found[found >= 0], return_counts=True)
                    found = np.repeat(found, np.minimum(n, least))  # No run needs a higher count to be frequent.
                    part = found // PART
                    begins = np.flatnonzero(np.diff(part, prepend=-1))
                    ends = np.append(begins, len(found)).astype(np.int32) * 2
                    yield pa.record_batch({"part": part[begins], "places": pa.Array.from_buffers(pa.binary(), len(begins), [
                        None, pa.py_buffer(ends), pa.py_buffer((found % PART).astype("<u2"))])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, counts = None, [], np.zeros(PART, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.record_batch({"part": [at], "bits": [np.packbits(counts >= least, bitorder="little").tobytes()]})

        for batch in batches:
            for part, places in zip(batch["part"].to_pylist(), batch["places"].to_pylist()):
                if part != at or len(held) > 10_000:
                    counts += np.bincount(np.frombuffer(b"".join(held), "<u2"), minlength=PART)
                    held = []
                if part != at:
                    if at is not None:
                        yield bits()
                    at, counts = part, np.zeros(PART, np.int64)
                held.append(places)
        if at is not None:
            counts += np.bincount(np.frombuffer(b"".join(held), "<u2"), minlength=PART)
            yield bits()

    parts = docs.mapInArrow(count, "part long, places binary").repartition("part").sortWithinPartitions("part")
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, held in parts.mapInArrow(add, "part long, bits binary").collect():  # no more bytes than the filter has
        filled[part * PART // 8:(part + 1) * PART // 8] = np.frombuffer(held, np.uint8)
    return filled


def _windows(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, window, n): windows padded with empty text from the first rare run on, and how many words start one.

    The words of a window are joined by blanks, which takes less room in the shuffle than a column for each.
    """
    frequent = _common_runs(docs, least, 2)
    if longest > 2:
        frequent |= _common_runs(docs, least, longest, frequent)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, texts in _per_language(batch):
                for tokens, starts in _tokens(texts, longest - 1):
                    numbers, distinct = _numbered(tokens + [b""] * longest)
                    places = [run[:starts] for run in _places(language, numbers, distinct, longest)]
                    single, *runs = (_has(frequent, run) for run in places)
                    words = pa.concat_arrays([distinct, pa.array([RARE, b""], pa.binary())])
                    rare, padding = len(distinct), len(distinct) + 1
                    columns, inside = {"0": np.where(single, numbers[:starts], rare)}, True
                    for i, run in enumerate(runs, 1):
                        inside = inside & run
                        columns[str(i)] = np.where(inside, numbers[i:starts + i], padding)
                    # Windows are told apart by their words' numbers, and only those that differ are put together.
                    alike = pa.table(columns).filter(places[0] >= 0).group_by([*columns], use_threads=False).aggregate(
                        [([], "count_all")]).combine_chunks()
                    window = pc.binary_join_element_wise(*(words.take(alike[name]) for name in columns), b" ")
                    yield from pa.table({"window": window, "n": alike["count_all"], "lang": pa.repeat(
                        language, len(alike))}).to_batches()

    found = docs.mapInArrow(lead, "window binary, n long, lang string")
    return found.select("lang", F.col("window").cast("string").alias("window"), "n")


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs in each language, from ``least`` times on.

    Columns: lang, words (an array) and n. The row without words has the number of all words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    names = [f"w{i + 1}" for i in range(longest)]
    words = F.split("window", " ", -1)
    counted = _windows(texts, longest, least).groupBy("lang", "window").agg(F.sum("n").alias("n")).select(
        "lang", *(words[i].alias(name) for i, name in enumerate(names)), "n")
    columns = ", ".join(names)
    summed = docs.sparkSession.sql(
        f"SELECT lang, array_compact(array({columns})) AS words, sum(n) AS n FROM {{counted}} GROUP BY lang, ROLLUP ({columns})",
        counted=counted)
    # The beginning of a window that ends in padding is counted as the phrase before the padding. This filter stands
    # alone, as one on the words only is applied before the sums are shuffled.
    last = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit("all"))
    return summed.filter(~last.isin("", RARE.decode())).filter((F.size("words") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how strongly their words stick together.

    Words are split at blanks and tabs, and phrases don't reach over ``.,;:!?`` or a line's end; A-Z count as
    a-z. A phrase in two parts scores 2,000,000 * a / (l + r), rounded down, from its count and those of the
    parts; its weakest cut decides. Phrases that mostly (80 %) occur inside one longer phrase are left out.

    Columns: lang, rank (from 1), phrase, a, l, r, n (words in the language), score. A null ``lang`` counts as
    ``und``, a null text as empty; repeated rows count each. Equal scores are ranked by a, then by phrase.
    """
    counts = stored(phrase_counts(docs, longest, least).withColumn("phrase", F.array_join("words", " ")), "phrase_counts")
    phrases = counts.filter(F.size("words") > 1)
    parts = counts.filter(F.size("words") > 0).select("lang", F.col("phrase").alias("part"), F.col("n").alias("n_part"))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    left = parts.select("lang", F.col("part").alias("first"), F.col("n_part").alias("l"))
    right = parts.select("lang", F.col("part").alias("rest"), F.col("n_part").alias("r"))
    score = F.expr("(CAST(2000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(20))) DIV (CAST(l AS DECIMAL(20)) + r)")
    phrase = F.concat_ws(" ", "first", "rest").alias("phrase")
    weakest = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score).groupBy(
        "lang", phrase).agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")).withColumn("a", F.col("cut.a"))

    # Every phrase inside a longer one, with the most frequent of these.
    spans = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform("
                             "sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"))
    around = phrases.filter(F.size("words") > 2).select("lang", spans.alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    free = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.expr("longer IS NULL OR CAST(longer AS DECIMAL(20)) * 5 < CAST(a AS DECIMAL(20)) * 4"))
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("n").alias("n"))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    # Every task passes on at most ``top`` phrases of a language.
    return free.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
