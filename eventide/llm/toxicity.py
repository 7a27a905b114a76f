"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into classes: insult, threat, target, negation, reported
speech. Small transducers read the classes and pass them on with a weight: a negation softens
what it governs, reported speech is not the writer's own up to the end of the sentence, an insult
is worse with somebody to hit, and a threat is one only if a target follows. They are composed into
one machine, and a clause scores the weighted sum of its insults and threats. A document's clause
scores, not its isolated words, decide through a logistic curve.

The lexicon grows beyond its seeds: word stems that mark toxic documents are learned from labelled
rows, as threats if they mostly have a target behind them and as insults otherwise, and so are the
curve's coefficients.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import exp, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored, texts

#: Labelled documents that a model is fitted on, at most; the result barely moves beyond a few thousand.
TRAINING_ROWS = 8000
#: Lengths of learned stems, and how far beyond chance (in standard deviations) they must lie.
STEM_LENGTHS, EVIDENCE = range(4, 10), 6.0
SEED_WEIGHT = 3.0
#: The score from which on a clause counts as toxic by itself.
MATCH = 2.0

INSULTS = frozenset("idiot moron stupid loser scum trash clown pathetic worthless disgusting "
                    "dummkopf trottel abschaum imbécile crétin ordure idiota imbécil basura".split())
THREATS = frozenset("kill murder hurt stab shoot strangle töten umbringen erschießen tuer frapper étrangler "
                    "matar golpear apuñalar".split())
TARGETS = frozenset("you your yourself he him she they them du dich dir euch ihr tu toi vous lui eux tú usted ustedes "
                    "vosotros él ella ellos".split())
NEGATIONS = frozenset("not no never isn't aren't nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says wrote called quoted reported sagte schrieb nannte écrit appelé dijo escribió llamó".split())

_EDGES = " \t\n\r\"'“”„«»()[]{}<>*#$%&!?.,;:¡¿-_"
#: Characters that end a sentence, and those that end a clause within one.
_ENDS, _BREAKS = frozenset(".;!?"), frozenset(",:")
KEPT_WORDS = 300_000


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, class read) to (state, class passed on, weight); ``None`` reads any other class.

    A class without an arc passes unchanged and leaves the state as it is. ``final`` has the weights of a clause's
    (insults, threats) by the state that it ends in, ``lasting`` the states that the next clause of a sentence keeps.
    """
    arcs: dict[tuple, tuple]
    final: dict = field(default_factory=dict)
    start: object = 0
    lasting: dict = field(default_factory=dict)

    def step(self, state: object, read: str) -> tuple[object, str, float]:
        arc = self.arcs.get((state, read)) or self.arcs.get((state, None))
        return (arc[0], arc[1] or read, arc[2]) if arc else (state, read, 1.0)


def compose(first: Transducer, second: Transducer, classes: tuple[str, ...]) -> Transducer:
    """The machine in which ``second`` reads what ``first`` passes on; weights multiply."""
    start = (first.start, second.start)
    arcs, final, lasting, waiting = {}, {}, {}, [start]
    while waiting:
        state = waiting.pop()
        if state in final:
            continue
        final[state] = tuple(a * b for a, b in zip(first.final.get(state[0], (1.0, 1.0)), second.final.get(state[1], (1.0, 1.0))))
        lasting[state] = first.lasting.get(state[0], first.start), second.lasting.get(state[1], second.start)
        waiting.append(lasting[state])
        for read in classes:
            a, passed, weight = first.step(state[0], read)
            b, out, factor = second.step(state[1], passed)
            arcs[state, read] = ((a, b), out, weight * factor)
            waiting.append((a, b))
    return Transducer(arcs, final, start, lasting)


CLASSES = ("insult", "threat", "target", "negation", "report", "other")
#: A negation softens insults and threats among the next three words.
NEGATION = Transducer({(s, "negation"): (3, "other", 1.0) for s in range(4)} |
                      {(s, c): (s - 1, None, 0.4) for s in (1, 2, 3) for c in ("insult", "threat")} |
                      {(s, None): (s - 1, None, 1.0) for s in (1, 2, 3)})
#: What follows a verb of saying is somebody else's, also behind a comma or colon.
REPORTED = Transducer({(0, "report"): (1, "other", 1.0), (1, "insult"): (1, None, 0.3), (1, "threat"): (1, None, 0.3)},
                      lasting={1: 1})
#: An insult weighs more in a clause that has a target.
INSULTING = Transducer({(0, "target"): (1, None, 1.0)}, {1: (1.3, 1.0)})
#: A threat needs a target behind it; without one it hardly counts.
THREATENING = Transducer({(0, "threat"): (1, None, 1.0), (1, "target"): (2, None, 1.0)},
                         {0: (1.0, 0.2), 1: (1.0, 0.2), 2: (1.0, 1.3)})
GRAMMAR = reduce(lambda first, second: compose(first, second, CLASSES), (NEGATION, REPORTED, INSULTING, THREATENING))


class Lexicon(dict):
    """(class, weight) by word as it stands in a text, worked out once per word."""

    def __init__(self, stems: dict[str, tuple[str, float]]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> tuple[str, float]:
        bare = word.strip(_EDGES)
        learned, weight = next((self.stems[bare[:n]] for n in reversed(STEM_LENGTHS) if bare[:n] in self.stems), (None, 0.0))
        if bare in THREATS:
            entry = "threat", max(weight, SEED_WEIGHT)
        elif bare in INSULTS:
            entry = "insult", weight or SEED_WEIGHT
        elif learned:
            entry = learned, weight
        else:
            entry = next((name for name, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
                          if bare in words), "other"), 0.0
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 40:
            self[word] = entry
        return entry


def clause_scores(words: list[str], lexicon: Lexicon) -> list[float]:
    """Of every clause of a sentence: the weighted sum of its insults and threats along its path through the grammar."""
    scores, state, sums = [], GRAMMAR.start, {"insult": 0.0, "threat": 0.0}
    for i, word in enumerate(words, 1):
        name, weight = lexicon[word]
        state, passed, factor = GRAMMAR.arcs[state, name]
        if weight:
            sums[passed] += weight * factor
        if i == len(words) or word[-1] in _BREAKS:
            scores.append(sum(a * b for a, b in zip(sums.values(), GRAMMAR.final[state])))
            state, sums = GRAMMAR.lasting[state], {"insult": 0.0, "threat": 0.0}
    return scores


def features(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    """Of a document's clauses: the summed score, the score per hundred words, and how many clauses score a full insult."""
    words = text.lower().split()
    total, matched, done = 0.0, 0, 0
    for hit in [i for i, word in enumerate(words) if lexicon[word][1]]:
        if hit < done:
            continue
        start = hit
        while start > done and words[start - 1][-1] not in _ENDS:
            start -= 1
        done = hit + 1
        while done < len(words) and words[done - 1][-1] not in _ENDS:
            done += 1
        scores = clause_scores(words[start:done], lexicon)
        total += sum(scores)
        matched += sum(score >= MATCH for score in scores)
    return log1p(total), log1p(100 * total / max(1, len(words))), log1p(matched)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems with their classes and weights, and the logistic curve's coefficients, the constant first."""
    stems: dict[str, tuple[str, float]]
    coefficients: tuple[float, ...] = (-4.0, 1.0, 1.0, 1.0)

    def score(self, text: str, lexicon: Lexicon) -> float:
        level = self.coefficients[0] + sum(c * x for c, x in zip(self.coefficients[1:], features(text, lexicon)))
        return 1 / (1 + exp(-max(-30.0, min(30.0, level))))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """(text, toxic, part) of up to ``limit`` labelled documents, picked by a hash of their ids.

    Of near copies, which would pass off one document's words as a trait of toxic ones, most are
    left out: those that share their least 5-word shingle. Of several labels of a document, a toxic one counts.
    """
    chosen = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)

    @F.pandas_udf("long")
    def least_shingle(column: pd.Series) -> pd.Series:
        def least(text: str) -> int:
            words = text.split()
            return min(zlib.crc32(" ".join(words[i:i + 5]).encode("utf-8", "surrogatepass"))
                       for i in range(max(1, len(words) - 4)))
        return column.map(least)

    rows = texts(docs).join(F.broadcast(chosen), "doc_id")  # at most ``limit`` pairs of numbers
    rows = stored(rows.withColumn("shingle", least_shingle("text")), "toxicity_rows")
    first = rows.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"))
    return rows.join(first, ["shingle", "doc_id"]).dropDuplicates(["doc_id"]).select(
        "text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)).alias("part"))


def _learned_stems(rows: DataFrame) -> dict[str, tuple[str, float]]:
    """Stems far more common in toxic documents than chance would have it, with their class and log odds.

    A stem is a threat if most toxic documents that hold it have a target within two words behind it, in the same clause.
    """
    def stems_of(words: set[str]) -> set[str]:
        return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic, clean, aimed = Counter(), Counter(), Counter()
            for text, label in zip(frame["text"], frame["toxic"]):
                raw = text.lower().split()
                words = [w.strip(_EDGES) for w in raw]
                (toxic if label > 0 else clean).update(stems_of(set(words)))
                if label > 0:
                    aimed.update(stems_of({words[i - k] for i, word in enumerate(words) if word in TARGETS for k in (1, 2)
                                           if k <= i and not any(w[-1] in _ENDS | _BREAKS for w in raw[i - k:i])}))
            yield pd.DataFrame([(stem, toxic[stem], clean[stem], aimed[stem]) for stem in toxic.keys() | clean.keys()],
                               columns=["stem", "toxic", "clean", "aimed"])

    toxic, clean = rows.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    counts = rows.mapInPandas(count, "stem string, toxic long, clean long, aimed long").groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean", "aimed")])
    expected = (F.col("toxic") + F.col("clean")) * share
    beyond = (F.col("toxic") - expected) / F.sqrt(expected)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    name = F.when(2 * F.col("aimed") > F.col("toxic"), "threat").otherwise("insult")
    found = counts.filter("toxic >= 4").filter((beyond >= EVIDENCE) & (odds >= 1.0)).select(
        "stem", name.alias("name"), odds.alias("odds")).collect()  # words of at most TRAINING_ROWS documents
    stems: dict[str, tuple[str, float]] = {}
    for stem, name, weight in sorted(found, key=lambda row: (len(row[0]), row[0])):
        # A longer stem is worth an entry only if it says clearly more than the ones within it.
        if all(weight > stems.get(stem[:n], ("", -9.0))[1] + 0.7 for n in STEM_LENGTHS if n < len(stem)):
            stems[stem] = name, weight
    return stems


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), x.T @ (y - p) - ridge * b)
    return tuple(b.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from labelled documents: two thirds for the stems, one third for the coefficients.

    Without toxic or without clean labels, the seed words and fixed coefficients remain.
    """
    rows = stored(training_rows(docs, labels, limit), "toxicity_training")
    stems = _learned_stems(rows.filter("part > 0"))

    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems)
        for frame in frames:
            values = [features(text, lexicon) for text in frame["text"]]
            yield pd.DataFrame(values, columns=["a", "b", "c"], dtype=float).assign(toxic=(frame["toxic"] > 0).to_numpy(int))

    found = rows.filter("part = 0").select("text", "toxic").mapInPandas(
        measured, "a double, b double, c double, toxic int").toPandas()  # at most ``limit`` short rows
    if found["toxic"].nunique() < 2:
        return ToxicityModel(stems)
    return ToxicityModel(stems, _logistic(found[["a", "b", "c"]].to_numpy(), found["toxic"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def scored(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.stems)
        for column in frames:
            yield column.map(lambda value: model.score(value, lexicon)).astype(float)

    return scored(F.coalesce(text.cast("string"), F.lit("")))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; ``predicted`` is 1 from ``threshold`` on.

    Repeated rows are scored alike, and rows without a doc_id like any other; their ``held_out`` is null.
    """
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(toxicity(docs.text, model) < threshold)
