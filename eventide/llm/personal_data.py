"""Personal data in texts: fixed patterns as seeds, and contexts learned from them.

Four kinds of identifier are found by their form. They seed a bootstrap: the words before a seed
are a pattern, and a pattern that introduces identifiers of one kind again and again will do so
where the form alone says nothing. Patterns and the identifiers behind them make up a graph,
which Spark scores in turns: identifiers vouch for patterns, accepted patterns for further
identifiers, until a turn adds none. All of it is DataFrame work: one pass over the texts, then grouped counts and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive, and tried only where a run of characters starts or the last match ended: the same
# matches as without, but in time proportional to the text.
_WORD = r"A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_WORD}]))[{_WORD}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a kind to be looked for at all.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
#: Anything that may be an identifier: six or more characters of a word, a digit or an @ among them, up to its last
#: letter or digit, so that a full stop behind it stays outside.
CANDIDATE = rf"(?:\G|(?<![{_WORD}@]))(?=[A-Za-z._%+-]*+[0-9@])[{_WORD}@]{{5,}}[A-Za-z0-9]"
#: The same for numbers written in groups, as in (017) 555-7713, and the digits they may have in all.
GROUPED = r"(?<![0-9A-Za-z])\+?\(?[0-9]{1,5}+(?![0-9])(?:\)?+[\x20.-]?+\(?+[0-9]++)++"
GROUPED_DIGITS = 6, 19
#: What an identifier must look like for its context to tell that it is of a kind, in the order of ``KINDS``.
_NUMBER = r"^(?=(?:[^0-9]*[0-9]){6})[\x20()+.0-9-]+$"
FITTING = r"^[^@]+@[^@]+$", r"^[0-9a-f]+(?:[.:]+[0-9a-f]+)+$", _NUMBER, _NUMBER
#: Dates are written in groups of digits too, but are nobody's number.
DATE = (r"^(?:(?:19|20)[0-9]{2}([.-]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
        r"|(?:0?[1-9]|[12][0-9]|3[01])([.-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})$")
#: Distinct seeds a pattern needs, and the share of its identifiers that must be known.
SUPPORT, CONFIDENCE = 3, 0.6
_SPAN = "struct<start:int,kind:int,end:int>"
_SEEDS = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"
_HITS = "array<struct<start:int,end:int,value:string,before:string>>"
#: Matches of a text that are handled in one go.
STRETCH = 64


def _found(text: Column, pattern: str) -> Column:
    """Matches from left to right: start and end in code points, the matched text, and up to 60 characters before."""
    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        hit = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"),
                       pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(acc["out"], hit).cast(_HITS).alias("out"))

    def walk(pairs: Column) -> Column:
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_HITS).alias("out")), step)

    def moved(stretch: Column, by: Column) -> Column:
        return F.transform(stretch["out"], lambda hit: F.struct(
            (hit["start"] + by).alias("start"), (hit["end"] + by).alias("end"), hit["value"].alias("value"),
            hit["before"].alias("before")))

    # Matches and the gaps between them take turns, so their lengths add up to the positions. Appending
    # copies what is there, so positions are counted in short stretches, which are then moved into place.
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                    F.split(text, pattern, -1).alias("gaps"))
    pairs = _bound(both, lambda found: F.transform(found["hits"], lambda hit, i: F.struct(
        hit.alias("hit"), F.get(found["gaps"], i).alias("gap"), F.right(F.concat_ws(
            "", F.get(found["gaps"], i - 1), F.get(found["hits"], i - 1), F.get(found["gaps"], i)), F.lit(60)).alias("before"))))
    stretches = _bound(pairs, lambda found: F.transform(_stretches(found), walk))
    return _bound(stretches, lambda walked: F.flatten(F.zip_with(walked, _sums_before(walked), moved)))


def _stretches(items: Column) -> Column:
    """``items`` in stretches of ``STRETCH``, so that work over pairs of them stays within short arrays."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(STRETCH))
    return F.transform(starts, lambda first: F.slice(items, first + 1, F.lit(STRETCH)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(stretches: Column) -> Column:
    """For every stretch, the characters in all stretches before it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    return F.aggregate(stretches, start, lambda acc, stretch: F.struct(
        (acc["at"] + stretch["at"]).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")), lambda acc: acc["out"])


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) + 1 - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.char_length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def identifiers(text: Column) -> Column:
    """Identifiers of the four kinds in ``text``, by start, then kind (its place in ``KINDS``), with the words before."""
    def spans(kind: str) -> Column:
        valid = F.filter(_found(text, PATTERNS[kind]), lambda hit: _valid(kind, hit["value"]))
        listed = F.transform(valid, lambda hit: F.struct(
            hit["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), hit["end"].alias("end"),
            hit["value"].alias("value"), hit["before"].alias("before")))
        hint = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike("[0-9]")
        return F.when(hint, listed).otherwise(F.array().cast(_SEEDS))

    return F.array_sort(F.concat(*[spans(kind) for kind in KINDS]))


def _candidates(text: Column) -> Column:
    """What may be an identifier, in stretches: unbroken words, then numbers written in groups."""
    def grouped(hit: Column) -> Column:
        digits = F.char_length(F.regexp_replace(hit["value"], "[^0-9]", ""))
        return hit["value"].rlike(r"[\x20()]") & digits.between(*GROUPED_DIGITS)

    words, numbers = _found(text, CANDIDATE), F.filter(_found(text, GROUPED), grouped)
    return F.when(text.rlike("[0-9@]"), F.concat(_bound(words, _stretches), _bound(numbers, _stretches)))


def _searched(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, a hash of the text, its identifiers, and what else might be one, with the words before."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        identifiers(F.col("text")).alias("seeds"), _candidates(F.col("text")).alias("candidates"))
    return stored(rows, "personal_data").withColumn("base", F.transform(
        "seeds", lambda s: F.struct(s["start"], s["kind"], s["end"]).cast(_SPAN)))


def _occurrences(searched: DataFrame) -> DataFrame:
    """One row per identifier, and per candidate apart from those: its pattern, its text, and its kind if that is known.

    The pattern is the two words before it, or empty if there are fewer. ``fits`` has a bit for every kind whose form
    the identifier has.
    """
    stretches = searched.select("row", "base", F.explode("candidates").alias("stretch")).filter(F.size("stretch") > 0)
    first, last = F.element_at("stretch", 1), F.element_at("stretch", -1)
    near = F.filter("base", lambda s: (s["start"] < last["end"]) & (s["end"] > first["start"]))
    each = stretches.select("row", near.alias("base"), "stretch").select("row", "base", F.explode("stretch").alias("c"))
    apart = each.filter(~F.exists("base", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start"))))
    seeds = searched.select("row", F.explode("seeds").alias("c"))
    pattern = F.lower(F.regexp_extract("c.before", r"(\S+\s+\S*[\s=:(\"'])$", 1))

    value = F.lower("c.value")
    bits = [F.when(value.rlike(form), 1 << i).otherwise(0) for i, form in enumerate(FITTING)]
    fits = F.when(value.rlike(DATE), 0).otherwise(reduce(Column.bitwiseOR, bits))

    def described(rows: DataFrame, kind: Column) -> DataFrame:
        return rows.select("row", F.col("c.start").alias("start"), F.col("c.end").alias("end"),
                           F.regexp_replace(F.trim(pattern), r"\s+", " ").alias("pattern"),
                           F.xxhash64(value).alias("identifier"), fits.alias("fits"), kind.alias("kind"))

    return described(seeds, F.col("c.kind")).unionByName(described(apart, F.lit(None).cast("int")))


def _bootstrapped(occurrences: DataFrame) -> DataFrame:
    """Spans (row, start, kind, end) of identifiers that only their contexts give away."""
    graph = stored(occurrences.groupBy("pattern", "identifier").agg(
        F.max("kind").alias("kind"), F.max("fits").alias("fits")), "personal_data_graph")
    found = stored(graph.filter("kind IS NOT NULL").groupBy("identifier").agg(F.min("kind").alias("found")), "personal_data_found")
    edges, size, before = graph.filter("pattern != ''").select("pattern", "identifier", "fits"), found.count(), 0
    while size > before:
        # Identifiers vouch for patterns: enough of them known, and most of one kind.
        labelled = edges.join(found, "identifier", "left")
        per_kind = labelled.groupBy("pattern", "found").count()
        known = F.struct(F.when(F.col("found").isNotNull(), F.col("count")).alias("count"), F.col("found").alias("kind"))
        accepted = per_kind.groupBy("pattern").agg(F.max(known).alias("most"), F.sum("count").alias("all")).filter(
            (F.col("most.count") >= SUPPORT) & (F.col("most.count") >= CONFIDENCE * F.col("all"))
        ).select("pattern", F.col("most.kind").alias("pattern_kind"))
        # Accepted patterns vouch for the identifiers behind them that have the kind's form, wherever those occur.
        learned = labelled.filter("found IS NULL").select("pattern", "identifier", "fits").join(accepted, "pattern").filter(
            "getbit(fits, pattern_kind) = 1").groupBy(
            "identifier").agg(F.min("pattern_kind").alias("found"))
        found = stored(found.unionByName(learned), "personal_data_found")
        size, before = found.count(), size
    spans = occurrences.filter("kind IS NULL").drop("kind", "fits").join(found, "identifier")
    # A number in groups stands for its parts.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return spans.withColumn("reached", F.max("end").over(earlier)).filter("reached IS NULL OR end > reached").select(
        "row", "start", F.col("found").alias("kind"), "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, base, spans) per row of ``docs``.

    ``base`` has the spans found by form, ``spans`` also those found by context; both as arrays
    of (start, kind, end) in code points, by start. A null text is empty and has none. Repeated rows
    each get their result, and so do rows without a doc_id.
    """
    searched = _searched(docs)
    added = _bootstrapped(_occurrences(searched)).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end").cast(_SPAN)).alias("added"))
    none = F.array().cast(f"array<{_SPAN}>")
    return searched.join(added, "row", "left").select(
        "doc_id", "text_hash", "base", F.array_sort(F.concat("base", F.coalesce("added", none))).alias("spans"))


def count_of_kind(spans: Column, kind: str) -> Column:
    """How many of ``spans`` are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced once, by the first one's kind. Other columns stay as they are.
    """
    marked = find_personal_data(docs).filter(F.size("spans") > 0).groupBy("doc_id", "text_hash").agg(
        F.first("spans").alias("spans")).select(F.struct("doc_id", "text_hash").alias("marked_key"), "spans")
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])
    cuts = "array<struct<after:int,start:int,kind:int>>"

    def step(acc: Column, span: Column) -> Column:
        cut = F.struct(acc["at"].alias("after"), span["start"].alias("start"), span["kind"].alias("kind"))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), F.when(
            span["start"] >= acc["at"], F.array_append(acc["out"], cut)).otherwise(acc["out"]).alias("out"))

    def replaced_stretch(stretch: Column) -> Column:
        # Positions are found by counting from the front, so a stretch first takes its own part of the text.
        begin = F.element_at(stretch, 1)["after"]
        own = F.substr(docs.text, begin + 1, F.element_at(stretch, -1)["start"] - begin)
        return _bound(own, lambda part: F.array_join(F.transform(stretch, lambda cut: F.concat(
            F.substr(part, cut["after"] - begin + 1, cut["start"] - cut["after"]), F.get(names, cut["kind"]))), ""))

    def replaced(walked: Column) -> Column:
        parts = F.transform(_stretches(walked["out"]), replaced_stretch)
        return F.concat(F.array_join(parts, ""), F.substr(docs.text, walked["at"] + 1, F.char_length(docs.text)))

    masked = F.aggregate(marked.spans, F.struct(F.lit(0).alias("at"), F.array().cast(cuts).alias("out")), step, replaced)
    key = F.struct(docs.doc_id.cast("long").alias("doc_id"),
                   F.xxhash64(F.coalesce(docs.text.cast("string"), F.lit(""))).alias("text_hash"))
    joined = docs.join(marked, key.eqNullSafe(marked.marked_key), "left")
    return joined.select(*[F.when(marked.spans.isNotNull(), masked).otherwise(docs.text).alias("text")
                           if name == "text" else docs[name] for name in docs.columns])
