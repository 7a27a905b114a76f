"""String, time and lookup expressions used by the feed, archive and loader jobs."""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Language codes the dashboard names, and the English name of each (case-sensitive codes).
LANGUAGE_CODES = {
    "en": "English",
    "de": "German",
    "fr": "French",
    "es": "Spanish",
    "ru": "Russian",
    "ja": "Japanese",
    "nl": "Dutch",
    "it": "Italian",
    "sv": "Swedish",
    "pl": "Polish",
    "vi": "Vietnamese",
    "pt": "Portuguese",
    "ar": "Arabic",
}
# Name given to every code not listed above.
OTHER_LANGUAGE = "Other"
# The dashboard's fourteen language names, in the order its snapshot lists them.
LANGUAGE_NAMES = tuple(LANGUAGE_CODES.values()) + (OTHER_LANGUAGE,)

# The four project words counted by substring of the server URL, in snapshot order.
PROJECTS = ("wikidata", "wiktionary", "wikipedia", "wikimedia")


def host_prefix(host: Column | str, marker: str = "wikipedia") -> Column:
    """Host text before ``marker``, less one character, sliced as the original dashboard does.

    With p the 0-based index of the first ``marker`` (or -1): p >= 1 keeps the first p - 1
    characters, p = 0 drops the last character, p = -1 drops the last two. So
    'en.m.wikipedia.test' gives 'en.m'.
    """
    h = _col(host)
    q = F.instr(h, marker)  # p + 1
    keep = F.when(q >= 2, q - 2).when(q == 1, F.length(h) - 1).otherwise(F.length(h) - 2)
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(keep > 0, h.substr(F.lit(1), keep)).otherwise(F.lit("")))


def language_name(code: Column | str, mapping: dict[str, str] | None = None,
                  default: str = OTHER_LANGUAGE) -> Column:
    """Map a language code to its English name; anything unlisted (or null) gives ``default``."""
    mapping = LANGUAGE_CODES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(code)), F.lit(default))


_DAY_US = 86_400_000_000


def utc_text(ts: Column | str, fraction_digits: int = 6) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss[.ffffff]``, whatever the session time zone.

    Built from the epoch microseconds with integer arithmetic: time-zone conversions are avoided
    because they can shift an hour around daylight-saving changes of the session zone.
    """
    us = F.unix_micros(_col(ts))
    days = F.floor(us / F.lit(_DAY_US))
    of_day = us - days * F.lit(_DAY_US)
    date = F.date_from_unix_date(days.cast("int"))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")
    text = F.concat(F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("-"), two(F.month(date)), F.lit("-"),
                    two(F.dayofmonth(date)), F.lit(" "), two(F.floor(of_day / F.lit(3_600_000_000))), F.lit(":"),
                    two(F.floor((of_day % F.lit(3_600_000_000)) / F.lit(60_000_000))), F.lit(":"),
                    two(F.floor((of_day % F.lit(60_000_000)) / F.lit(1_000_000))))
    if fraction_digits:
        fraction = F.lpad((of_day % F.lit(1_000_000)).cast("string"), 6, "0").substr(1, fraction_digits)
        text = F.concat(text, F.lit("."), fraction)
    return F.when(us.isNotNull(), text)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def run_timestamp(run_ts: _dt.datetime | None = None) -> Column:
    """The job's start time as UTC text with six fractional digits, equal in every row.

    The time is fixed on the driver when the plan is built, so every micro-batch and every
    retried task of the run writes the same text.
    """
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(run_ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"))


def random_token(id_cols: Sequence[Column | str], length: int = 10, seed: int = 42) -> Column:
    """``length`` lowercase letters a-z derived from a seed and the row's identity columns.

    Each letter is ``xxhash64(seed, ids..., i) mod 26``, so equal identities give equal tokens
    across runs, retries and partitionings, and a different seed changes every token.
    """
    ids = [_col(c) for c in id_cols]
    letters = F.transform(F.sequence(F.lit(1), F.lit(length)),
                          lambda i: F.char(F.lit(97) + F.pmod(F.xxhash64(F.lit(seed), *ids, i), F.lit(26))))
    return F.array_join(letters, "")


# The JVM's own test for characters Python's str.isprintable() may reject: Unicode "Other" and
# "Separator" except the space. The JVM's Unicode tables can be older than Python's, so this is
# a fast pre-check; :func:`non_printable_class` decides.
_JVM_NON_PRINTABLE = "[\\p{C}\\p{Z}&&[^ ]]"


@functools.lru_cache(maxsize=1)
def non_printable_class() -> str:
    """A Java regex character class of the code points Python's ``str.isprintable()`` rejects.

    Built from the running Python's own Unicode tables (categories "Other" and "Separator",
    except the space), so code points assigned in newer Unicode versions than the JVM knows
    are judged as Python judges them. Surrogates never occur in Spark strings and are left out.
    """
    ranges: list[tuple[int, int]] = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF or chr(cp).isprintable():
            continue
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    body = "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges)
    return f"[{body}]"


def python_str_repr(text: Column | str) -> Column:
    """The text of Python 3 ``repr(str)``; null gives ``None``.

    Single quotes, or double quotes when the text holds a single quote and no double quote;
    backslash and the chosen quote escaped; \\t \\n \\r; other non-printable characters as
    \\xhh, \\uhhhh or \\Uhhhhhhhh; printable non-ASCII kept.
    """
    s = _col(text)
    non_printable = non_printable_class()
    use_double = s.contains("'") & ~s.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    escaped_bs = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    body_fast = F.when(use_double, escaped_bs).otherwise(F.replace(escaped_bs, F.lit("'"), F.lit("\\'")))

    def one(ch: Column) -> Column:
        cp = F.ascii(ch)
        hexs = F.lower(F.hex(cp))
        return (F.when(ch == "\\", F.lit("\\\\"))
                .when((ch == "'") & ~use_double, F.lit("\\'"))
                .when(ch == "\t", F.lit("\\t"))
                .when(ch == "\n", F.lit("\\n"))
                .when(ch == "\r", F.lit("\\r"))
                .when(ch.rlike(_JVM_NON_PRINTABLE) & ch.rlike(non_printable),
                      F.when(cp < 0x100, F.concat(F.lit("\\x"), F.lpad(hexs, 2, "0")))
                      .when(cp < 0x10000, F.concat(F.lit("\\u"), F.lpad(hexs, 4, "0")))
                      .otherwise(F.concat(F.lit("\\U"), F.lpad(hexs, 8, "0"))))
                .otherwise(ch))

    body_slow = F.array_join(F.transform(F.split(s, ""), one), "")
    body = F.when(s.rlike(_JVM_NON_PRINTABLE), body_slow).otherwise(body_fast)
    return F.when(s.isNull(), F.lit("None")).otherwise(F.concat(quote, body, quote))


def record_repr(key: Column | str, value: Column | str) -> Column:
    """Python tuple text of a message's (key, value) pair, e.g. ``(None, 'abc')``.

    Both are decoded as UTF-8 first; null (or undecodable bytes) prints as ``None``.
    """
    k = F.try_validate_utf8(_col(key).cast("string"))
    v = F.try_validate_utf8(_col(value).cast("string"))
    return F.concat(F.lit("("), python_str_repr(k), F.lit(", "), python_str_repr(v), F.lit(")"))


def python_value_text(value: Column, kind: str) -> Column:
    """How Python's ``str()`` prints a scalar: None, True/False, plain decimal or the text."""
    if kind == "boolean":
        body = F.when(value, F.lit("True")).otherwise(F.lit("False"))
    elif kind == "integer":
        body = value.cast("bigint").cast("string")
    else:
        body = value.cast("string")
    return F.when(value.isNull(), F.lit("None")).otherwise(body)


def format_line(template: str, *cols: tuple[Column, str]) -> Column:
    """Fill ``{}`` placeholders of ``template`` with Python-printed values of (column, kind) pairs."""
    pieces = template.split("{}")
    if len(pieces) != len(cols) + 1:
        raise ValueError("template placeholders and columns differ in number")
    parts: list[Column] = [F.lit(pieces[0])]
    for (c, kind), lit_after in zip(cols, pieces[1:]):
        parts += [python_value_text(c, kind), F.lit(lit_after)]
    return F.concat(*parts)


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every separator with no quoting or trimming; empty fields are kept."""
    return F.split(_col(text), _escape_regex(sep), -1)


def _escape_regex(s: str) -> str:
    return "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in s)
