"""Strict JSON decoding and Python-compatible JSON encoding as Column expressions.

Spark's JSON reader is lenient: it accepts an object followed by junk, and in its default
configuration single-quoted strings. The feeds handled here must be read the way a strict
parser reads them, so every decode goes through one trick: the text is wrapped as
``[<text>,<end mark>]`` and parsed as an array. A text that is exactly one JSON value yields a
two-element array that ends in the mark; trailing junk either breaks the parse or closes the
array early. The mark is a hash of the text, so a text cannot close the array and supply the mark
itself. Everything stays inside Spark's JSON reader (no Python), so the parse runs JVM-side at
scan speed.

Field values are read as VARIANT so that a JSON string can be told apart from a number or an
object whose text happens to look the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict-JSON options for Spark's reader: double quotes only; NaN and +/-Infinity allowed.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8; null for null or for bytes that are not valid UTF-8."""
    return F.try_validate_utf8(_col(binary).cast("string"))


def _end_mark(text: Column) -> Column:
    """What a wrapped text's array must end in: a hash of the text, which the text cannot hold."""
    return F.hex(F.xxhash64(text, F.length(text)))


def _plain_numbers(text: Column) -> Column:
    """False for texts with number words that the reader takes but strict JSON doesn't: INF and +Infinity."""
    words = r"INF|\+Inf"
    outside_strings = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    return ~F.when(text.rlike(words), outside_strings.rlike(words)).otherwise(False)


def json_value_texts(text: Column | str) -> Column:
    """The one JSON value that ``text`` holds, as ``array<string>`` with the value's text and the end mark.

    Null or an array of another form when the text isn't exactly one value; see :func:`is_json_value`.
    """
    c = _col(text)
    wrapped = F.concat(F.lit("["), c, F.lit('\n,"'), _end_mark(c), F.lit('"]'))
    return F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)


def is_json_value(text: Column | str) -> Column:
    """True when ``text`` is exactly one strict JSON value with only white space around it."""
    c, arr = _col(text), json_value_texts(text)
    return F.coalesce((F.size(arr) == 2) & (F.try_element_at(arr, F.lit(2)) == _end_mark(c)) & _plain_numbers(c),
                      F.lit(False))


def parse_single_object(text: Column, fields: str) -> tuple[Column, Column]:
    """(ok, value) of a text that must be exactly one strict JSON object; ``fields`` are its SQL fields."""
    wrapped = F.concat(F.lit("["), text, F.lit('\n,{"end mark":"'), _end_mark(text), F.lit('"}]'))
    arr = F.from_json(wrapped, f"array<struct<{fields},`end mark`:string>>", STRICT_JSON_OPTIONS)
    value = F.try_element_at(arr, F.lit(1))
    marked = F.try_element_at(arr, F.lit(2)).getField("end mark") == _end_mark(text)
    return F.coalesce((F.size(arr) == 2) & value.isNotNull() & marked & _plain_numbers(text), F.lit(False)), value


def parse_json_object(text: Column | str, fields: Sequence[str], nested: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Parse ``text`` as exactly one strict JSON object and pick ``fields`` as VARIANT values.

    ``nested`` names fields that hold objects, each with the keys to pick from it: these become structs of VARIANT
    values, null if the field is no object.

    Returns ``struct<ok boolean, <field> variant, ...>``. ``ok`` is true only when the text is a
    single JSON object. An absent field is SQL null; an explicit JSON null is a VARIANT null.
    A repeated key keeps its last value.
    """
    # A VARIANT can't hold an object that repeats a key, a struct can.
    objects = {name: ",".join(f"`{key}`:variant" for key in keys) for name, keys in (nested or {}).items()}
    inner = ",".join([*(f"`{f}`:variant" for f in fields), *(f"`{name}`:struct<{keys}>" for name, keys in objects.items())])
    ok, head = parse_single_object(_col(text), inner)
    return F.struct(ok.alias("ok"), *[head.getField(f).alias(f) for f in [*fields, *objects]])


def variant_kind(v: Column) -> Column:
    """The JSON type of a VARIANT: 'STRING', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'VOID', 'OBJECT<..>', ..."""
    return F.schema_of_variant(v)


def variant_string(v: Column) -> Column:
    """The value of a VARIANT holding a JSON string; null for any other JSON type or absence."""
    return F.when(variant_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def variant_is_null(v: Column) -> Column:
    """True for an explicit JSON null (not for an absent field)."""
    return F.coalesce(variant_kind(v) == "VOID", F.lit(False))


def variant_long(v: Column) -> Column:
    """The value of a VARIANT holding a JSON integer within 64 bits; otherwise null."""
    return F.when(variant_kind(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def variant_boolean(v: Column) -> Column:
    """The value of a VARIANT holding true or false; otherwise null."""
    return F.when(variant_kind(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def json_object_strings(text: Column | str, fields: Sequence[str]) -> Column:
    """``struct<ok, <field> string ...>``: like :func:`parse_json_object`, keeping string fields only."""
    parsed = parse_json_object(text, fields)
    return F.struct(parsed["ok"].alias("ok"), *[variant_string(parsed[f]).alias(f) for f in fields])


def json_decode(text: Column | str, fields: Sequence[str], on_error: str = "fail",
                error_context: Column | None = None) -> Column:
    """Decode one strict JSON object per row into string fields.

    ``on_error="fail"`` raises when a row is null, not JSON or not an object, failing the
    query; ``"null"`` returns a null struct for such rows instead.
    """
    parsed = json_object_strings(text, fields)
    if on_error == "null":
        return F.when(parsed["ok"], parsed)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    msg = F.lit("malformed JSON message")
    if error_context is not None:
        msg = F.concat(msg, F.lit(" at "), error_context.cast("string"))
    return F.when(parsed["ok"], parsed).otherwise(F.raise_error(msg))


def json_unwrap_string(text: Column | str) -> Column:
    """The string held by a text that is exactly one strict JSON string literal, else null.

    This undoes :func:`json_string_literal`, the relay's second encoding. A single JSON value
    whose first non-blank character is a double quote is a string, so no type test is needed.
    """
    is_string = _col(text).rlike('^[ \\t\\n\\r]*"')
    return F.when(is_json_value(text) & is_string, F.try_element_at(json_value_texts(text), F.lit(1)))


# Escapes Python's json module writes for these characters; all other characters below
# U+0020, and every character from U+007F up, become \uXXXX escapes.
_SHORT_ESCAPES = {"0022": '\\"', "005C": "\\\\", "000A": "\\n", "000D": "\\r", "0009": "\\t",
                  "0008": "\\b", "000C": "\\f"}


def json_string_literal(text: Column | str) -> Column:
    """Encode text as a JSON string literal the way Python's ``json.dumps`` does by default.

    Quote and backslash are escaped, the usual control escapes are used, and every other
    control or non-ASCII character becomes a lower-case ``\\uXXXX`` escape (surrogate pairs
    above U+FFFF). Text of printable ASCII takes a fast path of two replacements.
    """
    c = _col(text)
    plain = ~c.rlike("[^\\x20-\\x7E]")
    fast = F.concat(F.lit('"'), F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')),
                    F.lit('"'))
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)

    def escape(u: Column) -> Column:
        n = F.conv(u, 16, 10).cast("int")
        out = None
        for code, esc in _SHORT_ESCAPES.items():
            out = F.when(u == code, F.lit(esc)) if out is None else out.when(u == code, F.lit(esc))
        return (out.when((n >= 32) & (n <= 126), F.char(n))
                .otherwise(F.concat(F.lit("\\u"), F.lower(u))))

    slow = F.concat(F.lit('"'), F.array_join(F.transform(units, escape), ""), F.lit('"'))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(plain, fast).otherwise(slow)


def json_scalar(value: Column, kind: str) -> Column:
    """Python-default JSON text of one scalar: 'string', 'integer' or 'boolean'; null gives ``null``."""
    if kind == "string":
        body = json_string_literal(value)
    elif kind == "integer":
        body = value.cast("bigint").cast("string")
    elif kind == "boolean":
        body = F.when(value, F.lit("true")).otherwise(F.lit("false"))
    else:
        raise ValueError(f"unsupported JSON scalar kind {kind!r}")
    return F.when(value.isNull(), F.lit("null")).otherwise(body)


def json_object_text(members: Iterable[tuple[str, Column]]) -> Column:
    """Join (key, JSON text) pairs into an object with Python's default separators ', ' and ': '."""
    parts: list[Column] = []
    for i, (key, text) in enumerate(members):
        prefix = ("" if i == 0 else ", ") + _python_key(key) + ": "
        parts += [F.lit(prefix), text]
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def json_map_text(m: Column, value_kind: str = "integer") -> Column:
    """A map as a JSON object in the map's own key order, Python-style separators."""
    entries = F.transform(F.map_entries(m), lambda e: F.concat(
        json_string_literal(e["key"]), F.lit(": "), json_scalar(e["value"], value_kind)))
    return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))


def _python_key(key: str) -> str:
    out = []
    for ch in key:
        cp = ord(ch)
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif 0x20 <= cp <= 0x7E:
            out.append(ch)
        else:
            out.append(f"\\u{cp:04x}")
    return '"' + "".join(out) + '"'


def json_encode(columns: Sequence[tuple[str, Column, str]]) -> Column:
    """Serialise named columns as one JSON object, keeping null fields as ``null``.

    ``columns`` holds (key, column, kind) with kind 'string', 'integer' or 'boolean'.
    """
    return json_object_text((k, json_scalar(c, kind)) for k, c, kind in columns)
