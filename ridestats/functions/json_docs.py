"""Decoding JSON responses and documents with the loader's rules.

The loader's rules, which plain ``from_json`` does not follow on its own:

* field names match in any letter case;
* unknown fields are ignored and missing or ``null`` fields take zero values;
* the document ``null`` is an empty document;
* a null or blank body, broken JSON, text where a number is due, a fraction
  where an integer is due, a list where an object is due (or the reverse) and
  an instant not in RFC 3339 make the whole document fail.

Everything here is a column expression on the JVM side. Known field names
are first rewritten to their canonical case (a JSON string followed by ``:``
is always a key, so values are never touched). The text is then put into a
list of one document that a closing member follows, and parsed in PERMISSIVE
mode with a corrupt-record column. It is one whole document only if the list
has one entry and the closing member is read: text behind the document, or
text that closes the list itself, fails.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestats.functions.values import zero_instant

_BAD = "_bad"

# Member names of the wrapper. A text that holds one of them does not decode.
_LIST, _END = "~document", "~end"

# Only a text that closes a list and goes on with a member can leave the list
# that it is put into. Such a text is read as the value of a member, too,
# where that same bracket is an error.
_LEAVES_LIST = r'\]\s*,\s*"'

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}

# RFC 3339 date-time: full date, upper-case T, time with optional fraction,
# and Z or a numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def canonical_keys(text: Column, keys: Iterable[str]) -> Column:
    """Rewrite the given object keys to their canonical letter case.

    One search tells whether a text has such a key in another case; only then
    is it rewritten, key by key.
    """
    names, rewritten = "|".join(keys), text
    for key in keys:
        rewritten = F.regexp_replace(rewritten, f'(?i)"{key}"(\\s*):', f'"{key}"$1:')
    other_case = text.rlike(f'"(?!(?:{names})")(?i:{names})"\\s*:')
    return F.when(other_case, rewritten).otherwise(text)


def decode(text: Column, doc_schema: str, keys: Iterable[str]) -> Column:
    """Parse ``text`` as a document of ``doc_schema``.

    Returns a struct ``{d: <doc>, _bad: boolean}``. The document decoded when
    the struct is not null and ``_bad`` is null; ``d`` is null for the JSON
    ``null`` document.
    """
    schema = f"`{_LIST}` array<{doc_schema}>, `{_END}` int, {_BAD} string"

    # Each lambda keeps its argument from being worked out again for every use.
    def parse(text: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"~member":'),
            F.when(text.rlike(_LEAVES_LIST), text).otherwise("null"),
            F.lit(f',"{_LIST}":['),
            text,
            F.lit(f'],"{_END}":1}}'),
        )
        named = text.contains(f'"{_LIST}"') | text.contains(f'"{_END}"')

        def whole(p: Column) -> Column:
            ok = p[_BAD].isNull() & (F.size(p[_LIST]) == 1) & (p[_END] == 1) & ~named
            return F.struct(F.get(p[_LIST], F.lit(0)).alias("d"), F.when(~F.coalesce(ok, F.lit(False)), True).alias(_BAD))

        return F.transform(F.array(F.from_json(wrapped, schema, JSON_OPTIONS)), whole)[0]

    return F.when(text.isNotNull(), F.transform(F.array(canonical_keys(text, keys)), parse)[0])


def decoded_ok(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_BAD].isNull()


def instant_ok(text: Column) -> Column:
    """True when an instant field is missing, null, or valid RFC 3339 text."""
    return text.isNull() | (text.rlike(RFC3339_PATTERN) & parse_instant(text).isNotNull())


def parse_instant(text: Column) -> Column:
    """RFC 3339 text to a timestamp, truncated to microseconds."""
    truncated = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return truncated.try_cast("timestamp")


def instant_or_zero(text: Column) -> Column:
    """The instant of an RFC 3339 field; missing or null gives 0001-01-01T00:00:00Z."""
    return F.coalesce(parse_instant(text), zero_instant())


def errors_present(errors_raw: Column) -> Column:
    """True when a GraphQL ``errors`` member is present and not an empty list."""
    compact = F.regexp_replace(errors_raw, r"\s", "")
    return errors_raw.isNotNull() & ~compact.isin("[]", "null")


def _rounded(number: Column, scale: int) -> Column:
    return F.round(F.try_variant_get(number, "$", "decimal(38,18)"), scale)


def number_ok(value: Column, scale: int, precision: int) -> Column:
    """True when a field (read as variant) is missing, null or a number that fits its column.

    Anything else makes its document undecodable: the account's feed is held
    back, where ``classify_pages`` and the quarantine show it, and all other
    accounts load.
    """
    kind = F.schema_of_variant(value)
    fits = _rounded(value, scale).try_cast(f"decimal({precision},{scale})").isNotNull()
    return value.isNull() | (kind == "VOID") | (kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & fits)


def exact_number(value: Column, scale: int, precision: int) -> Column:
    """A JSON number (read as variant) as a decimal, rounded half up to ``scale``.

    Numbers written without an exponent keep every digit. Missing or null
    gives 0.
    """
    return F.coalesce(_rounded(value, scale), F.lit(0)).cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------- encoding

# Characters the documents escape so they stay safe inside HTML: <, >, &,
# U+2028 and U+2029, written as <, >, &,   and  .
HTML_ESCAPES = (
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
)


def html_safe(json_text: Column) -> Column:
    """Escape <, >, & and the two line separators in JSON text.

    Only string contents can hold these characters in the documents written
    here (keys are fixed ASCII names), so a plain replace is exact.
    """
    for raw, escaped in HTML_ESCAPES:
        json_text = F.replace(json_text, F.lit(raw), F.lit(escaped))
    return json_text


def rfc3339_utc(ts: Column) -> Column:
    """An instant as RFC 3339 text in UTC, whatever the session zone.

    The UTC wall clock is built as TIMESTAMP_NTZ from the epoch offset and
    cast to text; both steps are zone-free (``date_format`` is not: it reads
    a TIMESTAMP_NTZ in the session zone).
    """
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return F.concat(F.replace(wall.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def json_array(ordered_items: Column) -> Column:
    """``[a,b,...]`` from an array of JSON texts; ``[]`` when empty or null."""
    return F.concat(F.lit("["), F.coalesce(F.array_join(ordered_items, ","), F.lit("")), F.lit("]"))
