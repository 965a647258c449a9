"""Column expressions that parse and judge vendor response bodies.

A body is parsed once with ``from_json`` into a struct (metadata, series map of
field maps).  It is parsed as the only element of a list, so text after the
object or a second object makes it invalid.  ``from_json`` flags any body it
cannot fit into that struct in a corrupt-record field; only for those rows,
which are short error pages in practice, is the body looked at a second time to
tell broken JSON from a valid object of another shape.  Everything stays inside
Spark's generated code: no Python runs per row.

Maps of maps are slow to build, so bodies written just as the vendor documents
them are told by one pattern and cut at their braces instead.  Both ways give
the series as texts, one a bar, whose date and values stand between quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.schemas import BAR_FIELDS, BODY_COLUMN, CORRUPT_COLUMN, META_KEY, SERIES_KEY, WRAPPED_BODY_SCHEMA

# A decimal number: optional sign, digits with an optional fraction, an
# optional exponent, no white space.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A zero-padded calendar date key, yyyy-MM-dd.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The one non-numeric value a series field may hold; it reads as NULL.
NOT_A_NUMBER = "NaN"

# Reasons a landed response is unusable, in the order they are tested.
REASONS = ("http_error", "empty_body", "malformed_json", "missing_series", "bad_number")

def _spaced(*parts: str) -> str:
    """A pattern of parts that JSON white space may separate."""
    return r"[ \t\r\n]*+".join(parts)


def _object(*member: str) -> str:
    """A pattern of a JSON object of such members."""
    return _spaced(r"\{", "(?:" + _spaced(*member, r'(?:,[ \t\r\n]*+(?=")|(?=\}))') + r")*+\}")


# Plain characters, without quotes, braces and backslashes.
_PLAIN_TEXT = r'"[ !#-\[\]-z|~]{0,1000}+"'
_PLAIN_NUMBER = r'"(?:[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|NaN)"'
_PLAIN_BAR = _spaced(r"\{", _spaced(",", "").join(
    _spaced('"' + name.replace(".", r"\.") + '"', ":", _PLAIN_NUMBER, "") for name in BAR_FIELDS.values()) + r"\}")
# A usable body with all fields of each bar in their usual order.
PLAIN_BODY_PATTERN = _spaced(
    r"\A", r"\{", f'"{META_KEY}"', ":", _object(_PLAIN_TEXT, ":", _PLAIN_TEXT), ",",
    '"' + SERIES_KEY.replace("(", r"\(").replace(")", r"\)") + '"', ":",
    _object('"[0-9]{4}-[0-9]{2}-[0-9]{2}"', ":", _PLAIN_BAR), r"\}", r"\z")
_AROUND_BARS = 4  # pieces of a plain body that hold no bar: the metadata and three closing braces

_SERIES_PATH = "$['" + SERIES_KEY + "']"
_META_PATH = "$['" + META_KEY + "']"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit(f'{{"{BODY_COLUMN}":['), body, F.lit("]}"))


def plain_pieces(body: Column) -> Column:
    """A plain body cut at its closing braces; NULL for any other body."""
    return F.when(body.rlike(PLAIN_BODY_PATTERN), F.split(body, r"}"))


def parse_body(body: Column) -> Column:
    """The body as the one element of a list; ``_corrupt_body`` is set when it does not fit."""
    return F.from_json(_wrapped(body), WRAPPED_BODY_SCHEMA, _STRICT)


def _is_one_object(body: Column) -> Column:
    """Whether a body is one valid JSON object of any shape."""
    elements = F.from_json(_wrapped(body), f"{BODY_COLUMN} array<string>, {CORRUPT_COLUMN} string", _STRICT)
    valid = elements[CORRUPT_COLUMN].isNull() & (F.size(elements[BODY_COLUMN]) == 1)
    return F.coalesce(valid & body.rlike(r"\A\s*\{"), F.lit(False))


def _text_member(json: Column, name: str) -> Column:
    """A member of a JSON object if it is a string, else NULL."""
    value = F.try_variant_get(F.try_parse_json(json), f"$['{name}']", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def iso_date(text: Column) -> Column:
    """A zero-padded yyyy-MM-dd string as a DATE, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def _bar_text(day_key: Column, fields: Column) -> Column:
    """A usable bar as text with its date and values between the same quotes as in a plain body."""
    value = [F.coalesce(fields[name], F.lit(NOT_A_NUMBER)) for name in BAR_FIELDS.values()]
    texts = [F.when(~day_key.contains('"'), day_key).otherwise(""), *value]
    return F.concat(*[x for text in texts for x in (F.lit('"' * 4), text)], F.lit('"'))


def _between_quotes(bar: Column, from_end: int) -> Column:
    return F.element_at(F.split(bar, '"'), -2 - 4 * from_end)


def bar_date(bar: Column) -> Column:
    """The DATE of one text of a series, NULL if its key is not a date."""
    return iso_date(_between_quotes(bar, len(BAR_FIELDS)))


def bar_measures(bar: Column) -> list[Column]:
    """The measures of one text of a series as DOUBLE; 'NaN' and a missing field give NULL."""
    return [F.nanvl(_between_quotes(bar, len(BAR_FIELDS) - 1 - place).try_cast("double"), F.lit(None).cast("double")).alias(name)
            for place, name in enumerate(BAR_FIELDS)]


def _has_bad_number(series: Column) -> Column:
    def bad_value(v: Column) -> Column:
        return ~F.coalesce(v.rlike(DECIMAL_PATTERN) | (v == NOT_A_NUMBER), v.isNull())

    return F.exists(F.map_values(series), lambda fields: F.exists(F.map_values(fields), bad_value))


def judged(body: Column, http_status: Column, pieces: Column, parsed: Column) -> dict[str, Column]:
    """Usability verdict and metadata of one response.

    ``pieces`` must be ``plain_pieces(body)`` and ``parsed`` ``parse_body(body)``,
    which may be NULL for a plain body, both computed once by the caller.
    Returns columns ``reason`` (NULL when usable), ``n_entries``,
    ``meta_symbol``, ``last_refreshed``, ``rate_limited`` and ``series``, the
    texts of a usable response's bars (see ``bar_date`` and ``bar_measures``).
    """
    plain = pieces.isNotNull()
    one = F.get(parsed[BODY_COLUMN], F.lit(0))
    fits = parsed[CORRUPT_COLUMN].isNull() & (F.size(parsed[BODY_COLUMN]) == 1) & one.isNotNull()
    corrupt = F.when(plain, F.lit(False)).otherwise(~F.coalesce(fits, F.lit(False)))
    series = one[SERIES_KEY]
    # Only bodies from_json could not fit are parsed again.
    is_object = F.when(corrupt, _is_one_object(body)).otherwise(F.lit(True))
    raw_series = F.when(corrupt & is_object, F.get_json_object(body, _SERIES_PATH))
    series_is_object = F.when(~corrupt, series.isNotNull()).otherwise(
        F.coalesce(F.ltrim(raw_series).startswith("{"), F.lit(False))
    )
    reason = (
        F.when(http_status != 200, F.lit("http_error"))
        .when(plain, F.lit(None))
        .when(body.isNull() | (body == ""), F.lit("empty_body"))
        .when(~is_object, F.lit("malformed_json"))
        .when(~series_is_object, F.lit("missing_series"))
        # A valid object whose series does not have the shape of dated field
        # maps cannot be typed, so it counts as holding bad numbers.
        .when(corrupt | _has_bad_number(series), F.lit("bad_number"))
    )
    n_entries = F.when(~corrupt, F.size(series)).otherwise(
        F.when(series_is_object, F.size(F.json_object_keys(raw_series)))
    )
    n_bars = F.size(pieces) - _AROUND_BARS
    n_entries = F.when(plain, n_bars).when(series.isNotNull() | raw_series.isNotNull(), n_entries)
    plain_meta = F.get_json_object(F.concat(F.get(pieces, F.lit(0)), F.lit("}}")), _META_PATH)
    meta = F.when(plain, plain_meta).when(~corrupt, one[META_KEY]).when(is_object, F.get_json_object(body, _META_PATH))
    # The keys are listed only where the text can hold such a member.
    rate_limited = F.when(body.contains('"Note"'), F.array_contains(F.json_object_keys(body), "Note"))
    return {
        "reason": reason,
        "n_entries": n_entries.cast("int"),
        "meta_symbol": _text_member(meta, "2. Symbol"),
        "last_refreshed": iso_date(_text_member(meta, "3. Last Refreshed")),
        "rate_limited": F.coalesce(rate_limited & is_object, F.lit(False)),
        "series": F.when(plain, F.slice(pieces, F.lit(2), n_bars)).when(
            reason.isNull(), F.transform(F.map_entries(series), lambda entry: _bar_text(entry["key"], entry["value"]))),
    }
