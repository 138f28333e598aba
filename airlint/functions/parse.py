"""Column expressions that read delivered delimited lines.

Lines are headerless and comma-separated. A field may be enclosed in double
quotes, inside which a doubled quote (and, where the dialect allows, a
backslash-escaped quote) stands for one quote, so commas inside quotes do not
split. ``\\N``, an empty field and an empty quoted field are null. All of this
runs as built-in regular-expression and array functions inside whole-stage
codegen; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A quoted field: quote, then any run of non-quote characters, doubled quotes and
# (optionally) backslash escapes, then the closing quote. Possessive runs keep the
# matcher from recursing, so a field may have any length.
_QUOTED_WITH_BACKSLASH = r'"[^"\\]*+(?:(?:""|\\[\s\S])[^"\\]*+)*+"'
_QUOTED_PLAIN = r'"[^"]*+(?:""[^"]*+)*+"'

# Tokens that stand for null.
NULL_TOKENS = ("\\N", "", '""')


def _field_pattern(quoted: str) -> str:
    # A field starts at the beginning of the line or right after a comma. It runs to the
    # next comma, or if it opens with a quoted part, to the next comma after that.
    # The lookbehind keeps empty fields apart.
    return rf"(?:^|(?<=,))({quoted}[^,]*|[^,]*)"


def strip_trailing_cr(line: Column) -> Column:
    """Drop one carriage return at the end of a line (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def split_tokens(line: Column, backslash_escapes: bool = True) -> Column:
    """The raw field tokens of a line, quotes still on, as array<string>."""
    quoted = _QUOTED_WITH_BACKSLASH if backslash_escapes else _QUOTED_PLAIN
    return F.regexp_extract_all(line, F.lit(_field_pattern(quoted)), 1)


def token_value(token: Column, backslash_escapes: bool = True) -> Column:
    """The text a token stands for: null tokens become null, enclosing quotes go."""
    quoted = _QUOTED_WITH_BACKSLASH if backslash_escapes else _QUOTED_PLAIN
    escape = r'""|\\"' if backslash_escapes else r'""'
    inner = F.regexp_replace(F.regexp_extract(token, r'(?s)^"(.*)"\z', 1), escape, '"')
    return (
        F.when(token.isin(*NULL_TOKENS), F.lit(None).cast(T.StringType()))
        .when(token.rlike(rf"^{quoted}\z"), inner)
        .otherwise(token)
    )


def split_fields(line: Column, backslash_escapes: bool = True) -> Column:
    """The field values of a line as array<string>, nulls for null tokens."""
    return F.transform(
        split_tokens(line, backslash_escapes), lambda t: token_value(t, backslash_escapes)
    )


def field(fields: Column, position: int) -> Column:
    """The 1-based field of an array, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


_WHOLE_NUMERAL = r"^[+-]?[0-9]+(\.0+)?$"
_DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_whole_int(text: Column) -> Column:
    """A whole number in the 32-bit signed range, as bigint, else null.

    The trimmed text must be a plain decimal numeral (optional sign, digits,
    optional point and digits) with a whole value: `12`, ` 12 ` and `12.0` give 12;
    `abc`, `12abc`, `12.5`, `3000000000`, `-` and `1 2` give null. Nothing
    defaults to 0.
    """
    t = F.trim(text)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    value = digits.try_cast(T.LongType())
    return F.when(
        t.rlike(_WHOLE_NUMERAL) & value.between(INT_MIN, INT_MAX), value
    ).otherwise(F.lit(None).cast(T.LongType()))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal numeral rounded half-up to ``scale`` places, else null.

    Values that do not fit ``decimal(precision, scale)`` are null.
    """
    t = F.trim(text)
    # Only the first digit past the scale decides how to round, so later ones are cut, not rounded.
    wide = F.regexp_replace(t, rf"(\.[0-9]{{{scale + 1}}})[0-9]+$", "$1").try_cast(T.DecimalType(38, 18))
    rounded = F.round(wide, scale).try_cast(T.DecimalType(precision, scale))
    return F.when(t.rlike(_DECIMAL_NUMERAL), rounded).otherwise(
        F.lit(None).cast(T.DecimalType(precision, scale))
    )


def clip_text(text: Column, max_chars: int | None) -> Column:
    """Keep the first ``max_chars`` characters of longer text."""
    if max_chars is None:
        return text
    return F.when(F.length(text) > max_chars, F.substring(text, 1, max_chars)).otherwise(text)
