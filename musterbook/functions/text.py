"""Text expressions: trimming, case folding, title case, tokenizing, number parsing and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    rlike,
    substring_index,
    translate,
    upper,
    when,
)

WHITESPACE = " \t\n\x0b\f\r"

# Latin-1 without the micro sign: here case folding differs from lowercasing only for the sharp s.
_PLAIN_LATIN_PATTERN = r"\A[\x00-\xb4\xb6-\xff]*+\z"
# Cherokee is the only script that Unicode case-folds to uppercase.
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def fold(text: Column | str) -> Column:
    """Apply full Unicode case folding: ``Straße`` and ``STRASSE`` both become ``strasse``.

    A lower/upper/lower round trip handles everything except sigma, Cherokee and the dotless i.
    The dotless i must not change, so it is temporarily replaced with a capital sharp s, which never
    occurs in lowercase text. Western European text takes a fast path.
    """
    lowercased = lower(text)
    uppercased = upper(replace(lowercased, lit("ı"), lit("ẞ")))
    # Replacing sigma here also stops Spark from optimizing lower(upper(x)) to lower(x).
    expanded = lower(replace(uppercased, lit("Σ"), lit("σ")))
    folded = translate(
        expanded, "ß" + _CHEROKEE_CAPITALS.lower(), "ı" + _CHEROKEE_CAPITALS
    )
    return (
        when(octet_length(text) == F.length(text), lowercased)
        .when(
            rlike(text, lit(_PLAIN_LATIN_PATTERN)),
            replace(lowercased, lit("ß"), lit("ss")),
        )
        .otherwise(folded)
    )


def normalize(text: Column | str) -> Column:
    """Trim and case-fold text, returning null if blank. Derives ``address`` from an email."""
    return fold(nullif(trim(text), lit("")))


def title_case(name: str) -> Column:
    """Convert each run of letters to title case, as in ``O'Neil-Park 2Nd``."""
    return expr(rf"""array_join(transform(
            regexp_extract_all({name}, r'\pL+|\PL+', 0),
            run -> IF(run RLIKE r'\A\pL', initcap(run), run)), '')""")


def word(name: str, index: int) -> Column:
    """Return the whitespace-delimited word at zero-based ``index``, or null if out of range."""
    return expr(rf"get(regexp_extract_all({name}, r'\S+', 0), {index})")


def plain_decimal(name: str) -> Column:
    """Parse a string such as ``-2.75`` as a finite double; null for exponents, ``+`` or words."""
    decimal_sql = rf"regexp_extract({name}, r'\A\s*(-?[0-9]+(\.[0-9]+)?)\s*\z', 1)"
    return finite_or_null(f"try_cast({decimal_sql} AS double)")


def finite_or_null(value_sql: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"IF(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)")


def whole_number(name: str) -> Column:
    """Parse a string such as ``3`` or ``3.0`` as an int; null if fractional or out of range."""
    return expr(
        rf"try_cast(regexp_extract({name}, r'\A\s*(-?[0-9]+)(\.0+)?\s*\z', 1) AS int)"
    )


def distinct_char_ngrams(name: str, length: int | str) -> Column:
    """Return the distinct n-grams of ``length`` code points; ``length`` may be a column name."""
    # The lookahead captures an n-gram, while the match itself advances by one code point.
    pattern = f"concat('(?s)(?=(.{{', {length}, '}})).?')"
    return expr(f"array_distinct(regexp_extract_all({name}, {pattern}, 1))")


def extract_role(task: Column | str) -> Column:
    """Extract the case-folded role from a task formatted as ``Role - Meet (Venue)``."""
    return fold(substring_index(task, " - ", 1))


def to_sql_literal(value: str) -> str:
    """Hex-encode ``value`` as a SQL literal, safe from quotes, backslashes and parser settings."""
    return f"CAST(X'{value.encode().hex()}' AS string)"
