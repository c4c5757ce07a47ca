"""String helpers for stripping whitespace, splitting words and filling templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

MISSING_TEXT = "N/A"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def distinct_words(text: Column) -> Column:
    """Split ``text`` on Unicode whitespace and return the sorted, distinct, lowercased words."""
    words = regexp_extract_all(lower(text), lit(r"\P{IsWhite_Space}+"), 0)
    return sort_array(array_distinct(words))


def fill_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    Nulls are rendered as ``N/A``, so the result is never null. Decimals are rendered at their full scale.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name in values:
            parts.append(coalesce(values[name].cast("string"), lit(MISSING_TEXT)))
        elif name:
            parts.append(expr(f"coalesce(string({name}), '{MISSING_TEXT}')"))
    return concat(*parts)
