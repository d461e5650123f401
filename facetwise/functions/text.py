"""String column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that are not allowed in a reference name.
NAME_PUNCTUATION = """ !@#$%^&*()+{}[]'",.-"""

CHARACTERS_PER_TOKEN = 4


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null so that ``coalesce`` skips it."""
    text = as_column(text)
    return F.when(text != "", text)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def split_list(text: ColumnOrName) -> Column:
    """Split a ``;``-delimited string into trimmed, non-empty items, preserving order."""
    return F.array_remove(
        F.transform(F.split(null_to_empty(text), ";"), lambda item: strip(item)), ""
    )


def is_true_string(text: ColumnOrName) -> Column:
    """Check whether a user-entered string equals ``true``, ignoring case and surrounding whitespace."""
    return F.lower(strip(text)) == "true"


def matches_text(text: ColumnOrName, term: Column, partial: bool = False) -> Column:
    """Match ``term`` case-insensitively, by equality or, if ``partial``, as a literal substring."""
    text, term = F.lower(text), F.lower(term)
    return text.contains(term) if partial else text == term


def map_text_values(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small static ``mapping``, returning null if there is no match."""
    return F.try_element_at(
        F.create_map(*[F.lit(entry) for pair in mapping.items() for entry in pair]),
        text,
    )


def estimate_tokens(text: ColumnOrName) -> Column:
    """Estimate the prompt token count as one token per four code points, rounded up."""
    return F.ceil(F.length(text) / CHARACTERS_PER_TOKEN).cast("int")


def sanitize_column_name(source_name: ColumnOrName) -> Column:
    """Convert a source column name to a SQL identifier that needs no quoting."""
    cleaned = F.translate(source_name, NAME_PUNCTUATION, "_" * len(NAME_PUNCTUATION))
    return F.when(cleaned.rlike("^[A-Za-z]"), cleaned).otherwise(
        F.concat(F.lit("col_"), cleaned)
    )
