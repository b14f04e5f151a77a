"""String column helpers with Unicode-aware whitespace handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in ``trim`` strips only spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def fold(text: Column | str) -> Column:
    """Trim and lowercase text to normalise names, terms and headers for comparison."""
    return lower(trim(text))


def remove_chars(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null if none (where ``regexp_extract`` returns '')."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
