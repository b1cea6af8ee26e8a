"""Column expressions for normalizing and parsing titles, name lists and free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    split,
    transform,
    translate,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Word characters, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}_"

# Lowercase accented Latin letters.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)


def strip_year(title: Column | str) -> Column:
    """Remove the first year in the form `` (1999)``, if any, and everything after it."""
    return regexp_replace(title, r"(?s) \(\d{4}\).*", "")


def plain_title(title: Column | str) -> Column:
    """Normalize a title to lowercase letters and digits, moving a trailing article to the front."""
    article_first = regexp_replace(lower(title), r"(?s)\A(.*), (the|an|a)\z", "$2$1")
    return regexp_replace(article_first, r"[^\p{L}\p{Nd}]+", "")


def folded(text: Column | str) -> Column:
    """Lowercase text and strip accents, both precomposed and combining."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    return regexp_replace(
        translate(lower(text), _ACCENTED_LETTERS, base_letters), r"\p{M}+", ""
    )


def split_and_trim(text: Column | str, separator: str) -> Column:
    """Split a delimited string, trim whitespace and drop empty entries. Null input returns null."""
    entries = transform(
        split(text, separator), lambda item: btrim(item, lit(WHITE_SPACE))
    )
    return array_remove(entries, "")


def genre_names(genres: Column | str) -> Column:
    return split_and_trim(genres, ",")


def actor_names(cast_names: Column | str) -> Column:
    return split_and_trim(cast_names, ", ")


def director_names(director: Column | str) -> Column:
    """Split a list of directors without trimming surrounding whitespace."""
    return split(director, ", ")


def single_line(text: Column | str) -> Column:
    """Replace each run of line feeds and tabs with a single space."""
    return regexp_replace(text, r"[\n\t]+", " ")


def contains_word(text: Column | str, words: tuple[str, ...]) -> Column:
    """Check whether the text contains any of ``words`` as a whole word, ignoring ASCII case."""
    # A lookbehind would see only half of a surrogate pair (a letter outside the Unicode BMP).
    left_boundary = rf"(?:\A|[^{WORD_CHARACTERS}])"
    return regexp_like(
        text, lit(rf"{left_boundary}(?i:{'|'.join(words)})(?![{WORD_CHARACTERS}])")
    )
