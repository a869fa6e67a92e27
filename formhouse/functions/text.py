r"""Case conversion, normalisation and tokenisation of free text.

Patterns in this package use ``\p{Alnum}`` and ``\p{Alpha}`` for ASCII letters and digits. Java
evaluates a multi-range character class, like ``[A-Za-z0-9]``, with type checks that cause
contention between executor threads (JDK-8180450), which can make it twenty times slower.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
)

from formhouse.schema import NA

# Word boundaries other than a space: any non-letter for titles, and only ASCII whitespace or
# the listed punctuation for warehouse names.
_NON_LETTER_PATTERN = r"[^\p{L} ]"
_DELIMITER_PATTERN = r"""[\t\n\x0b\f\r\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]"""

# Unicode whitespace, excluding the four extra control characters that str.isspace accepts.
_WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``let's UI/UX 2nd`` gives ``Let'S Ui/Ux 2Nd``."""
    return _capitalize_after(text, _NON_LETTER_PATTERN)


def word_case(text: Column) -> Column:
    """Capitalise words without splitting on digits or apostrophes: ``Let's Ui/Ux 2nd``."""
    return _capitalize_after(text, _DELIMITER_PATTERN)


def normalize_text(text: Column) -> Column:
    """Normalise to lowercase ASCII words: `` S1 - Sains Data!`` becomes ``s1 sains data``."""
    return trim(lower(regexp_replace(text, r"\P{Alnum}+", " ")))


def normalize_answer(text: Column) -> Column:
    """Trim and lowercase an answer for comparison."""
    return lower(trim(text))


def has_text_content(comment: Column) -> Column:
    """Check that a comment contains an ASCII letter and is not the ``NA`` placeholder."""
    return comment.rlike(r"\p{Alpha}") & (comment != NA)


def extract_words(text: Column, min_length: int = 1) -> Column:
    """Extract all runs of at least ``min_length`` letters, in order."""
    return regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def distinct_words(text: Column, min_length: int = 1) -> Column:
    """Return the lowercased, deduplicated words of a text."""
    return array_distinct(
        transform(extract_words(text, min_length), lambda word: lower(word))
    )


def _capitalize_after(text: Column, boundary_pattern: str) -> Column:
    # initcap only splits on spaces, so insert a temporary "- " marker after each boundary. A
    # hyphen is itself a boundary, so "- " then occurs only as a marker and is safe to remove.
    marked = regexp_replace(text, boundary_pattern, "$0- ")
    return replace(initcap(marked), lit("- "))
