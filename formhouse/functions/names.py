"""Names and keys derived from titles, headers and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    substring,
    translate,
    unhex,
    when,
)

from formhouse.functions.text import strip, word_case
from formhouse.schema import NA

# Prefixes and suffixes that form tools and organizers add to the event name in a sheet title.
_TITLE_AFFIXES = ("Feedback ", "(Jawaban)", "(Responses)")

_MAX_FOLDER_TEXT_LENGTH = 100


def event_from_title(title: Column) -> Column:
    """Extract the raw event name: ``Feedback UI/UX Day (Responses)`` becomes ``UI/UX Day``."""
    for affix in _TITLE_AFFIXES:
        title = replace(title, lit(affix))
    return strip(title)


def table_slug(event: Column) -> Column:
    """Build an event's table name: ``Workshop - UI/UX (Day 2)`` becomes ``workshop_ui_ux_day_2``."""
    return translate(replace(lower(event), lit(" -")), "/ '()", "__")


def column_name(header: Column) -> Column:
    """Convert a header to a warehouse column name: ``No. HP (WA)`` becomes ``no_hp_wa``.

    Not idempotent: underscores are stripped like any other punctuation, so apply this only once.
    """
    sanitized = regexp_replace(header, r"\P{Alnum}(?<!\p{IsWhite_Space})", "")
    return replace(lower(sanitized), lit(" "), lit("_"))


def folder_name(name: Column) -> Column:
    """Build a short ASCII folder name that is unique to the input on any file system.

    Plain slugs are unchanged. Any other name becomes a readable prefix followed by its MD5 hash.
    """
    slug = substring(
        regexp_replace(lower(name), r"\W+", "_"), 1, _MAX_FOLDER_TEXT_LENGTH
    )
    return concat_ws(".", slug, when((slug != name) | (name == ""), md5(name)))


def canonical_event(event: Column, series: Sequence[str]) -> Column:
    """Return an event's warehouse name: the first matching series, else its name in word case."""
    series_matches = [
        when(lower(event).contains(name.lower()), name) for name in series
    ]
    return coalesce(*series_matches, word_case(event))


def repair_na(label: Column) -> Column:
    """Restore the placeholder ``NA`` that title-casing turned into ``Na``."""
    return when(label == NA.title(), NA).otherwise(label)


def surrogate_key(label: Column) -> Column:
    """Hash a label to a 16-byte MD5 key, so facts can be keyed without a dimension lookup."""
    return unhex(md5(label))
