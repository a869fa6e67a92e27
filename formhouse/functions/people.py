"""Functions for parsing and masking PII fields.

The masks preserve a value's length and its leading and trailing characters. They prevent casual
reading but do not anonymize the data; ``audits.privacy`` reports what remains exposed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    repeat,
    substring,
    substring_index,
    trim,
    when,
)

from formhouse.functions.text import normalize_answer
from formhouse.schema import NA

# Patterns for detecting email addresses and phone numbers in free text.
EMAIL_HINT_PATTERN = r"\p{Alnum}@(?:\p{Alnum}|-)++\.\p{Alpha}"
PHONE_NUMBER_PATTERN = r"\d(?:[ -]?\d){8,}+"

# Patterns for redacting free text. Each matches only from the start of a run of its characters.
_EXTRA_AT_SIGNS_PATTERN = r"(?:@[\w-]*+(?=@)){0,3}+"
_EMAIL_PATTERN = rf"(?U)(?<![\w.%+-])[\w.%+-]++{_EXTRA_AT_SIGNS_PATTERN}(?:@[\w-]++(?:\.[\w-]++)++)++"
_DATE_PATTERN = r"(?:\d\d?[.-]\d\d?[.-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\d)"
_AMOUNT_PATTERN = r"[1-9]\d{0,2}(?:\.\d{3})++(?!\d)"
_GENERIC_NUMBER_START_PATTERN = (
    rf"(?<!\d[ .()-]{{0,2}})(?!\(?(?:{_DATE_PATTERN}|{_AMOUNT_PATTERN}))"
)
_DIAL_PREFIX_PATTERN = r"(?<![\d.-])(?=\+\d|\(?0\d{3})"
_DIGITS_PATTERN = r"(?:\((?=\+?\d{1,5}\)))?\+?\d(?:[ .()-]{0,2}\d){8,}+"
_NUMBER_PATTERN = rf"(?=[(+\d])(?:{_GENERIC_NUMBER_START_PATTERN}|{_DIAL_PREFIX_PATTERN}){_DIGITS_PATTERN}"


def email_domain(email: Column) -> Column:
    """Return the text after the last ``@``, the whole value if there is none, or ``NA`` for null."""
    return coalesce(substring_index(email, "@", -1), lit(NA))


def intake_year(email: Column, student_domain: str) -> Column:
    """Extract the enrollment year from an email in ``student_domain``, or null for other emails.

    A student address has the two-digit year either at the start or before a three-digit serial
    number: ``21042@...`` and ``kira.tol21042@...`` both return 2021.
    """
    before_serial = substring(_local_part(email), -5, 2)
    year_digits = when(email.rlike(r"^\d\d"), substring(email, 1, 2)).otherwise(
        before_serial
    )
    is_parseable = email.contains(student_domain) & year_digits.rlike(r"^\d*\z")
    return when(is_parseable, concat(lit("20"), year_digits)).try_cast("bigint")


def usable_address(email: Column) -> Column:
    """Return the normalized email if it has exactly one ``@`` with text on both sides, else null."""
    return regexp_substr(normalize_answer(email), lit(r"^[^@]++@[^@]++\z"))


def usable_student_number(number: Column) -> Column:
    """Return the student number if it is six or more digits, counting leading zeros, else null."""
    return regexp_substr(trim(number), lit(r"^\d{6,}+\z"))


def mask_name(name: Column) -> Column:
    """Mask all but the first and last characters: ``Kira Tol`` becomes ``K******l``."""
    return _mask(name, shown=1)


def mask_id(number: Column) -> Column:
    """Mask all but the first two characters and the last: ``1900001`` becomes ``19****1``."""
    return _mask(number, shown=2)


def mask_email(email: Column) -> Column:
    """Mask the local part like a name and drop the domain."""
    return _mask(_local_part(email), shown=1)


def mask_contacts(text: Column) -> Column:
    """Replace emails with ``[email]`` and numbers of nine or more digits with ``[phone]``.

    Digits may be separated by spaces, dots, hyphens or parentheses. Dates and amounts are preserved.
    """
    emails_replaced = regexp_replace(text, _EMAIL_PATTERN, "[email]")
    without_emails = when(text.contains("@"), emails_replaced).otherwise(text)
    return regexp_replace(without_emails, _NUMBER_PATTERN, "[phone]")


def _local_part(email: Column) -> Column:
    return substring_index(email, "@", 1)


def _mask(text: Column, shown: int) -> Column:
    asterisks = repeat(lit("*"), length(text) - (shown + 1))
    masked = concat(substring(text, 1, shown), asterisks, substring(text, -1, 1))
    return when(text != "", masked).otherwise(NA)
