"""Organiser-specific configuration and cleansing rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from formhouse.schema import HEADER_ALIASES_SCHEMA, LABEL_RULES_SCHEMA

# Header patterns for administrative questions: proof of following, mail merge, numbers, attendance.
JUNK_PATTERNS = ("[Ff]ollow", "[Mm]erge", "no", "[Pp]resensi")

# Header prefix of a per-talk rating question; the speaker's name follows.
TALK_MARKER = "Pemaparan materi oleh"

# Email address substring that identifies the organiser's own students.
STUDENT_DOMAIN = "student.unvela"

# Maps professions to broader reporting categories.
PROFESSIONS = {"Guru": "Dosen/Guru", "Dosen": "Dosen/Guru", "Lainnya": "Umum"}

# Series whose sessions the warehouse treats as one event.
EVENT_SERIES = ("Talkshow Lentora Fest",)

# Rule tables are maintained manually and embedded in the query plan, so their size is limited.
MAX_RULE_ROWS = 100_000


@dataclass(frozen=True)
class LabelRule:
    """A replacement rule for normalising a free-text label.

    ``kind`` is ``exact`` (full match), ``text`` (literal substring) or ``regex``. The replacement
    is always literal. If ``email_domain`` is set, the rule applies only to that domain.
    """

    rule_no: int
    field: str
    kind: str
    pattern: str
    replacement: str
    email_domain: str | None = None


@dataclass(frozen=True)
class Rules:
    """The rule set for transforming an organiser's sheets into cleansed responses.

    If ``decorated_titles`` is false, the sheet title is used verbatim as the event name.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    label_rules: tuple[LabelRule, ...] = ()
    junk_patterns: tuple[str, ...] = JUNK_PATTERNS
    talk_marker: str = TALK_MARKER
    student_domain: str = STUDENT_DOMAIN
    professions: Mapping[str, str] = field(default_factory=PROFESSIONS.copy)
    event_series: tuple[str, ...] = EVENT_SERIES
    decorated_titles: bool = True

    @classmethod
    def from_tables(
        cls,
        header_aliases: DataFrame,
        label_rules: DataFrame | None = None,
        **overrides,
    ) -> "Rules":
        """Load rules from the manually maintained tables; ``overrides`` sets the other fields."""
        aliases = dict(
            _collect_rule_rows(header_aliases.select(*HEADER_ALIASES_SCHEMA))
        )
        rule_rows = (
            []
            if label_rules is None
            else _collect_rule_rows(label_rules.select(*LABEL_RULES_SCHEMA))
        )
        return cls(aliases, tuple(LabelRule(*row) for row in rule_rows), **overrides)

    def for_field(self, name: str) -> list[LabelRule]:
        """Return the label rules for a column, in the order they are applied."""
        field_rules = [rule for rule in self.label_rules if rule.field == name]
        return sorted(field_rules, key=lambda rule: rule.rule_no)


def _collect_rule_rows(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_RULE_ROWS + 1)
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(
            f"a rule table may hold at most {MAX_RULE_ROWS} rows: {table.columns}"
        )
    return rows
