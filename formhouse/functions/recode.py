"""Recode free-text answers with individual transformations or an ordered list of rules."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    exists,
    lit,
    regexp_replace,
    replace,
    struct,
    try_element_at,
    when,
)

from formhouse.functions.constants import nested_literal, map_lookup
from formhouse.rules import LabelRule
from formhouse.schema import NA

ReplacementPairs = Iterable[tuple[str, str]]

# Schema of the rules literal in the query plan. Fields that a rule kind does not use are null.
_RULE_STEPS_SCHEMA = (
    "array<struct<rule_no:bigint, domain:string, whole:map<string,string>, part:string,"
    " regex:string, clues:array<string>, replacement:string>>"
)


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key of ``mapping``; leave others unchanged."""
    return coalesce(map_lookup(text, mapping), text)


def map_when(
    text: Column, values: Iterable[str], target: str, condition: Column
) -> Column:
    """Replace exact matches of ``values`` with ``target`` in rows that meet ``condition``."""
    return when(text.isin(*values) & condition, target).otherwise(text)


def placeholders_to_na(text: Column, values: Iterable[str]) -> Column:
    """Replace the listed placeholder values with ``NA``."""
    return map_values(text, dict.fromkeys(values, NA))


def expand_abbreviations(text: Column, pairs: ReplacementPairs) -> Column:
    """Replace every occurrence of each literal substring, applying the pairs in order."""
    for abbreviation, expansion in pairs:
        text = replace(text, lit(abbreviation), lit(expansion))
    return text


def map_by_regex(text: Column, pairs: ReplacementPairs) -> Column:
    """Replace every match of each pattern with literal text, applying the pairs in order."""
    for pattern, replacement in pairs:
        text = regexp_replace(text, pattern, _escape_replacement(replacement))
    return text


def apply_rules(text: Column, domain: Column, rules: Sequence[LabelRule]) -> Column:
    """Apply each rule once, in order, to the output of the previous rule.

    A single expression folds over the rules as a literal array, so the query plan does not grow
    with the number of rules.
    """
    steps = nested_literal(
        _merge_exact_steps([_rule_to_step(rule) for rule in rules]), _RULE_STEPS_SCHEMA
    )
    return aggregate(steps, text, lambda acc, step: _apply_step(acc, domain, step))


def get_rule_hits(text: Column, domain: Column, rules: Sequence[LabelRule]) -> Column:
    """Return the ``rule_no`` of each rule that changes the text in :func:`apply_rules`."""

    def apply_and_track(state: Column, step: Column) -> Column:
        new_text = _apply_step(state["text"], domain, step)
        hits = array_append(state["hits"], step["rule_no"])
        new_state = struct(new_text.alias("text"), hits.alias("hits"))
        return when(new_text != state["text"], new_state).otherwise(state)

    initial_state = struct(
        text.alias("text"), array().cast("array<bigint>").alias("hits")
    )
    steps = nested_literal([_rule_to_step(rule) for rule in rules], _RULE_STEPS_SCHEMA)
    return aggregate(steps, initial_state, apply_and_track)["hits"]


def extract_prefilter_literals(pattern: str) -> list[str]:
    """Return literal substrings such that every match of the pattern contains at least one.

    Checking for these first skips the regex for nearly all values. A branch with no extractable
    literal yields the empty string, which every value contains.
    """
    return [
        max(re.split(r"(?s).[*?]+|[.^$+]", branch), key=len)
        for branch in _split_alternatives(pattern)
    ]


def anchored(pattern: str) -> str:
    """Anchor a pattern whose branches all start with ``.*``; return others unchanged.

    Such a pattern can only match at the start of the search or of a line. Anchoring avoids
    retrying it at every character, which is slow on long text.
    """
    has_leading_wildcard = all(
        branch.startswith(".*") for branch in _split_alternatives(pattern)
    )
    return rf"(?:\G|(?<!.))(?:{pattern})" if has_leading_wildcard else pattern


def _split_alternatives(pattern: str) -> list[str]:
    """Split a pattern into alternatives, masking character classes and inner groups with ``$``.

    Patterns with escapes, flags, counted quantifiers or nested classes are not parsed and yield
    a single empty string.
    """
    if re.search(r"[\\{]|\(\?|\[\^?\]|\[[^\]]*\[", pattern):
        return [""]
    flattened = re.sub(r"\[[^\]]*\]", "$", pattern)
    for _ in range(flattened.count("(")):
        flattened = re.sub(r"^\(([^()]*)\)\Z", r"\1", flattened)
        flattened = re.sub(r"\([^()]*\)", "$", flattened)
    return flattened.split("|")


def _rule_to_step(rule: LabelRule) -> dict:
    step = {"rule_no": rule.rule_no, "domain": rule.email_domain}
    match rule.kind:
        case "exact":
            step |= {"whole": {rule.pattern: rule.replacement}}
        case "text":
            step |= {"part": rule.pattern, "replacement": rule.replacement}
        case "regex":
            step |= {
                "regex": anchored(rule.pattern),
                "clues": extract_prefilter_literals(rule.pattern),
            }
            step |= {"replacement": _escape_replacement(rule.replacement)}
    return step


def _merge_exact_steps(steps: Sequence[dict]) -> list[dict]:
    """Merge adjacent same-domain exact rules into one lookup, resolving chained replacements."""
    merged = []
    for step in reversed(steps):
        next_step = merged[-1] if merged else {}
        if (
            "whole" in step
            and "whole" in next_step
            and step["domain"] == next_step["domain"]
        ):
            lookup = next_step["whole"]
            lookup |= {old: lookup.get(new, new) for old, new in step["whole"].items()}
        else:
            merged.append(step)
    return merged[::-1]


def _apply_step(text: Column, domain: Column, step: Column) -> Column:
    may_match = exists(step["clues"], lambda literal: text.contains(literal))
    return (
        when(step["domain"].isNotNull() & ~step["domain"].eqNullSafe(domain), text)
        .when(
            step["whole"].isNotNull(),
            coalesce(try_element_at(step["whole"], text), text),
        )
        .when(
            step["part"].isNotNull(), replace(text, step["part"], step["replacement"])
        )
        .when(may_match, regexp_replace(text, step["regex"], step["replacement"]))
        .otherwise(text)
    )


def _escape_replacement(replacement: str) -> str:
    return re.sub(r"[\\$]", r"\\\g<0>", replacement)
