"""Tests that validate label rules against a pure-Python reference implementation."""

import re
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import array, lit, regexp_replace

from formhouse import rules as rule_tables
from formhouse.functions import recode
from formhouse.rules import LabelRule, Rules
from formhouse.schema import HEADER_ALIASES_SCHEMA
from tests.support import apply_column_function, make_dataframe

TEXTS = [
    "".join(letters) for length in range(5) for letters in product("abc", repeat=length)
]


def random_patterns(count):
    rng = Random(1)
    tokens = "a b ab ca . .* c? b* a+ [ab] [(|] | ( ) )? $".split()
    while count:
        pattern = "".join(rng.choices(tokens, k=rng.randint(1, 7)))
        try:
            matches_empty = re.search(pattern, "")
        except re.error:
            continue
        if not matches_empty:
            count -= 1
            yield pattern


def apply_reference_rule(text, rule):
    if rule.email_domain not in (None, "here"):
        return text
    if rule.kind == "exact":
        return rule.replacement if text == rule.pattern else text
    pattern = rule.pattern if rule.kind == "regex" else re.escape(rule.pattern)
    return re.sub(pattern, lambda _: rule.replacement, text)


def test_every_matching_text_contains_a_prefilter_literal():
    for pattern in random_patterns(3_000):
        literals = recode.extract_prefilter_literals(pattern)
        for text in filter(re.compile(pattern).search, TEXTS):
            assert any(literal in text for literal in literals), (
                pattern,
                text,
                literals,
            )


def test_prefilter_uses_longest_literal_of_each_alternative():
    assert recode.extract_prefilter_literals("(.*unvela.*|.*vela[nm](d?).*)") == [
        "unvela",
        "vela",
    ]
    assert recode.extract_prefilter_literals(r"(?i)unvela\d") == [""]


def test_anchoring_preserves_replacement_results(spark):
    patterns = [f".*{pattern}" for pattern in random_patterns(60)]
    texts = [*TEXTS, "ab\nab", "c\n\nca"]

    def apply_replacements(regexes):
        replace_exprs = [regexp_replace("text", pattern, "X") for pattern in regexes]
        return apply_column_function(spark, lambda _: array(*replace_exprs), texts)

    assert apply_replacements(map(recode.anchored, patterns)) == apply_replacements(
        patterns
    )


def test_large_rule_set_matches_sequential_reference(spark):
    rng = Random(2)
    literal_specs = [
        (rng.choice(["exact", "text"]), rng.choice(TEXTS[13:])) for _ in range(300)
    ]
    rule_specs = literal_specs + [
        ("regex", f"abc({pattern})") for pattern in random_patterns(100)
    ]
    rng.shuffle(rule_specs)
    replacements = [*TEXTS[13:], "$1\\"]
    domains = [None, None, "here", "elsewhere"]
    rules = [
        LabelRule(
            rule_no, "instansi", *spec, rng.choice(replacements), rng.choice(domains)
        )
        for rule_no, spec in enumerate(rule_specs)
    ]
    expected_texts, expected_hits = [], []
    for text in TEXTS:
        expected_hits.append([])
        for rule in rules:
            before, text = text, apply_reference_rule(text, rule)
            expected_hits[-1] += [rule.rule_no] * (text != before)
        expected_texts.append(text)

    domain = lit("here")
    assert (
        apply_column_function(
            spark, lambda text: recode.apply_rules(text, domain, rules), TEXTS
        )
        == expected_texts
    )
    assert (
        apply_column_function(
            spark, lambda text: recode.get_rule_hits(text, domain, rules), TEXTS
        )
        == expected_hits
    )


@pytest.mark.parametrize(
    ("rewrite", "expected"),
    [
        (
            lambda c: recode.map_values(c, {"univ": "x", "x": "y"}),
            ["x", "univ a", "", None],
        ),
        (
            lambda c: recode.map_when(c, ["univ", ""], "x", c != ""),
            ["x", "univ a", "", None],
        ),
        (lambda c: recode.placeholders_to_na(c, [""]), ["univ", "univ a", "NA", None]),
        (
            lambda c: recode.expand_abbreviations(c, [("univ ", "U ")]),
            ["univ", "U a", "", None],
        ),
        (
            lambda c: recode.map_by_regex(c, [("n.v", "$1"), ("1$", "")]),
            ["u$", "u$1 a", "", None],
        ),
    ],
)
def test_individual_recode_functions(spark, rewrite, expected):
    assert (
        apply_column_function(spark, rewrite, ["univ", "univ a", "", None]) == expected
    )


def test_oversized_rule_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(rule_tables, "MAX_RULE_ROWS", 1)
    with pytest.raises(ValueError, match="at most 1 rows"):
        Rules.from_tables(
            make_dataframe(
                spark, [("a", "Email"), ("b", "Email")], HEADER_ALIASES_SCHEMA
            )
        )
