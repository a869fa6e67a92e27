"""Audits of how well the label rules cover the raw values that respondents enter."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from formhouse.functions.names import repair_na
from formhouse.functions.people import email_domain
from formhouse.functions.recode import get_rule_hits
from formhouse.functions.text import normalize_text
from formhouse.operators.groups import prevent_recomputation
from formhouse.operators.labels import LABEL_FIELDS, clean_label
from formhouse.operators.responses import dedupe_responses
from formhouse.rules import Rules
from formhouse.runtime import materialize

# This many counters bounds the frequent-items sketch error at 0.022% of the total row count.
_MAX_TRACKED_SPELLINGS = 10_000


def count_raw_labels(
    harmonized: DataFrame, rules: Rules, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Count ``responses`` by ``field``, raw value (``typed``) and any email domain used in a rule.

    Pre-aggregating lets rules run once per spelling instead of once per response.
    """
    domain = _domain_if_in_rules(email_domain(col("email")), rules)
    return (
        harmonized.select(*fields, domain.alias("email_domain"))
        .unpivot("email_domain", list(fields), "field", "typed")
        .groupBy("field", "typed", "email_domain")
        .agg(count("*").alias("responses"))
    )


def count_label_rule_hits(
    label_counts: DataFrame, label_rules: DataFrame, rules: Rules
) -> DataFrame:
    """Count each rule's hits in :func:`count_raw_labels` output to find unused or overbroad rules."""
    text = normalize_text(col("typed"))
    domain = col("email_domain")
    hits = _select_by_field(
        lambda field: get_rule_hits(text, domain, rules.for_field(field))
    )
    rule_stats = (
        label_counts.select(explode(hits).alias("rule_no"), "typed", "responses")
        .groupBy("rule_no", "typed")
        .agg(F.sum("responses").alias("hits"))
        .groupBy("rule_no")
        .agg(
            F.sum("hits").alias("responses"),
            count("*").alias("spellings"),
            F.min(struct(-col("hits"), "typed"))["typed"].alias("top_spelling"),
        )
    )
    return (
        label_rules.select("rule_no", "field")
        .join(rule_stats, "rule_no", "left")
        .fillna(0)
    )


def find_outdated_labels(cleansed: DataFrame, rules: Rules) -> DataFrame:
    """Find stored labels that the current rules would change, and count the affected events.

    A new rule applies to an event only after its sheet is reloaded.
    """
    cleaned = _select_by_field(lambda field: clean_label(col("stored"), field, rules))
    return (
        cleansed.withColumn(
            "email_domain", _domain_if_in_rules(col("email_domain"), rules)
        )
        .unpivot(["event", "email_domain"], list(LABEL_FIELDS), "field", "stored")
        .groupBy("field", "stored", "email_domain", "event")
        .count()
        .withColumn("cleaned", prevent_recomputation(cleaned))
        .filter("cleaned != stored")
        .groupBy("field", "stored", "cleaned")
        .agg(F.sum("count").alias("responses"), count_distinct("event").alias("events"))
    )


def assess_label_rule_changes(
    stored: DataFrame, sheet_rows: DataFrame, rules: Rules, proposed_rules: Rules
) -> DataFrame:
    """Report the labels ``proposed_rules`` would remap and the dimension members added or removed.

    The ``stored`` layer no longer has the raw values, so both rule sets are applied to its labels.
    The ``sheets`` layer is cleansed from ``sheet_rows``. A label is remapped only where the two
    rule sets disagree. This is a dry run: no tables are modified.
    """
    columns = ["event", "email_domain", *LABEL_FIELDS]
    layers = stored.select(lit("stored").alias("layer"), *columns).union(
        dedupe_responses(sheet_rows, rules).select(lit("sheets"), *columns)
    )
    domain = col("email_domain")
    source = col("source")
    rule_domain = coalesce(
        _domain_if_in_rules(domain, rules), _domain_if_in_rules(domain, proposed_rules)
    )
    old_label = when(col("layer") == "stored", source).otherwise(col("current"))
    new_label = when(col("current") != col("proposed"), col("proposed")).otherwise(
        old_label
    )
    spelling_counts = (
        layers.withColumn("email_domain", rule_domain)
        .unpivot(
            ["layer", "event", "email_domain"], list(LABEL_FIELDS), "field", "source"
        )
        .filter(source.isNotNull())
        .groupBy("layer", "field", "source", "email_domain", "event")
        .count()
    )
    labels = materialize(
        spelling_counts.withColumn(
            "current", _select_by_field(lambda field: clean_label(source, field, rules))
        )
        .withColumn(
            "proposed",
            _select_by_field(lambda field: clean_label(source, field, proposed_rules)),
        )
        .withColumns(
            {"old_label": repair_na(old_label), "new_label": repair_na(new_label)}
        )
        .select("layer", "field", "old_label", "new_label", "event", "count")
    )
    changes = (
        labels.filter("old_label != new_label")
        .groupBy("layer", "field", "old_label", "new_label")
        .agg(F.sum("count").alias("responses"), count_distinct("event").alias("events"))
    )
    labels_after = labels.selectExpr(
        "layer", "field", "new_label AS old_label", "false AS old_vanishes"
    )
    labels_before = labels.selectExpr(
        "layer", "field", "old_label AS new_label", "false AS new_appears"
    )
    return (
        changes.join(labels_after.distinct(), ["layer", "field", "old_label"], "left")
        .join(labels_before.distinct(), ["layer", "field", "new_label"], "left")
        .select(*changes.columns, "old_vanishes", "new_appears")
        .fillna(True)
    )


def estimate_frequent_spellings(
    harmonized: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Estimate which normalized spellings account for at least ``min_share`` of the responses.

    Only one fixed-size sketch per field and task is shuffled, regardless of cardinality.
    """
    top_k = int(1 / min_share) + 1
    spellings = harmonized.select(
        *[normalize_text(col(f)).alias(f) for f in LABEL_FIELDS]
    )
    top_spellings = (
        spellings.unpivot([], list(LABEL_FIELDS), "field", "spelling")
        .groupBy("field")
        .agg(
            count("*").alias("rows"),
            expr(
                f"approx_top_k(spelling, {top_k}, {max(top_k, _MAX_TRACKED_SPELLINGS)}) AS top"
            ),
        )
    )
    estimates = top_spellings.select(
        "field", "rows", inline("top").alias("spelling", "responses")
    )
    return estimates.filter(col("responses") >= col("rows") * min_share).drop("rows")


def _domain_if_in_rules(domain: Column, rules: Rules) -> Column:
    """Return the domain if a rule references it, else null. Rules treat all other domains alike."""
    rule_domains = sorted({rule.email_domain for rule in rules.label_rules} - {None})
    return when(domain.isin(rule_domains), domain)


def _select_by_field(build_expr: Callable[[str], Column]) -> Column:
    return coalesce(
        *[when(col("field") == name, build_expr(name)) for name in LABEL_FIELDS]
    )
