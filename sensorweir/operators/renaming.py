"""Map raw JMX MBean names to metrics using a table of ordered rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    map_entries,
    min_by,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring,
    transform,
    try_element_at,
    try_reflect,
    when,
)

from sensorweir.functions.labels import format_label_entries
from sensorweir.functions.numbers import is_finite
from sensorweir.operators.joins import lookup_join
from sensorweir.session import checkpointed

_BEAN_KEYS = ["agent", "bean"]
_MAX_GROUP = 9
_TEMPLATE_TOKEN_PATTERN = r"\$[1-9]|\$|[^$]+"


def rename_metrics(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each finite sample the metric name, labels and type of its bean's first matching rule.

    Unmatched samples are dropped. Patterns are evaluated once per distinct bean, not per sample.
    """
    finite_samples = samples.filter(is_finite("value"))
    metric_lookup = checkpointed(
        resolve_names(finite_samples.select(*_BEAN_KEYS).distinct(), rules)
    )
    return lookup_join(finite_samples, metric_lookup, _BEAN_KEYS).select(
        "target_id", "bean", "metric", "labels", "metric_type", "ts", "value"
    )


def rule_matches(beans: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each bean to every rule for its agent whose pattern matches the full bean name."""
    candidates = lookup_join(beans, _prepare_rules(rules), ["agent"])
    return candidates.filter(regexp_like("bean", col("regex")))


def rule_coverage(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the distinct beans each rule matches and those for which it is the first match.

    `status` is `invalid`, `unused`, `shadowed` (earlier rules match all its beans) or `active`.
    """
    is_first_match = col("rule_order") == F.min("rule_order").over(
        Window.partitionBy(*_BEAN_KEYS)
    )
    match_counts = (
        rule_matches(samples.select(*_BEAN_KEYS).distinct(), rules)
        .withColumn("wins", is_first_match)
        .groupBy("rule_order")
        .agg(count("*").alias("matched_beans"), count_if("wins").alias("won_beans"))
    )
    status = (
        when(~is_valid_pattern(col("bean_pattern")), "invalid")
        .when(col("matched_beans") == 0, "unused")
        .when(col("won_beans") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.join(match_counts, "rule_order", "left")
        .fillna(0, ["matched_beans", "won_beans"])
        .select(
            "rule_order", "agent", "matched_beans", "won_beans", status.alias("status")
        )
    )


def resolve_names(beans: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `metric`, `labels` and `metric_type` of each distinct bean that matches a rule."""
    rule = struct("regex", "name_template", "label_templates", "metric_type")
    captures = [
        call_function("regexp_extract", col("bean"), col("regex"), lit(group))
        for group in range(1, _MAX_GROUP + 1)
    ]
    first_matches = (
        rule_matches(beans, rules)
        .groupBy(*_BEAN_KEYS)
        .agg(min_by(rule, "rule_order").alias("rule"))
        .select(*_BEAN_KEYS, "rule.*")
        .withColumn("captures", array(*captures))
    )
    metric_name = coalesce(_expand_template(col("name_template")), "bean")
    labels = transform(
        map_entries("label_templates"),
        lambda entry: struct(
            lower(entry.key).alias("key"), _expand_template(entry.value).alias("value")
        ),
    )
    return first_matches.select(
        *_BEAN_KEYS,
        lower(regexp_replace(metric_name, "[^A-Za-z0-9]+", "_")).alias("metric"),
        format_label_entries(labels).alias("labels"),
        coalesce("metric_type", lit("UNTYPED")).alias("metric_type"),
    )


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a regex compiles. Spark's built-in regex functions raise on invalid patterns."""
    match_result = try_reflect(
        lit("java.util.regex.Pattern"), lit("matches"), pattern, lit("")
    )
    return match_result.isNotNull()


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with an anchored `regex`, padded so capture groups 1 to 9 exist."""
    regex = concat(lit(r"\A(?:"), "bean_pattern", lit(r")\z" + "()" * _MAX_GROUP))
    is_valid = is_valid_pattern(col("bean_pattern")) & is_valid_pattern(col("regex"))
    return rules.withColumn("regex", regex).filter(is_valid)


def _expand_template(template: Column) -> Column:
    """Substitute `$1` to `$9` in a single pass, so captured text is never expanded again."""

    def expand_token(token: Column) -> Column:
        capture = try_element_at("captures", substring(token, 2, 1).try_cast("int"))
        return when(token.rlike(r"\A\$[1-9]\z"), capture).otherwise(token)

    tokens = regexp_extract_all(template, lit(_TEMPLATE_TOKEN_PATTERN), 0)
    return array_join(transform(tokens, expand_token), "")
