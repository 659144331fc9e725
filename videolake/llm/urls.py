"""Rule-based URL classification with a model fallback, using only native Spark expressions.

Two character-level models are trained, one on the URLs the rules allow and one on those they block. Each is a
variable-order Markov model that interpolates observed contexts of increasing length with Witten-Bell smoothing.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    get,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    var_pop,
    when,
    xxhash64,
)

from videolake.functions.binding import bind
from videolake.llm.rows import join_results, content_hash, with_struct_fields
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
MAX_ORDER = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_MIN_CONTEXT_COUNT = 2
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_block_probability: float = 0.5,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Add a `verdict` for each `url` from its matching rule, falling back to models trained on rule-labelled URLs.

    Also adds the fields of `match_rule`, `log_ratio` (the per-character log-likelihood ratio of blocked to allowed)
    and `block_probability`, overwriting any columns with the same names. A URL that matches no rule is blocked
    only if that probability is strictly greater than `max_block_probability`.

    All rows are preserved, but URLs are deduplicated for training. Nulls are treated as empty strings, and long
    URLs are not truncated. Training needs both an allowed and a blocked URL; otherwise the probability is 0.
    """
    url = coalesce("url", lit(""))
    distinct_urls = pages.select(url.alias("url")).distinct()
    urls = materialize(
        distinct_urls.withColumns(
            {"key": content_hash("url"), "label": match_rule(url, rules)["verdict"]}
        )
    )

    # Hold out a fifth of the labelled URLs for calibration, provided both splits then contain both classes.
    is_holdout = pmod(xxhash64("key"), _CALIBRATION_FOLDS) == 0
    num_strata = (
        urls.filter(col("label").isNotNull())
        .select("label", is_holdout)
        .distinct()
        .count()
    )
    is_train, is_calibration = (
        (~is_holdout, is_holdout)
        if num_strata == 2 * len(VERDICTS)
        else (lit(True), lit(True))
    )

    scores = materialize(_log_ratios(urls, is_train, max_order))
    columns = {
        "log_ratio": col("log_ratio"),
        "block_probability": _block_probability(scores.filter(is_calibration)),
    }
    scored = join_results(
        pages, {"key": content_hash("url")}, scores.drop("label"), columns
    )
    prediction = when(
        col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    return with_struct_fields(scored, match_rule(url, rules)).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def match_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the URL's `host` and `path`, plus the longest matching `rule` and its `verdict` (or nulls).

    The host follows the first `://`, with A-Z lowercased. Without `://`, host and path are empty.
    Block rules take precedence over allow rules of the same length.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}.")
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_url = struct(
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    normalized_rules = [(rule.verdict, rule.host.lower(), rule.path) for rule in rules]
    sorted_rules = sorted(
        normalized_rules, key=lambda rule: (len(rule[1] + rule[2]), rule), reverse=True
    )
    rule_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))
    rule_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )

    def apply_rules(parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            in_domain = concat(lit("."), parts["host"]).endswith(
                concat(lit("."), rule["host"])
            )
            return in_domain & parts["path"].startswith(rule["path"])

        def add_rule_fields(rule: Column) -> Column:
            return parts.withField(
                "rule", concat(rule["host"], rule["path"])
            ).withField("verdict", rule["verdict"])

        return bind(get(F.filter(rule_array, matches_url), 0), add_rule_fields)

    return bind(parsed_url, apply_rules)


def _log_ratios(urls: DataFrame, is_train: Column, max_order: int) -> DataFrame:
    """Compute the mean per-character log-likelihood ratio for each URL `key`, including the end marker."""
    padded_url = concat(lit(_START * max_order), "url", lit(_END))
    positions = urls.withColumn(
        "characters", regexp_extract_all(padded_url, lit("(?s)."), 0)
    )
    positions = positions.withColumn(
        "at", explode(sequence(lit(1), size("characters") - max_order))
    )
    ngrams = positions.withColumn(
        "gram", concat_ws("", F.slice("characters", col("at"), max_order + 1))
    )
    ngrams = ngrams.select("key", "label", "gram")

    train_counts = (
        count_if(is_train & (col("label") == verdict)).alias(verdict)
        for verdict in VERDICTS
    )
    weights = materialize(
        _ngram_weights(
            materialize(ngrams.groupBy("gram").agg(*train_counts)), max_order
        )
    )
    scored = lookup_join(ngrams, weights, ["gram"], "inner").groupBy("key", "label")
    return scored.agg(avg("weight").cast("double").alias("log_ratio"))


def _ngram_weights(counts: DataFrame, max_order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each `gram`'s last character given its context."""
    orders = counts.withColumn("order", explode(sequence(lit(0), lit(max_order))))
    suffix = right("gram", col("order") + 1)
    orders = orders.withColumns(
        {"ending": suffix, "context": left(suffix, col("order"))}
    )
    suffix_counts = materialize(
        orders.groupBy("context", "ending").agg(
            *(F.sum(name).alias(name) for name in VERDICTS)
        )
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in VERDICTS),
        *(count_if(col(name) > 0).alias(f"{name}_kinds") for name in VERDICTS),
    )
    order_stats = lookup_join(
        orders.drop(*VERDICTS), suffix_counts.drop("context"), ["ending"], "inner"
    )
    order_stats = lookup_join(
        order_stats, materialize(context_counts), ["context"], "inner"
    ).drop("context", "ending")
    sorted_stats = sort_array(
        collect_list(struct(*order_stats.drop("gram").columns))
    ).alias("ladder")

    def estimate_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{verdict}_total"]
            distinct_count = stats[f"{verdict}_kinds"]
            smoothed_prob = (stats[verdict] + distinct_count * lower_order_prob) / (
                total + distinct_count
            )
            return when(total >= _MIN_CONTEXT_COUNT, smoothed_prob).otherwise(
                lower_order_prob
            )

        return aggregate("ladder", lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)

    # Cast to decimal so that sums are deterministic regardless of row order.
    weight = log(estimate_probability(BLOCK) / estimate_probability(ALLOW)).cast(
        "decimal(8, 5)"
    )
    return (
        order_stats.groupBy("gram")
        .agg(sorted_stats)
        .select("gram", weight.alias("weight"))
    )


def _block_probability(scores: DataFrame) -> Column:
    """Calibrate `log_ratio` with a logistic curve, assuming normally distributed classes with a shared variance."""
    by_label = scores.filter(col("label").isNotNull()).groupBy("label")
    moments = by_label.agg(
        count("*"), F.round(avg("log_ratio"), 9), F.round(var_pop("log_ratio"), 9)
    ).collect()
    if len(moments) < len(VERDICTS):
        return lit(0.0)
    (_, allow_count, allow_mean, allow_variance), (
        _,
        block_count,
        block_mean,
        block_variance,
    ) = sorted(moments)
    pooled_variance = (allow_count * allow_variance + block_count * block_variance) / (
        allow_count + block_count
    )
    slope = max(0.0, block_mean - allow_mean) / max(pooled_variance, _MIN_VARIANCE)
    log_odds = slope * (col("log_ratio") - (allow_mean + block_mean) / 2) + math.log(
        block_count / allow_count
    )
    return 1 / (1 + exp(-log_odds))
