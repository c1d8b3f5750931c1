"""Quality filters whose cutoffs have a statistically bounded false rejection rate, implemented entirely in Spark SQL.

Labelled texts are split into a training set and a holdout set. The training set proposes a cutoff per rule. Within each
stratum, the holdout set runs an exact binomial test on increasingly strict versions of that rule set, from one that
rejects nothing to the proposal itself. Fixed-sequence testing needs no multiple-testing correction, and a Bonferroni
correction is applied across strata.
"""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    exp,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.expressions import let
from tripmart.operators.joins import broadcast_if_small, join_on_keys
from tripmart.workspace import materialize, materialize_with_metric

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The (numerator, denominator) of each rule's ratio. Ratios range from 0 to 1, and higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# At leniency l, each cutoff is interpolated l / LENIENCY_STEPS of the way from its proposed value to 1.
LENIENCY_STEPS = 50

_CUTOFF_STEPS = 200
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def compute_text_statistics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, a text hash, the counts used by the rules, and whether the fixed base rules fail.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by any repeated trigram. All counts are 0 for null or empty text.
    """
    texts = documents.select(
        "doc_id", col(stratum).alias("stratum"), coalesce("text", lit("")).alias("text")
    )
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(f"{_NON_WHITESPACE_PATTERN}+"), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
            ),
        }
    ).withColumn("visible", array_join("words", ""))
    tokenized = tokenized.withColumn(
        "unusual", regexp_replace("visible", r"\p{Ll}+", "")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length("visible"),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_words_in_repeated_windows),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"\P{L}")),
    }
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return tokenized.select(
        "doc_id",
        "stratum",
        xxhash64("text").alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", base_failed)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's `compute_text_statistics` counts with `failed_rules`, its stratum's `leniency` and a `kept` flag.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). With probability `confidence`, simultaneously across
    all strata, the rules reject at most a fraction `risk` of the good texts that pass the base rules. A stratum with
    too few labels to certify this bound (every stratum, if there are no labels) uses only the base rules.

    Each row is evaluated independently, regardless of its id. Null or empty text fails the base rules. A null stratum
    is treated like any other, null labels are ignored, and labelled texts are deduplicated. A value equal to its cutoff
    passes.
    """
    statistics = materialize(compute_text_statistics(documents, stratum))
    label_flags = (
        labels.filter(isnotnull("quality"))
        .select("doc_id", (col("quality") > 0).alias("good"))
        .distinct()
    )
    labelled = materialize(
        statistics.filter(~col("base_failed"))
        .join(label_flags, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_holdout = pmod("text_hash", 3) > 0

    cutoffs = propose_cutoffs(labelled.filter(~is_holdout))
    required_by_rule = {
        rule: ceil((_rule_ratio(rule) - cutoff) / (1 - cutoff) * LENIENCY_STEPS)
        for rule, cutoff in cutoffs.items()
    }
    required_leniency = array_max(array(lit(0), *required_by_rule.values())).alias(
        "needed"
    )
    holdout = labelled.filter(is_holdout & col("good")).select(
        "stratum", required_leniency
    )
    certified = broadcast_if_small(certify_leniency(holdout, risk, confidence))

    failed_rules = array(
        *(
            when(required > col("leniency"), rule)
            for rule, required in required_by_rule.items()
        )
    ).cast("array<string>")
    return (
        join_on_keys(statistics, certified, ["stratum"], "left", nulls_match=True)
        .withColumn("leniency", coalesce("leniency", lit(LENIENCY_STEPS)))
        .withColumn("failed_rules", array_compact(failed_rules))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("text_hash")
    )


def propose_cutoffs(
    labelled: DataFrame, good_text_weight: int = 10
) -> dict[str, float]:
    """Return the cutoff per rule that best trades off rejecting bad texts against rejecting good ones.

    Rules that do no better than accepting everything are omitted. Ties go to the median cutoff, to leave a margin from
    both classes. Only a fixed-size histogram is collected to the driver.
    """
    rule_bins = create_map(
        *(
            expr
            for rule in RULES
            for expr in (lit(rule), ceil(_rule_ratio(rule) * _CUTOFF_STEPS))
        )
    )
    utility = F.sum(when(col("good"), good_text_weight).otherwise(-1))
    histogram = (
        labelled.select(explode(rule_bins).alias("rule", "step"), "good")
        .groupBy("rule", "step")
        .agg(utility)
    )
    utility_by_bin = {(rule, step): total for rule, step, total in histogram.collect()}
    cutoffs = {}
    for rule in RULES:
        cumulative_utility = list(
            accumulate(
                utility_by_bin.get((rule, step), 0) for step in range(_CUTOFF_STEPS + 1)
            )
        )
        best_steps = [
            step
            for step, total in enumerate(cumulative_utility)
            if total == max(cumulative_utility)
        ]
        if _CUTOFF_STEPS not in best_steps:
            cutoffs[rule] = best_steps[len(best_steps) // 2] / _CUTOFF_STEPS
    return cutoffs


def certify_leniency(holdout: DataFrame, risk: float, confidence: float) -> DataFrame:
    """Return the lowest `leniency` per `stratum` that passes the binomial test.

    `holdout` has one row per good text, where `needed` is the minimum leniency at which that text is accepted.
    """
    rejection_counts = array(
        *(count_if(col("needed") > leniency) for leniency in range(LENIENCY_STEPS))
    )
    per_stratum = holdout.groupBy("stratum").agg(
        F.count("*").alias("texts"), rejection_counts.alias("rejected")
    )
    strata, n_strata = materialize_with_metric(per_stratum, F.count("*"))
    tests = strata.select(
        "stratum", "texts", posexplode("rejected").alias("leniency", "rejected")
    )
    # Rejections never increase with leniency, so if a test passes, all earlier (more lenient) tests pass too.
    p_value = binomial_cdf(col("rejected"), col("texts"), risk)
    passed = when(
        col("rejected") <= risk * col("texts"),
        p_value <= (1 - confidence) / max(n_strata, 1),
    )
    return (
        tests.filter(passed).groupBy("stratum").agg(F.min("leniency").alias("leniency"))
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `successes` successes, summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc.term
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(acc.total, log_term) + log1p(
            exp(-F.abs(acc.total - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    counts = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(
            counts,
            struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        ).total
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"({numerator}) / greatest({denominator}, 1)")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Candidates are found cheaply by sorting packed (hash, position) integers, then verified by sorting on their text.
    """

    def window_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*window_at(start)).cast("long"), 32) + start

    packed_keys = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda packed: shiftright(packed, 32)
    )
    starts = transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    windows = transform(
        starts,
        lambda pos: struct(struct(*window_at(pos)).alias("words"), pos.alias("start")),
    )
    repeated = _filter_duplicates_by_key(windows, lambda window: window.words)
    covered = transform(
        repeated, lambda window: array(*(window.start + offset for offset in range(3)))
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. `key` must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(sort_array(items), keep_adjacent_duplicates)
