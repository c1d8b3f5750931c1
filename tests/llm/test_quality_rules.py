"""Tests for text statistics against a Python reference, and for the false rejection rate bound on unlabelled texts."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.quality_rules import (
    LENIENCY_STEPS,
    apply_quality_rules,
    binomial_cdf,
    certify_leniency,
)

_BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _reference_base_stats(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_cases_without_labels_fall_back_to_base_rules(spark):
    rows = [
        *make_edge_case_rows(),
        (70, "a b c a b c d"),
        (71, "a a a a"),
        (72, "A b c a b c"),
    ]
    labels_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1), (50L, NULL) AS labels(doc_id, quality)"
    )
    result_df = apply_quality_rules(
        table(spark, rows, ["words", "kept", "stratum", "quality"]), labels_df
    )
    assert Counter(map(tuple, result_df.select(*_BASE_COLUMNS).collect())) == Counter(
        _reference_base_stats(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()
    assert apply_quality_rules(table(spark, []), labels_df.limit(0)).collect() == []


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 10), (3, 200), (40, 1000), (700, 16_000)]
    cases_df = spark.sql(f"SELECT * FROM VALUES {str(cases)[1:-1]} AS cases(k, n)")
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert [
        row[0]
        for row in cases_df.select(binomial_cdf(cases_df.k, cases_df.n, 0.05)).collect()
    ] == pytest.approx(expected)


def test_more_strata_require_more_samples_to_certify(spark):
    # 70 clean texts certify a risk below 5% at significance level 0.05 (0.95^70 = 0.028), but not at level 0.025.
    small_stratum_df = spark.range(70).selectExpr("'few' AS stratum", "0 AS needed")
    large_stratum_df = spark.range(1000).selectExpr(
        "'many' AS stratum",
        "CASE WHEN id < 30 THEN 9 WHEN id < 45 THEN 4 END AS needed",
    )
    assert dict(certify_leniency(small_stratum_df, 0.05, 0.95).collect()) == {"few": 0}
    assert dict(
        certify_leniency(small_stratum_df.union(large_stratum_df), 0.05, 0.95).collect()
    ) == {"many": 4}


def test_thresholds_are_relaxed_for_stratum_prone_to_false_rejections(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        """Generate symbol-heavy but valid code for IDs divisible by 20, junk for IDs ending in 1-6, else clean text."""
        symbol_rate = (
            rng.uniform(0, 0.5)
            if doc_id % 20 == 0
            else rng.uniform(0.2, 0.6) * (doc_id % 10 in range(1, 7))
        )
        return " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in make_random_text(doc_id, 60).split()
        )

    documents_df = table(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(10_000)]
    )
    documents_df = documents_df.withColumn(
        "lang", when(col("doc_id") % 20 == 0, "code")
    )
    labels_df = spark.range(5000).selectExpr(
        "id AS doc_id", "int(id % 10 NOT BETWEEN 1 AND 6) AS quality"
    )
    unlabelled_df = apply_quality_rules(documents_df, labels_df).filter(
        "doc_id >= 5000"
    )
    keep_rates_df = unlabelled_df.groupBy(
        "stratum", expr("doc_id % 10 BETWEEN 1 AND 6")
    ).agg(expr("avg(int(kept))"), F.max("leniency"))
    stats = {
        (stratum, is_junk): (keep_rate, leniency)
        for stratum, is_junk, keep_rate, leniency in keep_rates_df.collect()
    }
    assert stats[None, False] == (1, 0) and stats[None, True][0] < 0.7
    assert (
        stats["code", False][0] >= 0.95 and 0 < stats["code", False][1] < LENIENCY_STEPS
    )


def test_corpus_matches_reference_and_bounds_false_rejections(
    spark, corpus_dir, corpus_texts
):
    rows = queries.judge_quality(spark, corpus_dir).collect()
    assert sorted(row[:7] for row in rows) == [
        _reference_base_stats(*document) for document in corpus_texts.items()
    ]
    quality_labels = dict(
        queries.read_table(spark, corpus_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    certified_rows = [
        row for row in rows if not row.base_failed and row.leniency < LENIENCY_STEPS
    ]
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept) for row in certified_rows
    )
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
