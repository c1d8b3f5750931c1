"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import make_edge_case_rows, make_random_text, table
from tripmart.llm import queries
from tripmart.llm.boosting import BoostedTrees
from tripmart.llm.calibration import Calibration, logistic
from tripmart.llm.personal_data import fit_span_model, detect_pii_spans, redact


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(_extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


_VALIDATORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def _reference_validated_spans(text):
    spans = [
        (match.start(), match.end(), pii_type)
        for pii_type, (pattern, is_valid) in _VALIDATORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[0]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    phrase_factories = (
        lambda: f"write to user{rng.randrange(99)}@example.com",
        lambda: "paid with 4111 1111 1111 1111 and 4012888888881881",
        lambda: f'token = "{rng.getrandbits(160):040x}"',
        lambda: f"reach (555) 555-01{rng.randrange(10, 99)}",
        lambda: "or jo [at] example [dot] org",
        lambda: f"on 20{rng.randrange(10, 30)}-01-15",
        lambda: f"version {rng.randrange(9)}.{rng.randrange(20)} has {rng.randrange(5000)} users",
        lambda: f"order {rng.randrange(10**9, 10**10)}",
        lambda: f"commit {rng.getrandbits(160):040x}",
    )
    return fit_span_model(
        table(
            spark,
            [
                (
                    i,
                    f"{make_random_text(i, 5)} {phrase_factories[i % 9]()} {make_random_text(-i, 5)}",
                )
                for i in range(540)
            ],
        )
    )


def test_validated_spans_match_reference_on_edge_cases_and_fuzzed_text(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a_.-+@ ()é😀\n0",
        "25",
        "256",
        "007",
        "1.2.",
        "b@c.d",
        "4111 1111 1111 1111",
        "+1 555 555 0100",
        "٣",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*fuzzed_texts, "a@b.c_d@e.f", "a@b" + ".c" * 20_000, "1.2.3.4, " * 3000],
            100,
        ),
    ]
    actual = (
        table(spark, rows, ["spans", "span"])
        .select("doc_id", detect_pii_spans(col("text"), model))
        .collect()
    )
    assert Counter(
        (doc_id, tuple(span[:3] for span in spans if span.validated))
        for doc_id, spans in actual
    ) == Counter((doc_id, _reference_validated_spans(text)) for doc_id, text in rows)


def test_model_redacts_pii_missed_by_validators_and_preserves_non_pii_numbers(
    spark, model
):
    cases = {
        "😀 mail a.b@example.com, from 10.0.0.1": "😀 mail [EMAIL], from [IP]",
        "mistyped 4111 1111 1111 1112 here": "mistyped [ACCOUNT] here",
        "password: 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b": "password: [SECRET]",
        "try (555) 555-0199 or al [at] example [dot] net": "try [NUMBER] or [CONTACT]",
        "x 10.0.0.1@example.com y": "x [EMAIL] y",
        "\ufeffé 10.0.0.1" * 20_000: "\ufeffé [IP]" * 20_000,
    }
    non_pii_texts = [
        "on 2031-12-24, 37 of us",
        "version 11.2",
        "order 4830194857",
        f"commit {'ab12' * 10}",
        "",
        None,
    ]
    cases |= {text: text for text in non_pii_texts}
    text_col = col("text")
    redacted_df = table(spark, enumerate(cases)).select(
        text_col, redact(text_col, detect_pii_spans(text_col, model))
    )
    assert dict(redacted_df.collect()) == cases


def test_falls_back_to_validators_without_examples_of_both_classes(spark):
    documents_df = table(spark, [(1, "a@example.com")], ["pattern", "held_out"])
    assert (
        fit_span_model(table(spark, [])) is None
        and fit_span_model(documents_df) is None
    )
    assert (
        documents_df.select(
            redact(documents_df.text, detect_pii_spans(documents_df.text, None))
        ).first()[0]
        == "[EMAIL]"
    )


def test_boosted_trees_learn_xor_and_sql_margins_match_python(spark):
    labels = {pattern: bool(pattern & 1) != bool(pattern & 4) for pattern in range(8)}
    trees = BoostedTrees.fit(
        {
            pattern: (9 + pattern, 0) if is_positive else (0, 30)
            for pattern, is_positive in labels.items()
        }
    )
    margins = [
        row[0]
        for row in spark.range(8).select(trees.margin_column(col("id"))).collect()
    ]
    assert margins == pytest.approx([trees.margin(pattern) for pattern in range(8)])
    assert [margin > 0 for margin in margins] == list(labels.values())


def test_calibration_recovers_true_slope_and_offset():
    positive_counts = {
        margin: round(1e5 * logistic(3 * margin - 1))
        for margin in (-1, -0.5, 0, 0.5, 1)
    }
    calibration = Calibration.fit(
        [(margin, count, 100_000 - count) for margin, count in positive_counts.items()]
    )
    assert (calibration.slope, calibration.offset) == pytest.approx((3, -1), abs=0.01)
    assert Calibration.fit([]) == Calibration()


def test_corpus_matches_reference(spark, corpus_dir, corpus_texts):
    rows = queries.find_personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        text = corpus_texts[row.doc_id]
        expected_spans = [
            f"{pii_type}:{start}:{end}"
            for start, end, pii_type in _reference_validated_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in _VALIDATORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == len(re.findall('(?i)token = "', text))
        assert bool(row.spans) == bool(
            expected_spans or re.search('(?i)token = "|[0-9]{16}', text)
        )
