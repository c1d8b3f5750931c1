"""PII detection and redaction. Texts are processed row by row in Spark SQL only and are never shuffled.

High-recall regexes generate candidate spans, which may overlap. Candidates that pass a validator, such as a card number
checksum, are always treated as PII. Boosted trees classify the rest by format and context, which catches mistyped card
numbers, credentials and local phone numbers without flagging dates and version numbers.

The trees are weakly supervised and need no manual labels. They are trained on the corpus candidates that simple rules
can label. Validator results are not used as features, so the model generalises to spans on which the rules abstain.
"""

from codecs import BOM_UTF32_BE
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    count_if,
    create_map,
    decode,
    element_at,
    encode,
    exp,
    explode_outer,
    forall,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from tripmart.llm.boosting import BoostedTrees
from tripmart.llm.calibration import Calibration
from tripmart.llm.expressions import let, prefix_scan

VALIDATED_KINDS = ("email", "ip", "card", "phone")

# Calibrated probability above which an unvalidated span is redacted, by kind. Missing a credential costs more than a
# false positive, while missing a bare number costs less.
THRESHOLDS = {
    "secret": 0.3,
    "account": 0.5,
    "address": 0.5,
    "contact": 0.5,
    "number": 0.7,
}

_CONTEXT_CHARS = 32

# Keywords just before a span that indicate a credential, a personal number or a non-personal number.
_SECRET_CONTEXT_PATTERN = r"(?i)(token|secret|password|passwd|key|bearer|auth)\W{1,6}\z"
_PERSONAL_CONTEXT_PATTERN = (
    r"(?i)\b(phone|tel|mobile|call|fax|card|account|iban|ssn|passport)\b\D{0,16}\z"
)
_NON_PERSONAL_CONTEXT_PATTERN = r"(?i)\b(version|order|invoice|isbn|doi|page|commit|sha|checksum|total|price)\b\D{0,10}\z"

_DATE_OR_DECIMAL_PATTERN = r"^(\d{4}[-/.]\d\d[-/.]\d\d|\d\d?[-/.]\d\d?[-/.]\d{4})\b|^(\d+\.\d+|(19|20)\d\d ?- ?(19|20)\d\d)$"
_LOCAL_NUMBER_PATTERN = r"^(\(\d{3}\) ?\d{3}|\d{3}[-.]\d{2,3})[-.]\d{4}$"
_BRACKETED_AT_PATTERN = r"(?i)[\[(]at[\])]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    """Check for 14 to 19 digits that pass the Luhn checksum, which doubles every second digit from the right."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(14, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost non-overlapping matches are candidates. `sign` is a prefilter regex the text must match."""

    kind: str
    sign: str
    pattern: str
    validated_kind: str | None = None
    validator: Callable[[Column], Column] = lambda _: lit(False)


# The possessive quantifiers and lookbehinds do not change what matches. They stop Java's regex engine from recursing
# once per digit and from retrying a long word at each of its letters.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "contact",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "email",
        lambda _: lit(True),
    ),
    CandidateGenerator(
        "address",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "ip",
        _is_ip_address,
    ),
    CandidateGenerator(
        "account", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", "card", _is_card_number
    ),
    CandidateGenerator(
        "contact", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone", _is_phone_number
    ),
    CandidateGenerator(
        "number",
        "[0-9]",
        r"(?:\+|\((?=[0-9]{2,4}\)))?[0-9](?:[\x20().:/-]{0,2}+[0-9])*+",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{12,}+={0,2}",
    ),
    CandidateGenerator(
        "contact",
        r"[\[(][aA][tT][\])]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, with a linear calibration of their scores."""

    trees: BoostedTrees
    calibration: Calibration

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that the candidate is PII."""
        margin = let(_encode_features(candidate), self.trees.margin_column)
        return 1 / (1 + exp(-self.calibration.log_odds(margin)))


def fit_span_model(documents: DataFrame) -> SpanModel | None:
    """Train on the candidates from three quarters of the texts and calibrate on the held-out quarter.

    Candidates are not sampled, but only aggregated counts per feature pattern are collected to the driver. Returns None
    unless the training split has both positive and negative examples.
    """
    is_holdout = (pmod(xxhash64("text"), 4) == 0).alias("held_out")
    spans = documents.select(
        is_holdout, explode_outer(find_candidate_spans(col("text"))).alias("span")
    )
    labelled = spans.select(
        "held_out",
        _encode_features(spans.span).alias("pattern"),
        _weak_label(spans.span).alias("personal"),
    )
    counts = labelled.groupBy("held_out", "pattern").agg(
        count_if("personal"), count_if(~col("personal"))
    )
    rows = sorted(row for row in counts.collect() if any(row[2:]))
    training = {
        pattern: (n_pos, n_neg)
        for held_out, pattern, n_pos, n_neg in rows
        if not held_out
    }
    if not (
        any(n_pos for n_pos, _ in training.values())
        and any(n_neg for _, n_neg in training.values())
    ):
        return None
    trees = BoostedTrees.fit(training)
    holdout = [
        (trees.margin(pattern), n_pos, n_neg)
        for held_out, pattern, n_pos, n_neg in rows
        if held_out
    ]
    return SpanModel(trees, Calibration.fit(holdout))


def detect_pii_spans(
    text: Column, model: SpanModel | None, thresholds: Mapping[str, float] = THRESHOLDS
) -> Column:
    """Return `(start, end, kind, validated)` for each PII span, with zero-based, end-exclusive code point offsets.

    Validated spans are always included, even if they overlap. If a model is given, it adds the spans whose probability
    exceeds the threshold for their kind, unless they are nested in another span. Spans are sorted by start, then by
    generator order. A null or empty text has no spans. The result depends only on the text, not on ids, duplicate rows
    or other columns, and matching time is linear in the text length.
    """
    threshold_by_kind = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )

    def is_pii(span: Column) -> Column:
        return (
            span.validated | (model.probability(span) > threshold_by_kind[span.kind])
            if model
            else span.validated
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: s.validated | (s.end > max_ends[i])
            ),
        )

    accepted = F.filter(find_candidate_spans(text), is_pii)
    retained = let(
        _sort_spans_by(
            accepted, lambda span: (span.start, -span.end, ~span.validated, span.rank)
        ),
        drop_nested_spans,
    )
    ordered = _sort_spans_by(retained, lambda span: (span.start, span.rank))
    return transform(
        ordered, lambda span: span.dropFields("rank", "value", "before", "after")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from `detect_pii_spans` with `[KIND]`. Overlapping spans share a placeholder; null stays null."""

    def replace_spans(
        pii_spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_slice = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), utf32_slice), "UTF-32")

        def prefix_and_placeholder(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        return concat(
            array_join(transform(pii_spans, prefix_and_placeholder), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    def replace_spans_if_any(pii_spans: Column) -> Column:
        # UTF-32 is fixed-width. In UTF-8, locating each span would require a scan from the start of the text.
        precomputed = struct(
            _running_max_end(pii_spans).alias("reach"),
            encode(text, "UTF-32").alias("wide"),
        )
        return when(
            size(pii_spans) > 0,
            let(
                precomputed,
                lambda fields: replace_spans(pii_spans, fields.reach, fields.wide),
            ),
        ).otherwise(text)

    return let(spans, replace_spans_if_any)


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all generators, each with its `value` and the context `before` and `after` it."""
    spans_by_prefilter = defaultdict(list)
    for rank, generator in enumerate(CANDIDATE_GENERATORS):
        spans_by_prefilter[generator.sign].append(_find_matches(text, generator, rank))
    candidates = [
        when(text.rlike(prefilter), concat(*spans)).otherwise(array())
        for prefilter, spans in spans_by_prefilter.items()
    ]
    return concat(*candidates)


def _find_matches(text: Column, generator: CandidateGenerator, rank: int) -> Column:
    """Return one generator's spans. Spark reports no match offsets, so they are prefix sums of match and gap lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column, validated: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                when(validated, lit(generator.validated_kind))
                .otherwise(generator.kind)
                .alias("kind"),
                validated.alias("validated"),
                lit(rank).alias("rank"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: let(
                generator.validator(values[i]),
                lambda is_valid: build_span(end, i, is_valid),
            ),
        )

    def build_spans_if_any(values: Column) -> Column:
        spans = let(
            split(text, generator.pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_any)


def _encode_features(span: Column) -> Column:
    """Encode a candidate's format and context features as an integer bitmask."""
    format_patterns = (
        "[A-Za-z]",
        f"@|{_BRACKETED_AT_PATTERN}",
        r"^[+(]",
        r"\.",
        r"[\x20-]",
        "[:/]",
        _DATE_OR_DECIMAL_PATTERN,
    )
    context_patterns = (
        _SECRET_CONTEXT_PATTERN,
        _PERSONAL_CONTEXT_PATTERN,
        _NON_PERSONAL_CONTEXT_PATTERN,
    )
    bits = [
        *(
            length(_extract_digits(span.value)) >= min_digits
            for min_digits in (4, 7, 9, 13, 20)
        ),
        *(length(span.value) >= min_length for min_length in (7, 12, 32)),
        *(span.value.rlike(pattern) for pattern in format_patterns),
        *(span.before.rlike(pattern) for pattern in context_patterns),
        _is_part_of_word(span),
    ]
    return sum(bit.cast("int") * (1 << position) for position, bit in enumerate(bits))


def _weak_label(span: Column) -> Column:
    """Label a candidate by rule: true if it is clearly PII, false if it clearly is not, and null to abstain."""
    has_letters = span.value.rlike("[A-Za-z]")
    too_short = ~has_letters & (length(_extract_digits(span.value)) < 7)
    matches_non_pii_pattern = span.value.rlike(
        _DATE_OR_DECIMAL_PATTERN
    ) | span.before.rlike(_NON_PERSONAL_CONTEXT_PATTERN)
    is_non_pii = too_short | _is_part_of_word(span) | matches_non_pii_pattern
    has_pii_context = span.before.rlike(_SECRET_CONTEXT_PATTERN) | span.before.rlike(
        _PERSONAL_CONTEXT_PATTERN
    )
    has_pii_format = span.value.rlike(_LOCAL_NUMBER_PATTERN) | span.value.rlike(
        _BRACKETED_AT_PATTERN
    )
    return (
        when(span.validated, True)
        .when(is_non_pii, False)
        .when(has_pii_context | has_pii_format, True)
    )


def _is_part_of_word(span: Column) -> Column:
    return span.before.rlike(r"[A-Za-z]\z") | span.after.rlike("^[A-Za-z]")


def _running_max_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans, followed by the overall maximum."""
    return array_prepend(prefix_scan(spans.end, lambda a, b: greatest(a, b)), 0)


def _sort_spans_by(
    spans: Column, key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*key(span), span.alias("span")))
    ).span
