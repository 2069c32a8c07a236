"""Test PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import (
    make_documents_df,
    plan_uses_python,
    add_placeholder_columns,
    words,
)
from tests.support import collect_sorted_rows
from venturelake.llm.boosting import BoostingConfig
from venturelake.llm.pii import find_personal_data, fit_detector, redact
from venturelake.runtime import create_small_dataframe

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
AMBIGUOUS_CONTEXT = "call about"


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def certain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_labelled_sentences(seed, count):
    """Yield (text, spans) examples with 10-digit numbers whose PII type depends only on context.

    About a third of the numbers in an ambiguous context are labelled as phone numbers.
    """
    rng = random.Random(seed)
    for _ in range(count):
        ambiguous_kind = rng.choice(["local_phone", None, None])
        context, kind = rng.choice(
            [
                ("call", "local_phone"),
                ("account", "account"),
                ("order", None),
                (AMBIGUOUS_CONTEXT, ambiguous_kind),
            ]
        )
        prefix = f"{' '.join(words(rng, 3))} {context} "
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix) + 10}]
            if kind
            else []
        )
        yield f"{prefix}{rng.randrange(10**9, 10**10)} {words(rng, 1)[0]}", spans


def collect_spans(spark, texts, detector):
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts)), detector)
    assert not plan_uses_python(spans_df)
    return [
        [tuple(span)[:3] for span in spans]
        for _, spans in collect_sorted_rows(spans_df, "doc_id", "spans")
    ]


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_detector(create_small_dataframe(spark, EXAMPLES_SCHEMA))


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        create_small_dataframe(
            spark, EXAMPLES_SCHEMA, [*generate_labelled_sentences(1, 800), (None, None)]
        ),
        boosting=BoostingConfig(trees=4),
    )


def test_rule_based_spans_match_reference_regexes(spark, untaught):
    rng = random.Random(2)
    fragments = [
        *"@@...--  +(🙂é\n",
        "a",
        "b.c",
        "x_y",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "+1 555",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3_000)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000000000001.1.1.1 99999999999.1.1.1"]
    texts += ["+30569309025904", "1.2.3.4@a.b"]
    expected = list(map(certain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert collect_spans(spark, texts, untaught) == expected


def test_long_repetitive_texts_and_many_spans(spark, untaught):
    texts = [
        "a" * 300_000 + " @ a@b.c",
        "1 " * 100_000,
        "1" * 200_000,
        "a@" + "b." * 50_000 + "c",
        "1.2.3.4, " * 3_000,
    ]
    assert collect_spans(spark, texts, untaught) == [
        [("email", 300_003, 300_008)],
        [],
        [],
        [("email", 0, 100_003)],
        [("ip", 9 * i, 9 * i + 7) for i in range(3_000)],
    ]


def test_classifies_held_out_spans_by_context(spark, detector):
    unambiguous_examples = [
        (text, spans)
        for text, spans in generate_labelled_sentences(3, 300)
        if AMBIGUOUS_CONTEXT not in text
    ]
    actual = collect_spans(spark, [text for text, _ in unambiguous_examples], detector)
    assert actual == [
        [tuple(span.values()) for span in spans] for _, spans in unambiguous_examples
    ]


def test_lower_probability_threshold_detects_ambiguous_spans(spark, detector):
    examples_df = create_small_dataframe(
        spark, EXAMPLES_SCHEMA, generate_labelled_sentences(1, 800)
    )
    texts = [f"{AMBIGUOUS_CONTEXT} 5550001234", "order 5550001234"]
    low_threshold_detector = fit_detector(
        examples_df, least_probability=0.1, boosting=BoostingConfig(trees=4)
    )
    assert collect_spans(spark, texts, detector) == [[], []]
    assert collect_spans(spark, texts, low_threshold_detector) == [
        [("local_phone", 11, 21)],
        [],
    ]


def test_redaction_with_edge_case_rows_and_column_name_collisions(spark, detector):
    text = (
        "\ufeff🙂 é a@b.org, call 5550001234; 1.2.3.4@a.b account 4111111111111111 end"
    )
    rows = [
        (1, text),
        (2, None),
        (3, ""),
        (4, "a@b.c"),
        (4, "a@b.c"),
        (None, "order 5550001234"),
    ]
    redacted_df = redact(
        add_placeholder_columns(
            make_documents_df(spark, rows), "candidates", "spans", "c"
        ),
        detector,
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "candidates") == [
        (
            1,
            "\ufeff🙂 é [EMAIL], call [LOCAL_PHONE]; [EMAIL] account [CARD] end",
            "candidates",
        ),
        (2, None, "candidates"),
        (3, "", "candidates"),
        (4, "[EMAIL]", "candidates"),
        (4, "[EMAIL]", "candidates"),
        (None, "order 5550001234", "candidates"),
    ]


def test_empty_table(spark, detector):
    assert collect_spans(spark, [], detector) == []
