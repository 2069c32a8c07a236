"""Unit tests for the date, numeric, measure and text column expressions."""

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.support import settings
from venturelake.functions import dates, measures, numbers, text
from venturelake.runtime import create_small_dataframe

A, B = "a", "b"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a helper that evaluates an expression over input rows, with ANSI mode on and off."""

    def evaluate_expression(expression, schema, *inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in create_small_dataframe(spark, schema, rows)
            .select(expression)
            .collect()
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_date_reads_iso_date_prefix(evaluate):
    values = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00+14:00",
        "2024-02-299",
    ]
    assert evaluate(dates.parse_date(A), "a string", *values) == [date(2024, 2, 29)] * 4


def test_parse_date_returns_null_for_invalid_input(evaluate):
    values = [
        "2025-02-29",
        "2024-1-5",
        "2024-01-5 ",
        "2024",
        " 2024-01-05",
        "05/01/2024",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(dates.parse_date(A), "a string", *values) == [None] * len(values)


def test_parse_timestamp_uses_second_precision_and_accepts_dst_gap(evaluate):
    values = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.999Z",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30",
        "2025-03-09",
    ]
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    assert evaluate(dates.parse_timestamp(A), "a string", *values) == [
        dst_gap_ts,
        dst_gap_ts,
        None,
        None,
        None,
    ]


def test_calendar_attributes_at_year_boundary(evaluate):
    attributes = dates.calendar_attributes(col(A))
    struct_col = struct(
        *(
            attributes[name]
            for name in ("day_of_week", "is_weekend", "week_of_year", "is_quarter_end")
        )
    )
    assert evaluate(
        struct_col, "a date", date(2024, 12, 29), date(2024, 12, 30), date(2024, 12, 31)
    ) == [
        ("Sunday", True, 52, False),
        ("Monday", False, 1, False),
        ("Tuesday", False, 1, True),
    ]


def test_quarter_labels(evaluate):
    assert evaluate(dates.period_label(A, B), "a int, b int", (2024, 1)) == ["2024-Q1"]
    assert evaluate(dates.trend_label(A, B), "a int, b int", (2024, 1)) == ["Q1 2024"]


def test_round_even_matches_numpy(evaluate):
    rng = Random(1)
    values = [
        0.125,
        1.015,
        2.665,
        2.675,
        *(rng.randrange(-(10**6), 10**6) / 200 for _ in range(2_000)),
    ]
    assert (
        evaluate(numbers.round_even(col(A), 2), "a double", *values)
        == np.round(values, 2).tolist()
    )


def test_is_positive_requires_finite_value_above_zero(evaluate):
    values = [0.01, 0.0, -1.0, None, math.nan, math.inf]
    assert evaluate(numbers.is_positive(A), "a double", *values) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_to_count_truncates_toward_zero_and_returns_null_on_overflow(evaluate):
    values = [2.9, -2.9, 2**31 - 0.5, 2.0**31, math.nan]
    assert evaluate(numbers.to_count(col(A)), "a double", *values) == [
        2,
        -2,
        2**31 - 1,
        None,
        None,
    ]


def test_sum_money_avoids_floating_point_error(evaluate):
    assert evaluate(numbers.sum_money(A), "a double", *[0.1] * 10) == [1.0]
    assert evaluate(numbers.sum_money(A), "a double", None) == [0.0]


def test_sum_money_preserves_large_amounts_and_fractional_cents(evaluate):
    assert evaluate(numbers.sum_money(A), "a double", 1e300, 1e300) == [2e300]
    assert evaluate(numbers.sum_money(A), "a double", 0.001, 0.002) == [
        pytest.approx(0.003)
    ]


def test_correlation_is_null_for_constant_column(evaluate):
    correlation = numbers.correlation(A, B)
    assert evaluate(
        correlation, "a double, b double", (1.0, 6.0), (2.0, 4.0), (3.0, 2.0)
    ) == [pytest.approx(-1)]
    assert evaluate(
        correlation, "a double, b double", (0.1, 6.0), (0.1, 4.0), (0.1, 2.0)
    ) == [None]


@pytest.mark.parametrize(
    ("measure", "cases"),
    [
        (
            measures.valuation_multiple,
            {(1e7, 3e6): 3.33, (None, 3e6): None, (1e308, 1e-9): None},
        ),
        (measures.ltv_cac_ratio, {(1000.0, 300.0): 3.33, (1000.0, 0.0): None}),
        (
            measures.runway_months,
            {(5e4, 2e5): 3.0, (None, 100.0): 0.0, (100.0, 0.0): None},
        ),
        (
            measures.percent_change,
            {(100.0, 110.0): 10.0, (0.0, 5.0): None, (None, 5.0): None},
        ),
        (measures.average_deal_size, {(100.0, 3.0): 33.33, (100.0, 0.0): None}),
    ],
)
def test_measures_are_rounded_and_null_where_undefined(evaluate, measure, cases):
    assert evaluate(measure(col(A), col(B)), "a double, b double", *cases) == list(
        cases.values()
    )


def test_market_cap_in_billions(evaluate):
    billions = measures.market_cap_billions(col(A))
    assert evaluate(billions, "a bigint", 3_967_007_326_208, 0, None) == [
        3967.01,
        0.0,
        None,
    ]


def test_success_label_requires_late_stage_and_over_five_million_raised(evaluate):
    cases = {
        ("Growth", 5_000_000.01): 1,
        ("Growth", 5e6): 0,
        ("growth", 9e6): 0,
        ("Seed", 9e6): 0,
        (None, 9e6): 0,
    }
    assert evaluate(
        measures.success_label(col(A), col(B)), "a string, b double", *cases
    ) == list(cases.values())


def test_strip_text_trims_unicode_whitespace(evaluate):
    names = [
        "\t\n\N{NO-BREAK SPACE} Acme  Labs\N{IDEOGRAPHIC SPACE}\r",
        " \N{EM SPACE}",
        None,
    ]
    assert evaluate(text.strip_text(A), "a string", *names) == ["Acme  Labs", "", None]


def test_prefixed_id_zero_pads_without_truncating(evaluate):
    assert evaluate(text.prefixed_id("IND", A, 4), "a bigint", 7, 12_345) == [
        "IND0007",
        "IND12345",
    ]


def test_id_number_parses_only_well_formed_ids(evaluate):
    ids = [
        "IND0042",
        f"IND{10**17}",
        f"IND{10**18}",
        "IND42\n",
        "ind42",
        "XIND42",
        "IND",
    ]
    assert evaluate(text.id_number("IND", A), "a string", *ids) == [
        42,
        10**17,
        None,
        None,
        None,
        None,
        None,
    ]
