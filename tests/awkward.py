"""Generate small input tables covering the edge cases the schemas allow. All names and addresses are synthetic.

IDs are sparse, negative or wider than 53 bits, with duplicates where allowed. Foreign keys are skewed: one startup
and one investor account for a third of the references. Any optional value can be null, any double can be NaN or
infinite, and any foreign key can be orphaned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random

from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from venturelake.plans.updates import PAYLOAD_COLUMNS
from venturelake.schemas import INPUT_SCHEMAS, ROW_ORDER

EDGE_CASE_STRINGS = [
    "Acme",
    "acme",
    " Acme\t",
    "\u00a0Bolt Labs\u3000\n",
    "Bolt Labs",
    'The "Best", Inc.',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\r\nreturn\r",
    "Zoë \U0001f680",
    "Zoë \uffee",
    "# no comment",
    "null",
    "NaN",
    " ",
    "",
    "long " * 1_000,
]

_INVALID_DATES = [
    "2025-02-30",
    "2024-13-01",
    "31/12/2024",
    "2024-1-5",
    " 2024-01-05",
    "2024",
    "soon",
    "",
]
_DATE_SUFFIXES = ["", "", "", " 23:59:59", "T08:00:00", " or so"]
_FETCH_TIMES = [
    "2025-07-10 09:30:00",
    "2025-07-10T09:30:01.750",
    "2025-03-09 02:30:00",
    "2025-07-10 24:00:00",
    "2025-02-30 09:30:00",
    "2025-07-10",
    "",
]
_INDUSTRIES = [
    "AI/ML",
    "AI/ML",
    "FinTech",
    "fintech",
    "FinTech ",
    "SaaS",
    "EdTech",
    "Éco",
    "\uff21",
    "\U0001f680",
    "",
]
_STAGES = [
    "Pre-Seed",
    "Seed",
    "Series A",
    "Series B",
    "Series C",
    "Growth",
    "growth",
    "Bridge",
]
_AMOUNTS = [
    0.0,
    -5.0,
    0.125,
    100_000.0,
    2e6,
    2.5e6,
    2.5e6,
    5e6,
    1e7,
    1_234_567.89,
    35_003_914.99,
    1e8,
]
_FACTORS = [0.0, 0.95, 1.005, 1.015, 1.1, 1.1, 1.2, 1.2, -1.0, 1e9]

_VALUES_BY_COLUMN = {
    "industry": _INDUSTRIES,
    "investment_focus": _INDUSTRIES,
    "stage": _STAGES,
    "round_type": _STAGES,
    "amount_raised": _AMOUNTS,
    "revenue_factor": _FACTORS,
    "customer_factor": _FACTORS,
    "burn_factor": _FACTORS,
    "fetch_date": _FETCH_TIMES,
    "exit_status": ["Active", "Failed", "Exited-IPO", "Exited-Acquisition", "active"],
    "quarter": ["Q1 2024", "Q4 2024", "Q3 2025", "Q4 2025", "q3 2025"],
    "market_cap": [0, 5_000_000, 1_005_000_000, 3_967_007_326_208, 2**62 + 1],
    "volume": [0, 7, 2**31, 2**53 + 1],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    rng = generator.random
    generate_ids = generator.ids
    tickers = ["^IDX", "^idx", "AAA", "AAA ", "aaa", "B,B", "\uff3a", "\U0001d419"]
    tables = {
        "startups": generator.rows("startups", generator.repeated(generator.startups)),
        "investors": generator.rows(
            "investors", generator.repeated(generator.investors)
        ),
        "funding_rounds": generator.rows(
            "funding_rounds", generator.repeated(generate_ids(400))
        ),
        "revenue_metrics": generator.rows("revenue_metrics", generate_ids(200)),
        "portfolio_companies": generator.rows("portfolio_companies", generate_ids(90)),
        "market_trends": generator.rows("market_trends", generate_ids(25)),
        "accelerators": generator.rows(
            "accelerators",
            generator.repeated(["ACC0001", "acc0001", "ACC0001 ", "ACC10000", ""]),
        ),
        "economic_indicators": generator.rows(
            "economic_indicators", ["IND9998", "IND02", "INDX", "IND\uff177777"] * 12
        ),
        "competitors": generator.rows(
            "competitors",
            ["COMP000009", "COMP999998", f"COMP{10**18}", "comp9", ""] * 12,
        ),
        "live_market_data": generator.rows(
            "live_market_data", generator.repeated(tickers)
        ),
        "price_bars": generator.rows("price_bars", tickers * 25 + ["GONE", "LONE"]),
        "source_updates": generator.rows("source_updates", generate_ids(300)),
    }
    for table, name_column in (
        ("startups", "company_name"),
        ("investors", "investor_name"),
    ):
        for row in tables[table]:
            row[name_column] = rng.choice(EDGE_CASE_STRINGS)
    tables["economic_indicators"][0]["date"] = "2025-08-01 00:00:00"

    latest_ts = datetime(2025, 3, 31, 16, 0, 0, 250_000)
    hour_offsets = [
        *rng.sample(range(1, 2_000), len(tables["price_bars"]) - 2),
        31 * 24,
        0,
    ]
    for bar, hours in zip(tables["price_bars"], hour_offsets):
        bar["ts"] = latest_ts - timedelta(hours=hours)
    for update in tables["source_updates"]:
        update["submitted_at"] = datetime(2025, 7, 11) + timedelta(
            hours=rng.randrange(5_000)
        )
        update["target_table"] = rng.choice(
            [*PAYLOAD_COLUMNS, "revenue_metrics", "portfolio_companies", "Startups"]
        )

    for table in ("economic_indicators", "competitors", "price_bars", "source_updates"):
        tables[table] += rng.choices(tables[table], k=len(tables[table]) // 5)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.startups, self.investors = self.ids(60), self.ids(30)

    def ids(self, count: int) -> list[int]:
        bases = [0, 0, -(2**40), 2**31, 2**53, 2**62]
        return [
            self.random.choice(bases) + offset
            for offset in self.random.sample(range(-9, count * 3), count)
        ]

    def repeated(self, ids: Sequence) -> list:
        return [
            *ids,
            *self.random.choices(ids, k=len(ids) // 3),
            *[ids[-1]] * (2 * len(ids) // 3),
        ]

    def rows(self, table: str, ids: Sequence) -> list[dict]:
        schema = INPUT_SCHEMAS[table]
        return [
            self._record(schema) | {schema.names[0]: key, ROW_ORDER: row_order}
            for key, row_order in zip(ids, self.ids(len(ids)))
        ]

    def _record(self, schema: StructType) -> dict:
        return {
            field.name: None if self.random.random() < 0.08 else self._value(field)
            for field in schema
        }

    def _value(self, field: StructField) -> object:
        rng = self.random
        if field.name in _VALUES_BY_COLUMN:
            return rng.choice(
                _VALUES_BY_COLUMN[field.name]
                + [math.nan] * isinstance(field.dataType, DoubleType)
            )
        if field.name in ("startup_id", "investor_id"):
            parent_ids = self.startups if field.name == "startup_id" else self.investors
            return rng.choices(
                [parent_ids[0], rng.choice(parent_ids), 987_654], [33, 60, 7]
            )[0]
        if field.name.endswith("date"):
            day = datetime(2023, 11, 1) + timedelta(days=rng.randrange(0, 600, 12))
            return (
                rng.choice(_INVALID_DATES)
                if rng.random() < 0.12
                else f"{day:%F}{rng.choice(_DATE_SUFFIXES)}"
            )
        match field.dataType:
            case StructType():
                return self._record(field.dataType)
            case DoubleType():
                edge_value = rng.choice(
                    [0.0, -2.5, 1.015, 100.0, math.nan, math.inf, -math.inf]
                )
                return (
                    edge_value
                    if rng.random() < 0.25
                    else round(10 ** rng.uniform(0, 8), 2)
                )
            case IntegralType():
                return rng.choice([-1, 0, 1, 3, 12, 250, 2**31 - 1])
            case StringType():
                return rng.choice(EDGE_CASE_STRINGS)
        return None
