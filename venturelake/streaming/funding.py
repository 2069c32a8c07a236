"""Incrementally aggregate a stream of funding rounds into totals by quarter and industry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    quarter,
    struct,
    when,
    year,
)
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from venturelake.functions.dates import period_label
from venturelake.functions.numbers import (
    dollar_remainder,
    cents_to_dollars,
    is_positive,
    to_decimal_cents,
)
from venturelake.operators.cleansing import (
    conform_to_schema,
    first_per_key,
    union_by_name,
)
from venturelake.operators.joins import lookup_join, prune_by_id_ranges
from venturelake.plans.cleaned import clean_startups, deduplicate_rounds
from venturelake.runtime import run_concurrently, materialize
from venturelake.schemas import BIGINT, DOUBLE, ROW_ORDER, STRING, columns
from venturelake.sources.store import Transaction, TableStore
from venturelake.streaming.ingest import write_stream

TOTALS_TABLE = "quarterly_funding"
COUNTED_ROUNDS_TABLE = "counted_rounds"

_REQUIRED_COLUMNS = (
    "funding_id",
    ROW_ORDER,
    "startup_id",
    "investor_id",
    "amount_raised",
    "funding_date",
)
_GROUP_KEYS = ("period", "industry")
_COUNTED_ROUNDS_SCHEMA = columns(
    funding_id=BIGINT,
    row_order=BIGINT,
    period=STRING,
    industry=STRING,
    amount_raised=DOUBLE,
)

# Totals are also stored as exact cents, so retracting a superseded round leaves no floating-point error.
_TOTALS_SCHEMA = columns(
    period=STRING,
    industry=STRING,
    deal_count=BIGINT,
    total_funding=DOUBLE,
    cents=DecimalType(38),
    remainder=DOUBLE,
)


def stream_quarterly_funding(
    rounds: DataFrame,
    startups: DataFrame,
    investors: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update deal counts and funding totals by quarter and industry after each micro-batch.

    Rounds are deduplicated by keeping the lowest `row_order` seen so far, and each retained row's contribution
    to the totals is logged. When a row with a lower `row_order` arrives, the logged contribution is retracted and
    the new one applied, so a batch writes only its own rounds and reads only the log ranges near their IDs.
    """
    industry_lookup = materialize(
        clean_startups(startups).select("startup_id", "industry")
    )
    investor_lookup = materialize(
        investors.select("investor_id", lit(True).alias("has_lead")).distinct()
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        contributions = materialize(
            _get_round_contributions(batch_df, industry_lookup, investor_lookup)
        )
        upserts = materialize(
            _get_contribution_upserts(contributions, txn[COUNTED_ROUNDS_TABLE])
        )
        deltas = [
            _to_signed_deltas(upserts, 1),
            _to_signed_deltas(upserts.select("displaced.*"), -1),
        ]
        run_concurrently(
            lambda: txn.replace(
                TOTALS_TABLE, _aggregate_totals([txn[TOTALS_TABLE], *deltas])
            ),
            lambda: txn.append(
                COUNTED_ROUNDS_TABLE, upserts.drop("displaced").orderBy("funding_id")
            ),
        )

    with store.draft() as txn:
        txn.create(TOTALS_TABLE, _TOTALS_SCHEMA)
        txn.create(COUNTED_ROUNDS_TABLE, _COUNTED_ROUNDS_SCHEMA)
    projected_df = rounds.select(
        [name for name in _REQUIRED_COLUMNS if name in rounds.columns]
    )
    return write_stream(
        projected_df, store, TOTALS_TABLE, process_batch, trigger_interval
    )


def _get_round_contributions(
    batch_df: DataFrame, industry_lookup: DataFrame, investor_lookup: DataFrame
) -> DataFrame:
    """Return each round's first row in the batch with its grouping keys. `period` is null for invalid deals."""
    enriched_df = lookup_join(
        deduplicate_rounds(batch_df), industry_lookup, "startup_id", source=batch_df
    )
    if "investor_id" in batch_df.columns:
        enriched_df = lookup_join(
            enriched_df, investor_lookup, "investor_id", source=batch_df
        )
    else:
        # Without an investor_id column, the warehouse load samples an investor for each round, if any exist.
        enriched_df = enriched_df.withColumn(
            "has_lead", lit(not investor_lookup.isEmpty())
        )
    is_valid_deal = is_positive("amount_raised") & isnotnull("date") & col("has_lead")
    period = when(is_valid_deal, period_label(year("date"), quarter("date")))
    return conform_to_schema(
        enriched_df.withColumn("period", period), _COUNTED_ROUNDS_SCHEMA
    )


def _get_contribution_upserts(
    contributions: DataFrame, contribution_log: DataFrame
) -> DataFrame:
    """Return contributions that are new or supersede a logged row, with the superseded row in `displaced`."""
    pruned_log = prune_by_id_ranges(contribution_log, contributions, "funding_id")
    existing_df = first_per_key(
        pruned_log.join(contributions, "funding_id", "left_semi"), ["funding_id"]
    )
    joined_df = contributions.join(
        existing_df.select("funding_id", struct("*").alias("displaced")),
        "funding_id",
        "left",
    )
    return joined_df.filter(
        isnull("displaced") | (col(ROW_ORDER) < col("displaced")[ROW_ORDER])
    )


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.dropna(subset=_GROUP_KEYS).select(
        *_GROUP_KEYS,
        lit(sign).alias("deal_count"),
        (to_decimal_cents("amount_raised") * sign).alias("cents"),
        (dollar_remainder("amount_raised") * sign).alias("remainder"),
    )


def _aggregate_totals(dfs: list[DataFrame]) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("deal_count", "cents", "remainder")
    )
    totals = (
        union_by_name(dfs)
        .groupBy(*_GROUP_KEYS)
        .agg(*sum_exprs)
        .filter(col("deal_count") > 0)
    )
    return conform_to_schema(
        totals.withColumn(
            "total_funding", cents_to_dollars(col("cents"), col("remainder"))
        ),
        _TOTALS_SCHEMA,
    )
