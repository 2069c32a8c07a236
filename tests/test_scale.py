"""Scalability tests covering query plans, data skew and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullifzero, spark_partition_id, when

from tests.support import collect_sorted_rows, settings
from venturelake.operators.cleansing import first_per_key
from venturelake.operators.joins import lookup_join
from venturelake.operators.numbering import with_row_number, with_group_row_number
from venturelake.operators.preparation import fit_category_codes, label_encode
from venturelake.plans.updates import extract_updates
from venturelake.queries import analyses, dashboard, features, market, warehouse
from venturelake.sources.catalog import Sources

NUM_ROWS = 300_000


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def large_cluster(spark):
    """Disable auto-broadcast so small tables are planned like large ones, and AQE so it cannot mask skew."""
    conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(NUM_ROWS, numPartitions=16).select(
        col("id").alias("row_order"), key.alias("key")
    )


def largest_task_share(df):
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    sizes = [row["size"] for row in partition_stats.collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


class TestPlans:
    @pytest.mark.parametrize(
        "query",
        [
            analyses.funding_economy_correlation,
            analyses.industry_revenue_trend,
            analyses.market_trend_coverage,
            analyses.stage_band_check,
            analyses.startup_scorecard,
            dashboard.funding_by_business_model,
            dashboard.funding_kpis,
            features.investor_features_scaled,
            market.market_volatility,
            warehouse.revenue_star,
        ],
        ids=lambda query: query.__name__,
    )
    def test_reports_avoid_forced_broadcasts_and_python_udfs(
        self, spark, small_sample, large_cluster, plan_of, query
    ):
        assert not re.findall(
            "Broadcast|Cartesian|Python|Arrow|Pandas",
            plan_of(query(spark, small_sample)),
        )

    def test_scans_prune_unused_columns(self, spark, small_sample, plan_of):
        assert set(
            re.findall(
                r"ReadSchema: struct<(.*)>",
                plan_of(dashboard.top_industries(spark, small_sample)),
            )
        ) == {
            "funding_id:bigint,startup_id:bigint,amount_raised:double,funding_date:string,investor_id:bigint,"
            "row_order:bigint",
            "startup_id:bigint,industry:string,row_order:bigint",
            "investor_id:bigint,row_order:bigint",
        }

    def test_feed_scan_pushes_down_filter_and_prunes_columns(
        self, spark, small_sample, plan_of
    ):
        plan = plan_of(
            extract_updates(Sources(spark, small_sample)["source_updates"], "investors")
        )
        assert "EqualTo(target_table,investors)" in plan and "new_startup" not in plan

    def test_price_snapshot_pushes_down_timestamp_filter(
        self, spark, small_sample, plan_of
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThan\(ts,",
            plan_of(market.price_snapshot(spark, small_sample)),
        )

    def test_rows_are_partially_deduplicated_before_shuffle(
        self, spark, small_sample, plan_of
    ):
        assert "row_number(), 1, Partial" in plan_of(
            analyses.latest_startup_metrics(spark, small_sample)
        )
        assert (
            plan_of(warehouse.funding_star(spark, small_sample)).count(
                "row_number(), 1, Partial"
            )
            == 3
        )

    def test_lookup_join_with_small_input_avoids_shuffling_large_table(
        self, spark, plan_of
    ):
        small_df = spark.range(-1, 2).toDF("key")
        joined_df = lookup_join(
            small_df, spark.range(10**7).select(col("id").alias("key"), "id"), "key"
        )
        assert "BroadcastHashJoin LeftSemi" in plan_of(joined_df)
        assert collect_sorted_rows(joined_df) == [(-1, None), (0, 0), (1, 1)]


@pytest.mark.usefixtures("large_cluster")
class TestHotKey:
    def test_lookup_join_avoids_skew_of_plain_join(self, skewed):
        lookup_df = first_per_key(skewed, ["key"]).withColumnRenamed(
            "row_order", "first_row"
        )
        assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
        assert largest_task_share(lookup_join(skewed, lookup_df, "key")) < 0.1

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
    def test_lookup_join_matches_plain_join(self, spark, skewed, how):
        lookup_df = spark.range(0, 5_000, 2).select(
            col("id").alias("key"), (col("id") + 1).alias("value")
        )
        assert collect_sorted_rows(
            lookup_join(skewed, lookup_df, "key", how)
        ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))

    def test_lookup_join_avoids_null_key_skew(self, spark, skewed):
        df = skewed.withColumn("key", nullifzero("key"))
        assert (
            largest_task_share(lookup_join(df, spark.range(5_000).toDF("key"), "key"))
            < 0.1
        )

    def test_label_encoding_avoids_skew(self, skewed):
        df = skewed.withColumn("key", col("key").cast("string"))
        assert (
            largest_task_share(
                label_encode(df, fit_category_codes(df, ["key"]), {"key": "code"})
            )
            < 0.1
        )

    def test_row_numbering_avoids_skew(self, skewed):
        assert largest_task_share(with_row_number(skewed, "number", "row_order")) < 0.2
        assert (
            largest_task_share(
                with_group_row_number(skewed, "number", "key", "row_order")
            )
            < 0.2
        )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_row_numbers_are_deterministic_across_task_retries(spark, large_cluster, kind):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Lost on purpose")

    keys_df = spark.range(0, 200_000, 50, 4).select(col("id").cast(kind))
    numbered_df = with_row_number(
        keys_df.mapInArrow(fail_first_attempt, keys_df.schema), "number", "id"
    )
    expected = [
        (key, row_number)
        for row_number, (key,) in enumerate(collect_sorted_rows(keys_df), start=1)
    ]
    assert (
        collect_sorted_rows(
            numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema)
        )
        == expected
    )
