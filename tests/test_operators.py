"""Tests for the generic DataFrame operators, checked against plain Python reference results."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from tests.support import assert_same_rows, collect_sorted_rows, settings
from venturelake.functions.arrays import scan_array
from venturelake.operators import (
    cleansing,
    joins,
    numbering,
    preparation,
    quantiles,
    ranking,
)
from venturelake.runtime import create_small_dataframe

SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.fixture
def table(spark):
    """Yield a multi-partition DataFrame factory, and prevent AQE from coalescing small shuffle partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield lambda schema, rows: create_small_dataframe(
            spark, schema, rows
        ).repartition(3)


class TestCleansing:
    def test_first_per_key_keeps_entire_row_including_nulls(self, table):
        df = table(
            "id int, name string, row_order int",
            [(1, "late", 9), (1, None, 2), (2, "only", 5)],
        )
        assert collect_sorted_rows(cleansing.first_per_key(df, ["id"])) == [
            (1, None, 2),
            (2, "only", 5),
        ]

    def test_latest_per_key_orders_by_multiple_columns(self, table):
        df = table("id int, day int, filed int", [(1, 5, 1), (1, 5, 2), (1, 4, 3)])
        assert collect_sorted_rows(
            cleansing.latest_per_key(df, ["id"], "day", "filed")
        ) == [(1, 5, 2)]

    def test_nan_and_infinities_become_null(self, table):
        df = table("value double", [(1.5,), (math.nan,), (math.inf,), (-math.inf,)])
        assert collect_sorted_rows(cleansing.nullify_non_finite(df)) == [
            (1.5,),
            (None,),
            (None,),
            (None,),
        ]

    def test_union_by_name_fills_missing_columns_with_null(self, table):
        union_df = cleansing.union_by_name(
            [table("a int, b int", [(1, 2)]), table("b int", [(3,)])]
        )
        assert collect_sorted_rows(union_df) == [(1, 2), (None, 3)]

    def test_row_counts_includes_empty_tables(self, table):
        tables = {"some": table("a int", [(1,), (1,)]), "none": table("a int", [])}
        assert cleansing.row_counts(tables) == {"some": 2, "none": 0}


class TestJoins:
    @pytest.fixture
    def rows(self, table):
        return table("id int", [(1,), (1,), (2,), (None,)])

    def test_lookup_join_keeps_unmatched_rows(self, table, rows):
        lookup_df = table("id int, name string", [(1, "one"), (None, "nobody")])
        assert collect_sorted_rows(joins.lookup_join(rows, lookup_df, "id")) == [
            (1, "one"),
            (1, "one"),
            (2, None),
            (None, None),
        ]

    def test_semi_and_anti_joins_ignore_duplicate_and_null_right_keys(
        self, table, rows
    ):
        right_df = table("id int", [(1,), (1,), (None,)])
        assert collect_sorted_rows(joins.semi_join(rows, right_df, "id")) == [
            (1,),
            (1,),
        ]
        assert collect_sorted_rows(joins.anti_join(rows, right_df, "id")) == [
            (2,),
            (None,),
        ]

    def test_prefilter_applies_only_when_keys_can_be_broadcast(
        self, spark, table, rows
    ):
        keys_df = table("id int", [(2,), (2,)])
        assert collect_sorted_rows(joins.prefilter_by_keys(rows, keys_df, "id")) == [
            (2,)
        ]
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            assert joins.prefilter_by_keys(rows, keys_df, "id") is rows


class TestNumbering:
    @pytest.mark.parametrize(
        "keys",
        [
            [],
            [SMALLEST, -16_385, -16_384, -1, 0, 16_383, 16_384, LARGEST],
            range(-20_000, 50_000),
            range(SMALLEST, LARGEST, 2**64 // 25_000),
        ],
        ids=["none", "block edges", "dense", "more blocks than are broadcast"],
    )
    def test_row_numbers_are_consecutive_for_integer_keys(self, table, keys):
        numbered_df = numbering.with_row_number(
            table("key bigint", zip(keys)), "number", "key", start=5
        )
        assert collect_sorted_rows(numbered_df) == [
            (key, row_number) for row_number, key in enumerate(keys, start=5)
        ]

    def test_string_keys_are_numbered_in_code_point_order(self, table):
        keys = sorted(
            {
                "",
                "a",
                "a ",
                "B",
                "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
                "\N{ROCKET}",
                *map(str, range(500)),
            }
        )
        numbered_df = numbering.with_row_number(
            table("key string", zip(keys)), "number", "key"
        )
        assert collect_sorted_rows(numbered_df) == [
            (key, row_number) for row_number, key in enumerate(keys, start=1)
        ]

    def test_rejects_null_keys(self, table):
        with pytest.raises(ValueError, match="null"):
            numbering.with_row_number(
                table("key int", [(1,), (None,)]), "number", "key"
            )

    def test_row_numbers_restart_per_group_and_continue_across_partitions(self, table):
        group_sizes = {"a": 3, "hot": 900, "z": 1}
        rows = [
            (group, 10 * i) for group, size in group_sizes.items() for i in range(size)
        ]
        numbered_df = numbering.with_group_row_number(
            table("team string, key int", rows), "number", "team", "key", start=0
        )
        assert collect_sorted_rows(numbered_df) == [
            (group, key, key // 10) for group, key in rows
        ]

    def test_running_total(self, table):
        rng = Random(2)
        weights = {key: rng.randrange(100) for key in range(0, 10**6, 999)}
        totals_df = numbering.with_running_total(
            table("key int, weight int", weights.items()), "total", "weight", "key"
        )
        assert collect_sorted_rows(totals_df, "key", "total") == list(
            zip(weights, accumulate(weights.values()))
        )


class TestRanking:
    def test_top_k_breaks_ties_by_next_sort_column(self, table):
        df = table("name string, score int", [("c", 5), ("b", 5), ("d", 9), ("a", 1)])
        assert collect_sorted_rows(ranking.top_k(df, 2, desc("score"), "name")) == [
            (1, "d", 9),
            (2, "b", 5),
        ]

    def test_equal_values_share_a_rank(self, table):
        ranked_df = ranking.with_rank(
            table("value int", zip([7, 3, 3, 9])), "rank", col("value")
        )
        assert collect_sorted_rows(ranked_df) == [(3, 1), (3, 1), (7, 3), (9, 4)]

    def test_share_of_total(self, table):
        assert collect_sorted_rows(
            ranking.with_share(table("deals int", zip([1, 3])), "deals")
        ) == [(1, 0.25), (3, 0.75)]


class TestQuantiles:
    @pytest.fixture
    def groups(self):
        rng = Random(3)
        return {
            "distinct": [rng.lognormvariate(0, 2) for _ in range(3_000)],
            "tied": [float(rng.randrange(5)) for _ in range(500)] + [99.0],
            "four": [1.0, 2.0, 3.0, 4.0],
            "one": [-7.0],
        }

    @pytest.fixture
    def rows(self, table, groups):
        pairs = [(name, value) for name, values in groups.items() for value in values]
        return table(
            "name string, value double",
            [*pairs, ("four", None), ("unknown", None), (None, 1.0)],
        )

    def test_box_plot_matches_numpy(self, groups, rows):
        def compute_box_stats(values):
            q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
            inliers = [
                value
                for value in values
                if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
            ]
            return (
                len(values),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            )

        expected = [(name, *compute_box_stats(groups[name])) for name in sorted(groups)]
        assert_same_rows(
            collect_sorted_rows(quantiles.box_plot(rows, "name", "value")), expected
        )

    def test_quantiles_zero_and_one_equal_min_and_max(self, groups, rows):
        quantiles_df = quantiles.exact_quantiles(
            rows, "name", "value", {"least": 0.0, "most": 1.0}
        )
        assert collect_sorted_rows(quantiles_df) == sorted(
            (name, len(values), min(values), max(values))
            for name, values in groups.items()
        )

    @pytest.mark.parametrize("n", [1, 2, 300, 602, 604])
    def test_nth_smallest(self, table, n):
        values = [SMALLEST, *range(-300, 300), 2**40, 2**40, LARGEST]
        assert (
            quantiles.nth_smallest(table("value bigint", zip(values)), col("value"), n)
            == values[n - 1]
        )

    def test_nth_smallest_raises_when_n_exceeds_row_count(self, table):
        with pytest.raises(ValueError, match="too few"):
            quantiles.nth_smallest(table("value bigint", [(1,)]), col("value"), 2)


class TestPreparation:
    def test_category_codes_use_code_point_order_with_nulls_last(self, table):
        df = table(
            "kind string, size string",
            [("b", "x"), ("b", "x"), ("B", "x"), (None, "x"), ("", "y")],
        )
        assert collect_sorted_rows(
            preparation.fit_category_codes(df, ["kind", "size"])
        ) == [
            ("kind", "", 0, 1),
            ("kind", "B", 1, 1),
            ("kind", "b", 2, 2),
            ("kind", None, 3, 1),
            ("size", "x", 0, 4),
            ("size", "y", 1, 1),
        ]

    def test_label_encode_handles_null_and_unseen_categories(self, table):
        codes_df = preparation.fit_category_codes(
            table("kind string", zip(["", None])), ["kind"]
        )
        encoded_df = preparation.label_encode(
            table("kind string", zip(["", "new", None])), codes_df, {"kind": "code"}
        )
        assert collect_sorted_rows(encoded_df) == [("", 0), ("new", -1), (None, 1)]

    def test_median_averages_middle_values_for_even_count(self, table):
        df = table(
            "some double, none double",
            [(value, None) for value in (1.0, 2.0, 3.0, 4.0, None)],
        )
        assert preparation.fit_medians(df, ["some", "none"]) == {
            "some": 2.5,
            "none": None,
        }

    def test_standardize_uses_population_stddev_of_training_rows(self, table):
        df = table(
            "value double, constant double",
            [(value, 0.1) for value in (1.0, 2.0, 3.0, 4.0)],
        )
        scaled_df = preparation.standardize(
            df, df.columns, fit_on=df.filter("value < 4")
        )
        assert_same_rows(
            collect_sorted_rows(scaled_df),
            [(deviation * math.sqrt(1.5), 0.0) for deviation in (-1, 0, 1, 2)],
        )

    @pytest.mark.parametrize(
        ("size", "test_rows"), [(0, 0), (1, 1), (10, 3), (11, 4), (30_001, 9_001)]
    )
    def test_train_test_split_has_exact_sizes(self, spark, size, test_rows):
        df = spark.range(size)
        split_counts = Counter(
            split
            for (split,) in df.select(
                preparation.assign_train_test_split(df, "id")
            ).collect()
        )
        assert (split_counts["test"], split_counts["train"]) == (
            test_rows,
            size - test_rows,
        )

    def test_train_test_split_depends_on_seed_but_not_row_order(self, spark):
        def collect_test_rows(df, seed):
            return collect_sorted_rows(
                df.filter(preparation.assign_train_test_split(df, "id", seed) == "test")
            )

        df = spark.range(1_000)
        assert (
            collect_test_rows(df, 42)
            == collect_test_rows(df.orderBy(desc("id")).repartition(5), 42)
            != collect_test_rows(df, 43)
        )


def test_numbering_sparse_ids_stays_within_spark_job_limit(spark):
    ids_df = spark.range(50_000).select(xxhash64("id").alias("id"))
    spark.sparkContext.setJobGroup("sparse", "numbering sparse ids")
    numbered_rows = collect_sorted_rows(
        numbering.with_row_number(ids_df, "number", "id")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row_number for _, row_number in numbered_rows] == list(range(1, 50_001))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("sparse")) <= 12


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_as_of_join_matches_latest_row_on_or_before_each_day(spark, broadcast_bytes):
    rng = Random(7)
    history = {
        (rng.randrange(4), rng.randrange(10, 50)): rng.choice([None, 1.5, 2.5])
        for _ in range(40)
    }
    left_rows = [
        (n, rng.choice([0, 0, 1, 5, None]), rng.choice([30, 30, None, n % 60]))
        for n in range(4_000)
    ]

    def lookup_as_of(key, day):
        eligible_days = [
            since
            for history_key, since in history
            if history_key == key and day is not None and since <= day
        ]
        return (
            (max(eligible_days), history[key, max(eligible_days)])
            if eligible_days
            else (None, None)
        )

    left_df = create_small_dataframe(spark, "n long, key long, day int", left_rows)
    history_df = create_small_dataframe(
        spark,
        "key long, since int, value double",
        [(*key, value) for key, value in history.items()],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert collect_sorted_rows(
            joins.as_of(left_df, history_df, "key", "day", "since")
        ) == [(*row, *lookup_as_of(*row[1:])) for row in left_rows]


@pytest.mark.parametrize("size", [0, 1, 256, 257, 1_000])
def test_scan_array_carries_accumulator_across_blocks(spark, size):
    df = create_small_dataframe(spark, "numbers array<int>", [(list(range(size)),)])
    running_totals = df.select(
        scan_array(col("numbers"), lit(5), lambda acc, x: acc + x)
    ).first()[0]
    assert running_totals == list(accumulate(range(size), initial=5))
