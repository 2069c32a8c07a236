"""Test CSV reads and writes, and source table resolution."""

import gzip
import json
import logging
import math
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows, settings, source, write_sources
from venturelake.runtime import create_small_dataframe
from venturelake.schemas import BIGINT, DOUBLE, INT, STRING, columns
from venturelake.sources.catalog import MissingSourceError, Sources
from venturelake.sources.csv_files import read_csv, write_csv
from venturelake.sources.store import TableStore

NOTES_SCHEMA = columns(text=STRING, number=BIGINT, more=STRING)


class TestCsv:
    def round_trip(self, spark, folder, schema, rows):
        write_csv(create_small_dataframe(spark, schema, rows), str(folder))
        return collect_sorted_rows(read_csv(spark, str(folder), schema))

    def test_special_characters_round_trip_in_first_and_last_columns(
        self, spark, tmp_path
    ):
        # Synthetic text: every sequence of up to three characters from a set of CSV special characters and a letter.
        generated_strings = (
            "".join(chars)
            for length in (1, 2, 3)
            for chars in product('a ,"\\\r\n\t#\0', repeat=length)
        )
        rows = sorted(
            (text, number, text)
            for number, text in enumerate(
                [*filter(None, EDGE_CASE_STRINGS), *generated_strings]
            )
        )
        assert self.round_trip(spark, tmp_path, NOTES_SCHEMA, rows) == rows

    def test_empty_string_is_read_as_null(self, spark, tmp_path):
        assert self.round_trip(
            spark, tmp_path, NOTES_SCHEMA, [("", 1, None), (None, None, None)]
        ) == [
            (None, 1, None),
            (None, None, None),
        ]

    def test_numbers_round_trip_without_precision_loss(self, spark, tmp_path):
        rows = [
            (-(2**63), 5e-324),
            (2**53 + 1, 0.1 + 0.2),
            (2**63 - 1, 1.7976931348623157e308),
        ]
        assert (
            self.round_trip(spark, tmp_path, columns(whole=BIGINT, real=DOUBLE), rows)
            == rows
        )

    def test_empty_table_preserves_header(self, spark, tmp_path):
        assert self.round_trip(spark, tmp_path, NOTES_SCHEMA, []) == []

    def test_writes_standard_csv_quoting(self, spark, tmp_path):
        write_csv(
            create_small_dataframe(spark, NOTES_SCHEMA, [('x "y", z', 1, " a\\b ")]),
            str(tmp_path),
        )
        (file,) = tmp_path.glob("*.csv")
        assert file.read_text() == 'text,number,more\n"x ""y"", z",1, a\\b \n'

    def test_resolves_columns_by_header_per_file(self, spark, tmp_path):
        (tmp_path / "old.csv").write_text("text,number\na,1\n")
        (tmp_path / "new.csv").write_bytes(
            "number,unknown,more,text\r\n2,?,c,b\r\n".encode("utf-8-sig")
        )
        assert collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
            ("a", 1, None),
            ("b", 2, "c"),
        ]

    def test_reads_gzip_files_and_skips_empty_files(self, spark, tmp_path):
        (tmp_path / "empty.csv").touch()
        (tmp_path / "notes.csv.gz").write_bytes(gzip.compress(b"number,text\n1,a\n"))
        assert collect_sorted_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == [
            ("a", 1)
        ]

    def test_parses_number_formats_from_dataframe_libraries(self, spark, tmp_path):
        (tmp_path / "figures.csv").write_text("count,rate\n55.0,inf\n,1e3\n")
        df = read_csv(spark, str(tmp_path), columns(count=INT, rate=DOUBLE))
        assert collect_sorted_rows(df) == [(55, math.inf), (None, 1000.0)]

    def test_read_fails_on_type_mismatch(self, spark, tmp_path):
        (tmp_path / "notes.csv").write_text("text,number\na,many\n")
        with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED_RECORD"):
            read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()

    @pytest.mark.parametrize("multiline", [True, False])
    def test_row_order_follows_file_order_across_input_splits(
        self, spark, tmp_path, multiline
    ):
        for name, numbers in {
            "a b.csv": range(40),
            "b%.csv": range(40, 900),
            "c.csv": range(900, 905),
        }.items():
            (tmp_path / name).write_text(
                "".join(f"{line}\n" for line in ["number", *numbers])
            )
        with settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": 1_000,
                "spark.sql.files.openCostInBytes": 0,
            },
        ):
            df = read_csv(
                spark,
                str(tmp_path),
                columns(row_order=BIGINT, number=INT),
                multiline=multiline,
            )
            assert list(dict(collect_sorted_rows(df)).values()) == list(range(905))

    def test_row_order_is_stable_with_fewer_partitions(self, spark, tmp_path):
        for name in "abcd":
            (tmp_path / f"{name}.csv").write_text(f"text\n{name}1\n{name}2\n")
        df = read_csv(spark, str(tmp_path), columns(row_order=BIGINT, text=STRING))
        expected = collect_sorted_rows(df, "text", "row_order")
        with settings(spark, {"spark.sql.files.minPartitionNum": 1}):
            assert collect_sorted_rows(df, "text", "row_order") == expected


class TestCsvIntegers:
    @pytest.mark.parametrize("value", ["55.7", '"1,5"', "1e3", "2147483648", "-"])
    def test_read_fails_on_malformed_or_out_of_range_integer(
        self, spark, tmp_path, value
    ):
        (tmp_path / "a.csv").write_text(f"number\n{value}\n")
        with pytest.raises((PySparkException, Py4JJavaError), match="number is no int"):
            read_csv(spark, str(tmp_path), columns(number=INT)).collect()

    def test_parses_integers_with_very_long_header(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            f"{'é' * 20_000},number\na,55.0\nb,-7\nc,\nd,9223372036854775807\n"
        )
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path), columns(number=BIGINT))
        ) == [(-7,), (55,), (2**63 - 1,), (None,)]


class TestSources:
    def test_staging_converts_csv_and_leaves_parquet_in_place(
        self, spark, tmp_path, awkward
    ):
        write_csv(
            source(spark, "market_trends", {"trend_id": 1}),
            str(tmp_path / "market_trends.csv"),
        )
        staged = Sources(spark, tmp_path, awkward).staged(["market_trends", "startups"])
        assert all(
            file.endswith(".parquet") for file in staged["market_trends"].inputFiles()
        )
        assert staged["startups"].inputFiles() == [f"file://{awkward}/startups.parquet"]
        assert collect_sorted_rows(staged["market_trends"], "trend_id") == [(1,)]

    def test_error_lists_all_missing_tables(self, spark, tmp_path):
        with pytest.raises(MissingSourceError, match="startups, investors"):
            Sources(spark, tmp_path).require(["startups", "investors"])

    def test_error_lists_missing_columns(self, spark, tmp_path):
        (tmp_path / "market_trends.csv").write_text("trend_id,industry\n1,SaaS\n")
        with pytest.raises(
            MissingSourceError, match="lacks the column average_deal_size, quarter"
        ):
            Sources(spark, tmp_path).require(["market_trends"])

    def test_parquet_files_are_checked_for_missing_columns(self, spark, tmp_path):
        source(spark, "startups").drop("stage").write.parquet(
            str(tmp_path / "startups.parquet")
        )
        source(spark, "funding_rounds").drop("investor_id").write.parquet(
            str(tmp_path / "funding_rounds.parquet")
        )
        sources = Sources(spark, tmp_path)
        assert "investor_id" not in sources["funding_rounds"].columns
        with pytest.raises(MissingSourceError, match="lacks the column stage"):
            sources.require(["startups"])

    def test_resolves_table_from_first_matching_location(self, spark, tmp_path):
        source_dir = write_sources(
            tmp_path / "files",
            startups=[{"startup_id": 1}],
            investors=[{"investor_id": 2}],
        )
        store = TableStore(spark, str(tmp_path / "store"))
        store.replace("startups", source(spark, "startups", {"startup_id": 3}))
        sources = Sources(spark, source_dir).overlaid_by(store.root)
        assert collect_sorted_rows(sources["startups"], "startup_id") == [(3,)]
        assert collect_sorted_rows(sources["investors"], "investor_id") == [(2,)]
