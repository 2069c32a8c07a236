"""Read and write CSV with a header and RFC 4180 quoting, so that arbitrary text round-trips.

The format cannot distinguish empty strings from null; both are read as null.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from venturelake.operators.cleansing import union_by_name
from venturelake.operators.numbering import ROW_COUNTER_BITS
from venturelake.runtime import checkpoint, map_concurrently, create_small_dataframe
from venturelake.schemas import ROW_ORDER, STRING
from venturelake.sources.filesystem import HadoopFileSystem

# By default, Spark escapes quotes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

# Python's representations of NaN and infinity. Java's are always accepted as well.
_PYTHON_FLOAT_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

_PART_NUMBER_PATTERN = re.compile(r"/part-[0-9]+(?=-[0-9a-f-]{36})")


class _CsvLayout(NamedTuple):
    columns: tuple[str, ...]
    line_end: str


def write_csv(df: DataFrame, path: str) -> None:
    """Append CSV files to a directory, one per task and each with a header. To overwrite, use a `TableStore`."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path, mode="append")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or directory, matching the declared columns to each file's header by name.

    Files may differ in layout. Undeclared columns are ignored, declared columns missing from every file are
    omitted, and a type mismatch fails the read. If `row_order` is declared but missing from the files, it is
    derived from each row's position in its file, with files sorted by name.

    Files read in multiline mode are not splittable. Provide large sources as multiple files,
    or pass `multiline=False`.
    """
    files = sorted(spark.read.text(path).inputFiles())
    by_layout = _group_by_layout(HadoopFileSystem(spark), map(unquote, files))
    if not by_layout:
        raise FileNotFoundError(f"No CSV file at {path}")

    df = union_by_name(
        _read_csv_files(spark, paths, layout, schema, multiline)
        for layout, paths in by_layout.items()
    )
    if ROW_ORDER in schema.names and ROW_ORDER not in df.columns:
        df = _with_row_order(df, files)
    return df.select(*(name for name in schema.names if name in df.columns))


def _group_by_layout(
    fs: HadoopFileSystem, files: Iterable[str]
) -> dict[_CsvLayout, list[str]]:
    """Group files by layout. Part files from the same Spark write share a layout, so only one is opened."""
    by_write = defaultdict(list)
    for file in files:
        by_write[_PART_NUMBER_PATTERN.sub("/", file)].append(file)

    by_layout = defaultdict(list)
    for write_key, layout in map_concurrently(
        lambda key: _read_layout(fs, by_write[key][0]), by_write
    ).items():
        if layout.columns:
            by_layout[layout] += by_write[write_key]
    return by_layout


def _read_layout(fs: HadoopFileSystem, file: str) -> _CsvLayout:
    header = fs.first_line(file).decode("utf-8-sig")
    return _CsvLayout(
        tuple(next(csv.reader([header]))), "\r\n" if header.endswith("\r") else "\n"
    )


def _read_csv_files(
    spark: SparkSession,
    files: Sequence[str],
    layout: _CsvLayout,
    schema: StructType,
    multiline: bool,
) -> DataFrame:
    column_types = {
        field.name: field.dataType for field in schema if field.name in layout.columns
    }
    integer_cols = {
        name for name, dtype in column_types.items() if isinstance(dtype, IntegralType)
    }
    non_integer_types = {
        name: dtype for name, dtype in column_types.items() if name not in integer_cols
    }
    read_schema = StructType(
        [
            StructField(name, non_integer_types.get(name, STRING))
            for name in layout.columns
        ]
    )
    reader = spark.read.schema(read_schema).options(
        **_CSV_OPTIONS, **_PYTHON_FLOAT_OPTIONS, mode="FAILFAST", multiLine=multiline
    )
    return reader.csv(list(files), lineSep=layout.line_end).select(
        *(
            _parse_integer(name, dtype) if name in integer_cols else col(name)
            for name, dtype in column_types.items()
        ),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
    )


def _parse_integer(name: str, dtype: DataType) -> Column:
    """Parse a signed integer that fits `dtype`. Accepts "55.0", as DataFrame libraries write nullable integers."""
    parsed = regexp_extract(name, r"\A *([+-]?[0-9]+)(?:\.0+)? *\z", 1).try_cast(dtype)
    parse_error = raise_error(
        concat(lit(f"MALFORMED_RECORD: {name} is no {dtype.simpleString()}: "), name)
    )
    return when(col(name) != "", coalesce(parsed, parse_error)).alias(name)


def _with_row_order(df: DataFrame, uris: Sequence[str]) -> DataFrame:
    """Add `row_order` as the sum of a per-file offset, the block's byte offset and the row index.

    A block has fewer rows than bytes, so the value increases monotonically within each file.
    """
    ids_per_file = 2**63 // len(uris)
    # Scans report local file URIs without the empty host component.
    offsets = (
        (uri.replace(":///", ":/", 1), index * ids_per_file)
        for index, uri in enumerate(uris)
    )
    offsets_df = create_small_dataframe(
        df.sparkSession, "_file string, _offset bigint", offsets
    )
    # File partitioning depends on the current cluster size, so checkpoint to keep row indexes stable.
    indexed_df = checkpoint(
        df.withColumn("_place", monotonically_increasing_id() % 2**ROW_COUNTER_BITS),
        eager=False,
    )
    row_order = col("_offset") + col("_block") + col("_place")
    return indexed_df.join(offsets_df, "_file", "left").withColumn(ROW_ORDER, row_order)
