"""Test array scans against a pure Python reference."""

from itertools import accumulate

from pyspark.sql.functions import col, lit

from venturelake.functions.arrays import scan_array
from venturelake.runtime import create_small_dataframe


def test_scan_array_preserves_order_across_block_boundaries(spark):
    def combine(acc, value):
        return (acc * 31 + value) % 1009

    arrays = [
        None,
        *(
            list(range(size))
            for size in (0, 1, 15, 16, 17, 32, 2047, 2048, 2049, 4096, 200_001)
        ),
    ]
    df = create_small_dataframe(
        spark, "number int, values array<int>", enumerate(arrays)
    )
    actual = dict(
        df.select("number", scan_array(col("values"), lit(7), combine)).collect()
    )
    for i, values in enumerate(arrays):
        assert actual[i] == list(accumulate(values or [], combine, initial=7))
