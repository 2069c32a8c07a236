"""JDBC access to databases that use ANSI SQL identifier quoting. The driver JAR must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

from venturelake.operators.cleansing import conform_to_schema
from venturelake.schemas import ROW_ORDER

_ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of parallel connections per table.

    The URL and properties may contain a password, so both are excluded from logs and error messages.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def product(self) -> str:
        """The JDBC URL's subprotocol, such as postgresql."""
        return self.url.split(":")[1]

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader(spark).option("query", query).load()

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame | None:
        """Read the declared columns present in a table, or return None if the table does not exist.

        If the first declared column is an integer, it is used as the partition column for parallel reads,
        and as the fallback for `row_order` when that is declared but missing from the table.
        """
        if not self.has_table(spark, table):
            return None
        reader = self._reader(spark).option("dbtable", table)
        source_cols = {name.lower(): name for name in reader.load().columns}
        key_field = schema[0]
        has_integer_key = isinstance(key_field.dataType, IntegralType)
        if has_integer_key:
            partition_col = f'"{source_cols[key_field.name]}"'
            bounds_query = f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
            lower_bound, upper_bound = self.read_query(spark, bounds_query).first()
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
                numPartitions=self.connections,
            )
        df = reader.load().toDF(*source_cols)
        if has_integer_key and ROW_ORDER not in source_cols:
            df = df.withColumn(ROW_ORDER, col(key_field.name))
        return conform_to_schema(
            df, StructType([column for column in schema if column.name in df.columns])
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in parallel, matching columns by name and creating the table if it does not exist."""
        write_options = {
            "numPartitions": str(self.connections),
            "batchsize": str(_ROWS_PER_ROUND_TRIP),
        }
        df.write.jdbc(
            self.url,
            table,
            mode="append",
            properties={**write_options, **self.properties},
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with closing(_open_connection(spark, self.url, self.properties)) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as result_set:
                return result_set.next()

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that runs a statement and returns its row count. Commit on success, roll back on error."""
        connection = _open_connection(spark, self.url, self.properties)
        with closing(connection), closing(connection.createStatement()) as statement:
            connection.setAutoCommit(False)
            try:
                yield statement.executeLargeUpdate
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": True,
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for testing an export without a database server.

    It is visible only to the driver JVM, so it works in local mode but not from cluster executors.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _open_connection(spark, f"{url};create=true", {}).close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            _open_connection(spark, f"{url};drop=true", {})


def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
