"""JDBC access to the SQL warehouse that gold tables are published to."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.functions.money import is_finite
from tillhouse.runtime import is_local_mode

URL_SETTING = "spark.tillhouse.warehouse.url"

_JDBC_BATCH_SIZE = "10000"
_DERBY_DROPPED_SQLSTATE = "08006"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in double columns with null."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: when(is_finite(col(name)), col(name)) for name in double_cols}
    )


@dataclass(frozen=True)
class Warehouse:
    """A JDBC URL and its connection `properties`, both omitted from the repr.

    Not every database supports NaN or infinity, so these become null unless `keeps_non_finite`.
    `driver_class` names the JDBC driver, which Java may not auto-discover in an added jar.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    max_connections: int = 16
    keeps_non_finite: bool = False
    driver_class: str | None = None

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "url": self.url,
            **({"driver": self.driver_class} if self.driver_class else {}),
            **extra_options,
            "numPartitions": str(self.max_connections),
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            **self.properties,
        }

    def write(self, df: DataFrame, table: str) -> None:
        """Overwrite a table, including its schema, using parallel connections."""
        df = df if self.keeps_non_finite else nullify_non_finite(df)
        options = self._options(dbtable=self._qualified(table))
        df.write.format("jdbc").options(**options).mode("overwrite").save()

    def read(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel ranges of the integer column `partition_col` if given."""
        reader = spark.read.format("jdbc").options(
            **self._options(dbtable=self._qualified(table))
        )
        if partition_col:
            lower, upper = self._aggregate(
                spark, table, partition_col, "MIN({})", "MAX({})"
            )
            if lower is not None:
                reader = reader.options(
                    partitionColumn=partition_col, lowerBound=lower, upperBound=upper
                )
        return reader.load()

    def count_and_sum(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int, int | None]:
        """Return the row count and the sum of an integer column, both computed by the database."""
        decimal_sum = "SUM(CAST({} AS DECIMAL(31, 0)))"
        n_rows, total = self._aggregate(spark, table, column, "COUNT(*)", decimal_sum)
        return int(n_rows), None if total is None else int(total)

    def _aggregate(
        self, spark: SparkSession, table: str, column: str, *expressions: str
    ) -> Row:
        """Push aggregate expressions down to the database, substituting the column for `{}`."""
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted_col = dialect.quoteIdentifier(column)
        select_list = ", ".join(
            f"{expr.format(quoted_col)} AS figure_{i}"
            for i, expr in enumerate(expressions)
        )
        options = self._options(
            query=f"SELECT {select_list} FROM {self._qualified(table)}"
        )
        return spark.read.format("jdbc").options(**options).load().first()

    def without_secrets(self, message: str) -> str:
        """Redact the JDBC URL and connection property values from a database message."""
        secrets = filter(None, [self.url, *self.properties.values()])
        for secret in sorted(secrets, key=len, reverse=True):
            message = message.replace(secret, "***")
        return message


@contextmanager
def trial_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse for a trial publish: the one set in `URL_SETTING`, or a temporary one.

    The temporary one is an in-memory Derby database in the driver JVM, dropped on exit. Executors
    in other processes cannot reach it, so `URL_SETTING` is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Warehouse(url)
        return
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    derby_url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex}"
    driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
    driver_manager.getConnection(f"{derby_url};create=true").close()
    try:
        yield Warehouse(derby_url)
    finally:
        try:
            driver_manager.getConnection(f"{derby_url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
