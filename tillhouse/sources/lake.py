"""Data lake layout: a landing folder and bronze, silver and gold layers under one root."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.runtime import scratch_folder
from tillhouse.sources.folder import Folder
from tillhouse.sources.landing import Landing
from tillhouse.sources.table import Table, sql_string_literal

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """A data lake at `root` (any Hadoop-compatible URI), with namespaces named `<name>_<layer>`.

    Set object store endpoints and credentials in the session's Hadoop configuration.
    """

    spark: SparkSession
    root: str
    name: str = "sales"

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                "A lake's name consists of letters, digits and underscores."
            )

    @staticmethod
    def scratch(spark: SparkSession) -> "ScratchLake":
        """Return a new, empty lake in the cluster's shared folder, with unique namespaces."""
        return ScratchLake(spark)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.root)

    def path(self, layer: str, table: str) -> str:
        return self.folder.path(f"{layer}/{table}")

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, table: str, **options) -> Table:
        """Return a `Table` in a layer; `options` sets its schema, partitioning and sort order."""
        qualified_name = f"{self.namespace(layer)}.{table}"
        return Table(self.spark, self.path(layer, table), qualified_name, **options)

    def create_layers(self) -> list[str]:
        """Create each layer's namespace at its folder, if absent, and return the namespaces."""
        catalog = self.spark.catalog
        for layer in LAYERS:
            name = self.namespace(layer)
            folder = self.folder.path(layer)
            if not catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {sql_string_literal(folder)}"
                )
            elif unquote(catalog.getDatabase(name).locationUri) != unquote(folder):
                raise ValueError(
                    f"{name} belongs to another lake; give this one its own name."
                )
        return [self.namespace(layer) for layer in LAYERS]

    def register_tables(self) -> None:
        """Register the namespaces and the daily run's existing tables in the session catalog."""
        self.create_layers()
        gold_tables = (self.facts, self.customer_summary, self.product_summary)
        for table in (self.bronze, self.silver, *gold_tables):
            if table.folder.exists():
                table.register()

    @cached_property
    def landing(self) -> Landing:
        """The landing folder of delivered CSV files."""
        return Landing(self.spark, self.folder.path("landing"))

    @cached_property
    def bronze(self) -> Table:
        """The latest file as raw strings, with cleaned column names and lineage columns."""
        return self.table("bronze", "tb_sales")

    @cached_property
    def silver(self) -> Table:
        """The latest file with typed columns, line totals and row hashes."""
        return self.table("silver", "tb_sales", schema=schemas.SILVER)

    @cached_property
    def facts(self) -> Table:
        """All sales with their latest values, partitioned by their original order month."""
        return self.table(
            "gold",
            "tb_fact_sales",
            schema=schemas.FACT,
            partition_by=schemas.PARTITION_COLUMNS,
            sort_by=("order_id",),
        )

    @cached_property
    def customer_summary(self) -> Table:
        return self.table(
            "gold", "tb_customer_summary", schema=schemas.CUSTOMER_SUMMARY
        )

    @cached_property
    def product_summary(self) -> Table:
        return self.table("gold", "tb_product_summary", schema=schemas.PRODUCT_SUMMARY)


class ScratchLake(Lake):
    """A lake with a generated unique name and root, so it only contains files from this run."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, scratch_folder(spark, "lake"), f"lake_{uuid.uuid4().hex[:12]}"
        )

    def purge_gold_history(self) -> None:
        """Delete the fact and summary tables' historical files. Only scratch lakes allow this."""
        for table in (self.facts, self.customer_summary, self.product_summary):
            if history_dir := table.swaps.earlier_files():
                path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
                    history_dir
                )
                hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
                if not path.getFileSystem(hadoop_conf).delete(path, True):
                    raise OSError(f"Could not remove {history_dir}.")


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query against the catalog, exposing `tables` as CTEs scoped to this query."""
    if not tables:
        return spark.sql(sql)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
