"""Reading raw tables.

Tables are Parquet files named ``<tables_dir>/<name>.parquet``. Reading through ``spark.read`` keeps
column pruning and predicate pushdown: a job that filters a time range and uses three columns reads
only those columns and skips row groups outside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsekit.session import configure


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table; the session is switched to UTC first so instants read as UTC."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read comma- or tab-separated text with a header row.

    An explicit schema avoids the extra pass that type inference costs; without one, types are
    inferred as a notebook would.
    """
    configure(spark)
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", True).option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run a SQL query on a database over JDBC and return its rows as a DataFrame.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in parallel
    instead of pulling everything through one connection.
    """
    configure(spark)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
