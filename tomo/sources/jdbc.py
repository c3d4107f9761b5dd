"""Copy tables to and from an external relational database over JDBC.

Reads are split into parallel range scans on a numeric key, so a large table is
not pulled through one connection. The database and its driver jar are the
caller's; nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a table by name; with ``partition_column``, as parallel range scans."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = (spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
             f"FROM {table}) b", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column,
                           lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10000) -> None:
    """Insert rows into a table, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def column_names(df: DataFrame) -> list[str]:
    """Column names and Spark types of a table read back, for display."""
    return [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]


__all__ = ["column_names", "read_jdbc", "write_jdbc"]
