"""JDBC sources and sinks.

Reads are split into parallel range queries on a numeric column, so a large
extract is never pulled through one connection. Writes go in batches from
every partition. Publishing a customer list into a database table in place
uses a staging table: the new version is written completely by Spark, then
one transaction on the database flags the scope's earlier rows inactive and
moves the staged rows in, so no reader ever sees a partial version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings; credentials come from the caller, never from code."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        return {"url": self.url, **self.properties}


def read_query(spark: SparkSession, target: JdbcTarget, query: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 8,
               fetch_size: int = 10_000) -> DataFrame:
    """Result of a SQL query, read in ``partitions`` parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").options(**target.options()).option("fetchsize", fetch_size)
    reader = reader.option("dbtable", f"({query}) q")
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def read_table(spark: SparkSession, target: JdbcTarget, table: str, **kw) -> DataFrame:
    return read_query(spark, target, f"SELECT * FROM {table}", **kw)


def write_table(df: DataFrame, target: JdbcTarget, table: str, mode: str = "append",
                batch_size: int = 10_000, partitions: int | None = None, truncate: bool = False) -> None:
    """Write ``df`` in batches; ``mode='overwrite'`` with ``truncate`` keeps the table definition."""
    writer = df.write.format("jdbc").options(**target.options()).option("dbtable", table) \
        .option("batchsize", batch_size).option("truncate", str(truncate).lower())
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.mode(mode).save()


def _connection(spark: SparkSession, target: JdbcTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k not in ("driver",):
            props.setProperty(k, str(v))
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def publish_in_place(spark: SparkSession, rows: DataFrame, target: JdbcTarget, table: str, staging: str,
                     scope: dict, batch_size: int = 10_000) -> None:
    """Supersede the scope's rows in ``table`` with ``rows`` in one database transaction.

    ``rows`` must carry the table's columns with ``active = 'Y'``. They are
    written to ``staging`` first (replacing it), then the switch runs as one
    transaction: earlier scope rows become ``'N'`` and the staged rows are
    inserted. A failure before the commit leaves ``table`` unchanged.
    """
    write_table(rows, target, staging, mode="overwrite", batch_size=batch_size)
    cols = ", ".join(rows.columns)
    where = " AND ".join(f"{c} = ?" for c in scope)
    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        upd = conn.prepareStatement(f"UPDATE {table} SET active = 'N' WHERE {where}")
        for i, v in enumerate(scope.values(), start=1):
            upd.setString(i, str(v))
        upd.executeUpdate()
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
