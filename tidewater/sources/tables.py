"""Read the Parquet tables of a data folder, and save tables of a database so that any application can replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def saved_path(spark: SparkSession, table: str) -> str:
    """Folder of ``table`` (``database.name``) in its database's folder."""
    database, _, name = table.rpartition(".")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def save_table(df: DataFrame, table: str, partition: str | None = None) -> None:
    """Write ``df`` as ``table``, replacing its rows.

    The files go to a fixed folder and the table is declared over them, so a
    rerun replaces them even where the catalog does not outlive the application.
    """
    spark, path = df.sparkSession, saved_path(df.sparkSession, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {f'PARTITIONED BY ({partition})' if partition else ''} LOCATION '{path}'")
    if partition:
        spark.sql(f"MSCK REPAIR TABLE {table}")
