"""Catalog tables: create if absent, append, scan, declare over existing files, list, drop.

Loads append (``INSERT INTO``), so running a load twice keeps both copies.
External tables are declared over a folder of delimited files; dropping
them leaves the files in place.  None of this needs Hive support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numbers import int32_or_null
from tidewater.sources.lines import literal, read_lines


def create_table(spark: SparkSession, name: str, schema: str, fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS name (schema) USING fmt``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}")


def load_into_table(df: DataFrame, name: str) -> None:
    """Append the rows of ``df`` to table ``name`` (columns by position)."""
    df.write.insertInto(name)


def load_text_into_table(spark: SparkSession, path: str, name: str, sep: str = "\x01") -> None:
    """Append the delimited text files under ``path`` to table ``name``.

    Field i of each line fills column i of the table; missing fields and
    values that do not fit the column type become null, extra fields are
    ignored, and every line becomes a row.
    """
    fields = spark.table(name).schema.fields
    f = F.split(F.col("line"), literal(sep), -1)
    cols = []
    for i, field in enumerate(fields):
        text = F.when(F.size(f) > i, f.getItem(i))
        if field.dataType.simpleString() == "int":
            cols.append(int32_or_null(text).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(text.alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    load_into_table(read_lines(spark, path).select(*cols), name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(spark: SparkSession, name: str, schema: str, path: str, sep: str = "\t") -> None:
    """Declare ``name`` over existing delimited text files in ``path``, if absent.

    Every line is a row, blank ones included, and fields are taken as written:
    no quoting, trimming or case change.  Missing trailing fields are null,
    extra ones are ignored.  ``name`` is a view that splits the lines of an
    external text table, ``<name>_lines``.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_lines (value STRING) USING text OPTIONS (lineSep '\\n') LOCATION {_quote(path)}")
    fields = T.StructType.fromDDL(schema).fields
    columns = ", ".join(f"try_cast(get(f, {i}) AS {field.dataType.simpleString()}) AS {field.name}" for i, field in enumerate(fields))
    split = f"SELECT split(value, {_quote(literal(sep))}, -1) AS f FROM {name}_lines"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM ({split})")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Forget an external table; its files stay."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_lines")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of ``database``, or of the current one together with the session's temporary views."""
    return spark.sql(f"SHOW TABLES IN {database}").where("NOT isTemporary") if database else spark.sql("SHOW TABLES")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
