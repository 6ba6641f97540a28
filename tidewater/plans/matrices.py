"""Jobs over stored dense matrices: products, row and column slices, shapes, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import matrix as mx
from tidewater.session import job_database
from tidewater.sources.tables import read_table, save_table


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_rows")


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of every valid problem; the others are reported, with the reason, in table ``matrices.rejects``."""
    db = job_database(spark, "matrices")
    save_table(matrix_rejected_problems(spark, data_dir), f"{db}.rejects")
    return mx.multiply(rows(spark, data_dir))


def matrix_rejected_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems whose shapes do not allow a product, with the reason."""
    return mx.check_problems(rows(spark, data_dir)).where("NOT valid").select("problem", "reason")


def matrix_row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_row(rows(spark, data_dir), 0)


def matrix_column_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_column(rows(spark, data_dir), 0)


def matrix_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_shape(rows(spark, data_dir))


# Reference SQL (DuckDB) over matrix_rows.
MATRIX_SHAPES_SQL = "SELECT problem, side, max(row_idx) + 1 AS n_rows, max(len(vals)) AS n_cols FROM matrix_rows GROUP BY 1, 2"

MATRIX_ROW_SLICE_SQL = (
    "SELECT problem, side, CAST(j - 1 AS BIGINT) AS j, vals[j] AS v "
    "FROM matrix_rows, range(1, len(vals) + 1) t(j) WHERE row_idx = 0"
)

MATRIX_COLUMN_SLICE_SQL = "SELECT problem, side, row_idx AS i, vals[1] AS v FROM matrix_rows WHERE len(vals) > 0"
