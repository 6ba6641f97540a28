"""Incident-report jobs over CSV files: ingest, distinct and top categories, rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numbers import DECIMAL_TEXT
from tidewater.operators.aggregates import top_k
from tidewater.session import checkpoint_root, job_database
from tidewater.sources.csv_lines import parse_csv_lines
from tidewater.sources.tables import read_table, save_table


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(read_table(spark, data_dir, "incident_files"))


def incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line into string columns named by the header; write as a table that a rerun replaces."""
    db = job_database(spark, "incidents")
    save_table(incidents(spark, data_dir), f"{db}.incidents")
    return spark.table(f"{db}.incidents")


def incident_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Getis-Ord score of every map cell (a hundredth of a degree) with incidents.

    The score compares the incidents of a cell and its neighbours with what the
    average over the smallest rectangle holding all incidents would give.
    """
    checkpoint_root(spark)

    def degrees(name: str, most: int) -> Column:
        text = F.col(name)
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,30)"))
        return F.when(F.abs(value) <= most, value)

    places = incidents(spark, data_dir).select(degrees("Lon", 180).alias("lon"), degrees("Lat", 90).alias("lat")).dropna()
    x, y = (F.floor(F.col(c) * 100).cast("int").alias(name) for c, name in (("lon", "x"), ("lat", "y")))
    cells = places.groupBy(x, y).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n = F.col("n").cast("double")
    low_x, high_x, low_y, high_y, total, squares = cells.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.sum(n), F.sum(n * n)).first()
    if total is None:
        return spark.createDataFrame([], "x int, y int, incidents bigint, z double")
    area = float((high_x - low_x + 1) * (high_y - low_y + 1))
    mean = total / area
    deviation = max(squares / area - mean * mean, 0.0) ** 0.5
    step = F.sequence(F.lit(-1), F.lit(1))
    around = cells.select("x", "y", "n", F.explode(step).alias("dx")).select("x", "y", "n", "dx", F.explode(step).alias("dy"))
    own = F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("n"))
    sums = around.groupBy((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y")).agg(F.sum("n").alias("t"), F.max(own).alias("incidents"))
    width = F.least(F.col("x") + 1, F.lit(high_x)) - F.greatest(F.col("x") - 1, F.lit(low_x)) + 1
    height = F.least(F.col("y") + 1, F.lit(high_y)) - F.greatest(F.col("y") - 1, F.lit(low_y)) + 1
    w = (width * height).cast("double")
    divisor = deviation * F.sqrt((area * w - w * w) / max(area - 1, 1.0))
    return sums.where("incidents IS NOT NULL").select("x", "y", "incidents", F.when(divisor > 0, (F.col("t") - mean * w) / divisor).alias("z"))


def distinct_categories(df: DataFrame, via: str = "sql") -> DataFrame:
    """Distinct Category values through the DataFrame API or through SQL over a view."""
    if via == "dataframe":
        return df.select("Category").distinct()
    df.createOrReplaceTempView("incident_view")
    return df.sparkSession.sql("SELECT DISTINCT Category FROM incident_view")


def incident_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_categories(incidents(spark, data_dir), via="sql")


def _top_counted(df: DataFrame, col: str, name: str, k: int) -> DataFrame:
    counted = df.groupBy(col).agg(F.count(col).alias(name))
    return top_k(counted, name, col, k)


def incident_top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` categories by non-null count, ties by name with null last."""
    return _top_counted(incidents(spark, data_dir), "Category", "catcount", k).select("Category", "catcount")


def incident_top_resolutions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` resolutions by non-null count, ties by name with null last."""
    return _top_counted(incidents(spark, data_dir), "Resolution", "rescount", k).select("Resolution", "rescount")


def incident_category_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top categories rendered as ``column 0: <Category>`` lines with their position."""
    top = _top_counted(incidents(spark, data_dir), "Category", "catcount", k)
    return top.select(
        F.col("rank").cast("int").alias("pos"),
        F.format_string("column 0: %s", F.coalesce(F.col("Category"), F.lit("null"))).alias("line"),
    )


def incident_district_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and weekday, with the weekday's share of the district's incidents.

    The share is a window over one district's rows after aggregation (at most
    one row per weekday), so no raw rows move to a single task.
    """
    counts = incidents(spark, data_dir).groupBy("District", "Weekday").agg(F.count(F.lit(1)).alias("incidents"))
    district_total = F.sum("incidents").over(Window.partitionBy("District"))
    return counts.select("District", "Weekday", "incidents", (F.col("incidents") / district_total).alias("share"))


# Reference SQL (DuckDB) over the raw incident_files line table: field n of a CSV
# line is taken by a pattern that skips n - 1 plain or double-quoted fields.
def _csv_field_sql(n: int) -> str:
    raw = f"""regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,"]*),){{{n - 1}}}("(?:[^"]|"")*"|[^,"]*)', 1)"""
    unquoted = f"""CASE WHEN starts_with({raw}, '"') THEN replace(substr({raw}, 2, length({raw}) - 2), '""', '"') ELSE {raw} END"""
    return f"NULLIF({unquoted}, '')"


CATEGORY_SQL = _csv_field_sql(2)
RESOLUTION_SQL = _csv_field_sql(8)

INCIDENT_DISTINCT_CATEGORIES_SQL = f"SELECT DISTINCT {CATEGORY_SQL} AS Category FROM incident_files WHERE line_no > 0"

INCIDENT_TOP_CATEGORIES_SQL = f"""
SELECT Category, count(Category) AS catcount
FROM (SELECT {CATEGORY_SQL} AS Category FROM incident_files WHERE line_no > 0)
GROUP BY Category ORDER BY catcount DESC, Category ASC NULLS LAST LIMIT 10
"""

INCIDENT_TOP_RESOLUTIONS_SQL = f"""
SELECT Resolution, count(Resolution) AS rescount
FROM (SELECT {RESOLUTION_SQL} AS Resolution FROM incident_files WHERE line_no > 0)
GROUP BY Resolution ORDER BY rescount DESC, Resolution ASC NULLS LAST LIMIT 10
"""

INCIDENT_CATEGORY_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY catcount DESC, Category ASC NULLS LAST) AS INTEGER) AS pos,
       'column 0: ' || coalesce(Category, 'null') AS line
FROM ({INCIDENT_TOP_CATEGORIES_SQL})
"""

INCIDENT_DISTRICT_WEEKDAY_SQL = f"""
SELECT District, Weekday, count(*) AS incidents, count(*) / sum(count(*)) OVER (PARTITION BY District) AS share
FROM (SELECT {_csv_field_sql(7)} AS District, {_csv_field_sql(4)} AS Weekday FROM incident_files WHERE line_no > 0)
GROUP BY District, Weekday
"""

INCIDENT_HOT_SPOTS_SQL = r"""
WITH p AS (
  SELECT CAST(floor(TRY_CAST(regexp_extract(line, ',([^,"]*),[^,"]*$', 1) AS DECIMAL(38, 20)) * 100) AS INTEGER) AS x,
         CAST(floor(TRY_CAST(regexp_extract(line, ',([^,"]*)$', 1) AS DECIMAL(38, 20)) * 100) AS INTEGER) AS y
  FROM incident_files WHERE line_no > 0
), c AS (SELECT x, y, count(*) AS n FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2),
g AS (SELECT gx.x, gy.y, coalesce(c.n, 0) AS n
      FROM (SELECT unnest(range((SELECT min(x) FROM c), (SELECT max(x) + 1 FROM c))) AS x) gx
      CROSS JOIN (SELECT unnest(range((SELECT min(y) FROM c), (SELECT max(y) + 1 FROM c))) AS y) gy LEFT JOIN c ON c.x = gx.x AND c.y = gy.y),
a AS (SELECT count(*)::DOUBLE AS cells, avg(n) AS m, stddev_pop(n) AS s FROM g),
t AS (SELECT c.x, c.y, c.n, count(*)::DOUBLE AS w, sum(g.n) AS t FROM c JOIN g ON abs(g.x - c.x) <= 1 AND abs(g.y - c.y) <= 1 GROUP BY 1, 2, 3)
SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, n AS incidents, (t - m * w) / nullif(s * sqrt((cells * w - w * w) / nullif(cells - 1, 0)), 0) AS z FROM t, a
"""
