"""Short rules over coded fields that tell one class of rows from the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def short_rules(
    cases: DataFrame, fields: Sequence[str], values: Sequence[str], label: str, classes: Sequence[str], least_percent: int = 5, right_percent: int = 90
) -> DataFrame:
    """(conditions, class, covered, correct): rules that hold and become wrong or rare when conditions are dropped.

    A condition is ``field=value`` for one of ``values``.  A rule holds when it
    covers ``least_percent`` of all rows and ``right_percent`` of those have its
    class.  Equal rows are merged first, so what follows depends on the number
    of fields and values only and not on the number of rows.
    """
    checkpoint_root(cases.sparkSession)
    coded = cases.select(*(F.when(F.col(f).isin(*values), F.col(f)).alias(f) for f in fields), F.col(label).alias("class"))
    merged = coded.groupBy(*fields, "class").agg(F.count("*").alias("n")).withColumn("total", F.sum("n").over(Window.partitionBy()))
    met = F.array(*(F.when(F.grouping(f) == 0, F.concat(F.lit(f"{f}="), F.coalesce(f, F.lit("?")))) for f in fields))
    right = F.array(*(F.struct(F.lit(c).alias("class"), F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(0)).alias("correct")) for c in classes))
    unknown = sum((((F.grouping(f) == 0) & F.col(f).isNull()).cast("int") for f in fields), F.lit(0))
    covers = merged.cube(*fields).agg(F.array_compact(met).alias("conditions"), unknown.alias("unknown"), F.sum("n").alias("covered"), F.max("total").alias("total"), right.alias("right"))
    rules = covers.where("unknown = 0 AND size(conditions) > 0").select("conditions", "covered", "total", F.inline("right"))
    rules = rules.where((F.col("covered") * 100 >= F.col("total") * least_percent) & (F.col("correct") * 100 >= F.col("covered") * right_percent)).checkpoint()
    some = rules.where("size(conditions) > 1").select("class", "conditions", F.explode(F.expr("sequence(1L, (1L << size(conditions)) - 2)")).alias("chosen"))
    some = some.withColumn("shorter", F.expr("filter(conditions, (c, i) -> bit_get(chosen, i) = 1)"))
    longer = some.join(rules.select("class", F.col("conditions").alias("shorter")), ["class", "shorter"], "left_semi")
    return rules.join(longer, ["class", "conditions"], "left_anti").select("conditions", "class", "covered", "correct")
