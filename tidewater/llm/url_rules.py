"""Allow and block rules for URLs, applied in one sorted sweep of built-in functions.

A rule names a host and the beginning of a path; it fits that host, its
subdomains and every path that begins so.  Of all fitting rules the longest
decides.

With its host reversed, label by label, a rule is a prefix, and the keys that
begin with it form an interval.  The intervals of one host are nested or apart.
Every URL takes part at each of its host's parents that has rules.  Rules and
URLs are sorted together; a running sum of opened and closed intervals tells how
many rules are active at a URL, which is the height of the stack, and the last
rule opened at that height is the one on its top.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

RULE_SCHEMA = "verdict string, host string, path string"


def _behind_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased; empty for a null url or one without ``://``."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty for a null url or one without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def parent_keys(host: Column) -> Column:
    """The host and all its parents, each reversed: ``org.example.www``, ``org.example`` and ``org``; none for an empty host."""
    labels = F.reverse(F.split(host, r"\."))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    )


def host_key(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _usable(rules: DataFrame) -> DataFrame:
    """Each (site, path) once; where rules contradict each other, a block wins."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    named = rules.where("host != '' AND verdict IS NOT NULL").select("verdict", host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    return named.groupBy(host_key(F.col("host")).alias("site"), "host", "path").agg(F.max("verdict").alias("verdict"))


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL; one row for every input row.

    ``rules`` has columns verdict (``allow`` or ``block``), host and path.
    Columns: ``id``, ``host``, ``path``, ``rule`` (host and path of the longest
    fitting rule, of equally long ones that with the longer host; null if none
    fits) and ``verdict``, the rule's or else ``otherwise``.  Null urls and urls
    without a host fit no rule.  Rules without a host or verdict are ignored, a
    null path counts as empty, and other columns are ignored.

    A host that holds more than its share of the URLs is dealt over several
    sweeps, each with a copy of that host's rules.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rules = _usable(rules).persist()
    rules.count()  # now Spark knows their size, and sends few rules to the URLs instead of gathering the URLs by host

    asked = rows.select("row", "path", F.explode(parent_keys(F.col("host"))).alias("site")).join(rules.select("site").distinct(), "site", "left_semi")
    sweeps = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = asked.groupBy("site").agg(F.count("*").alias("n")).persist()
    share = max((counts.agg(F.sum("n")).first()[0] or 0) / sweeps, 1)
    # Fewer sites than sweeps hold more than a sweep's share, so they can be broadcast.
    crowded = F.broadcast(counts.where(F.col("n") > share).select("site", F.ceil(F.col("n") / share).cast("int").alias("copies")))
    copies = F.coalesce("copies", F.lit(1))

    key, rule = F.col("path").cast("binary"), F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"), "host", "path", "verdict")
    dealt = rules.join(crowded, "site", "left").select("site", F.explode(F.sequence(F.lit(0), copies - 1)).alias("sweep"), key.alias("key"), rule.alias("rule"))
    none = F.lit(None)
    opened = dealt.select("site", "sweep", "key", F.lit(1).alias("step"), "rule", none.cast("long").alias("row"))
    # No text holds the byte 0xFF, so this key is behind all paths that begin with the rule's.
    closed = dealt.select("site", "sweep", F.concat("key", F.lit(b"\xff")), F.lit(-1), none, none)
    urls = asked.join(crowded, "site", "left").select("site", F.pmod("row", copies).cast("int"), key, F.lit(0), none, "row")

    order = [F.col("key"), F.col("step").desc()]
    height = F.sum("step").over(Window.partitionBy("site", "sweep").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    top = F.last("rule", ignorenulls=True).over(Window.partitionBy("site", "sweep", "height").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    swept = opened.union(closed).union(urls).withColumn("height", height).withColumn("top", top)
    found = swept.where("row IS NOT NULL AND height > 0").groupBy("row").agg(F.max("top").alias("top"))
    return rows.join(found, "row", "left").select(
        "id", "host", "path", F.concat("top.host", "top.path").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict")
    )
