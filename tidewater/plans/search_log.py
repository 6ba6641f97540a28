"""Search-log jobs: ingest, per-user counts, tops, hourly volume, click positions.

Every job starts from the raw line table and keeps only valid lines (six
tab-separated fields with integer rank and sequence); retry copies and
repeated lines count every time they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.aggregates import heavy_hitters, match_rate, top_k
from tidewater.operators.frequent_sets import frequent_sets
from tidewater.operators.recommend import recommend_unseen
from tidewater.session import job_database, stored
from tidewater.sources.files import relative_path
from tidewater.sources.lines import file_path, save_parsed
from tidewater.sources.searchlog import parse_search_log, valid_search_log
from tidewater.sources.tables import read_table, save_table
from tidewater.streaming.sinks import parsed_writer, run_checkpointed


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_search_log(read_table(spark, data_dir, "query_log"))


def ingest_search_log(lines: DataFrame, table: str, quarantine_table: str) -> None:
    """Parse the log once and keep rows and rejected lines as tables, replacing earlier runs."""
    save_parsed(parse_search_log(lines), table, quarantine_table)


def search_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log into its database and return the parsed table; a rerun replaces it."""
    db = job_database(spark, "search_log")
    ingest_search_log(read_table(spark, data_dir, "query_log"), f"{db}.search_log", f"{db}.search_log_rejects")
    return spark.table(f"{db}.search_log")


def without_retried_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (path, line_no, line) without those of retried uploads that their folder holds already.

    A file named ``retry-...`` repeats an upload.  Its line stays only where no
    other upload of the folder has an equal one, and of several retries the one
    with the smallest path keeps it.  Uploads that are not retries stay whole:
    only the lines found in retries are looked up in them.
    """
    name = F.substring_index("path", "/", -1)
    placed = lines.select("path", "line_no", "line", F.left("path", F.length("path") - F.length(name)).alias("folder"), name.startswith("retry-").alias("retry"))
    uploads, retries = placed.where("NOT retry"), placed.where("retry")
    retried = stored(retries.groupBy("folder", "line").agg(F.min("path").alias("path")), "retried_lines")
    present = uploads.join(retried.select("folder", "line"), ["folder", "line"], "left_semi").select("folder", "line").distinct()
    missing = retried.join(present, ["folder", "line"], "left_anti")
    return uploads.union(retries.join(missing, ["folder", "line", "path"], "left_semi").select(uploads.columns)).select("path", "line_no", "line")


def search_log_merge_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with retried uploads merged in, as table ``search_log.merged_lines``, which a rerun replaces."""
    table = f"{job_database(spark, 'search_log')}.merged_lines"
    save_table(without_retried_lines(read_table(spark, data_dir, "query_log")), table)
    return spark.table(table)


# Searches per user, asked of a view through SQL.
USER_COUNTS_SQL = "SELECT UserID, count(*) AS PotNum FROM {view} GROUP BY UserID"


def search_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per user (UserID, PotNum) through SQL over a temporary view."""
    view = "search_log_view"
    search_log(spark, data_dir).withColumnRenamed("user_id", "UserID").createOrReplaceTempView(view)
    return spark.sql(USER_COUNTS_SQL.format(view=view))


def search_log_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` parsed rows by (path, line_no)."""
    return search_log(spark, data_dir).orderBy("path", "line_no").limit(n)


def search_top_queries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most searched query words (rank, query_word, searches)."""
    counts = search_log(spark, data_dir).groupBy("query_word").agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, "searches", "query_word", k).select(F.col("rank").cast("int"), "query_word", "searches")


def search_top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most searches (rank, user_id, searches)."""
    counts = search_log(spark, data_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("searches"))
    return top_k(counts, "searches", "user_id", k).select(F.col("rank").cast("int"), "user_id", "searches")


def search_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and distinct users per hour named by a well-formed access time.

    Users are counted in two steps, (hour, user) then hour, so each step is a
    partial-then-final aggregate and a heavy user collapses map-side.
    """
    log = search_log(spark, data_dir)
    hour = F.when(
        F.col("access_time").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.substring("access_time", 1, 2).cast("int"),
    )
    per_user = (
        log.select(hour.alias("hour"), "user_id")
        .where(F.col("hour").between(0, 23))
        .groupBy("hour", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("hour").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("users"))


def search_sessions_per_user(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Searches and sessions per user; a session ends after ``gap_seconds`` without a search.

    Only lines whose access time is a well-formed ``HH:MM:SS`` take part.
    Searches are first reduced to distinct (user, second of day) rows with a
    count, at most 86,400 per user whatever the log size, and only those rows
    are ordered per user to find the gaps that start new sessions.
    """
    log = search_log(spark, data_dir)
    well_formed = F.col("access_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    second = (
        F.substring("access_time", 1, 2).cast("int") * 3600
        + F.substring("access_time", 4, 2).cast("int") * 60
        + F.substring("access_time", 7, 2).cast("int")
    )
    per_second = log.where(well_formed).groupBy("user_id", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    previous = F.lag("second").over(Window.partitionBy("user_id").orderBy("second"))
    starts = per_second.withColumn("start", (previous.isNull() | (F.col("second") - previous > gap_seconds)).cast("int"))
    return starts.groupBy("user_id").agg(F.sum("n").alias("searches"), F.sum("start").cast("bigint").alias("sessions"))


def search_next_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users go on from one query word to another, and how many users do.

    A user's searches are the distinct (second, word) pairs in order of time
    and word.  They are ordered within each minute; the last search of a minute
    then meets the first one of the user's next active minute, of which there
    are at most 1,440, so a user with very many searches is spread over tasks.
    """
    log = search_log(spark, data_dir)
    well_formed = F.col("access_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    searches = log.where(well_formed).select("user_id", F.substring("access_time", 1, 5).alias("minute"), "access_time", "query_word").distinct()
    search = F.struct("access_time", "query_word")
    in_minute = Window.partitionBy("user_id", "minute").orderBy("access_time", "query_word")
    steps = searches.select("user_id", "query_word", F.lead("query_word").over(in_minute).alias("next_word"))
    edges = searches.groupBy("user_id", "minute").agg(F.min(search)["query_word"].alias("first"), F.max(search)["query_word"].alias("last"))
    between = edges.select("user_id", F.col("last").alias("query_word"), F.lead("first").over(Window.partitionBy("user_id").orderBy("minute")).alias("next_word"))
    per_user = steps.union(between).where("query_word != next_word").groupBy("query_word", "next_word", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("query_word", "next_word").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("users"))


def clicked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, host, searches): the result hosts that each user clicked; a search uploaded twice counts once."""
    clicks = search_log(spark, data_dir).select("user_id", F.substring_index("hit_url", "/", 1).alias("host"), "access_time", "query_word")
    return clicks.where("host != ''").distinct().groupBy("user_id", "host").agg(F.count("*").alias("searches"))


def search_host_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """``n`` result hosts for every user that they haven't clicked yet, learned from which users click which hosts."""
    clicked = clicked_hosts(spark, data_dir).withColumn("strength", F.log1p("searches"))
    return recommend_unseen(clicked, "user_id", "host", "strength", n)


def search_host_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of result hosts that at least five users and 0.5 % of all users click; ``hosts`` are joined by commas."""
    sets = frequent_sets(clicked_hosts(spark, data_dir), "user_id", "host", least_users=5, one_in=200)
    return sets.select(F.array_join("items", ",").alias("hosts"), "size", "users")


def search_click_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per hit rank and their share of all valid searches."""
    log = search_log(spark, data_dir)
    per_rank = log.groupBy("hit_rank").agg(F.count(F.lit(1)).alias("searches"))
    # Ranks are few: the total is a sum over their counts, so the log is read once.
    total = F.sum("searches").over(Window.partitionBy())
    return per_rank.select("hit_rank", "searches", (F.col("searches") / total).alias("share"))


def first_result_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of searches whose clicked result was the first one."""
    return match_rate(search_log(spark, data_dir), F.col("hit_rank") == 1)


def approx_distinct_search_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users (relative standard deviation ``rsd``)."""
    return search_log(spark, data_dir).agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_hit_rank_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of hit rank from a mergeable quantile sketch.

    ``percentile_approx`` with accuracy 10000 bounds the rank error by n/10000.
    """
    qs = [0.5, 0.9, 0.99]
    est = search_log(spark, data_dir).agg(F.percentile_approx("hit_rank", qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("hit_rank")))
    ).select(F.col("q").cast("double"), F.col("hit_rank").cast("int"))


def approx_top_query_words(spark: SparkSession, data_dir: str, support: float = 0.0075) -> DataFrame:
    """Query words whose estimated count reaches ``support`` of all valid searches.

    With support 0.75% every word above 1% is reported and none below 0.5%.
    """
    hitters = heavy_hitters(search_log(spark, data_dir), "query_word", support)
    return hitters.select("query_word", F.col("n").alias("searches"))


def ingest_search_log_files(spark: SparkSession, folder: str, target: str, work: str) -> None:
    """Stream the log files arriving under ``folder`` into ``target``, rows and rejects in one table (see ``apart``).

    One query writes both.  Its file source remembers the files it has read in
    the checkpoint and its file sink commits each batch once, so a restart with
    the same ``work`` folder reads only new files and never writes a line twice.
    """
    raw = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            relative_path(spark, file_path(), folder).alias("path"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
        )
    )
    run_checkpointed(parsed_writer(parse_search_log(raw), target), f"{work}/checkpoint")
