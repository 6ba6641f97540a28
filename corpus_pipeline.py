"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, as read back from a
Parquet table, and returns those that it keeps; the last one returns the place
of every piece of text in the training sequences.  A table may be split into
other partitions each time it is read, so stages tell rows apart by their places
in the table's files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language
from tidewater.llm.decontamination import without_contaminated
from tidewater.llm.exact_duplicates import exact_duplicates
from tidewater.llm.jobs import sequences_of
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.session import new_work_dir, stored
from tidewater.sources.tables import read_table


def with_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(id, doc): every row with an identifier of its own, the same whenever and however the table is read.

    The identifier tells rows apart even where ``doc_id`` repeats; rows sort by
    ``doc_id`` first.  Documents that are not read from Parquet files are stored
    in the work folder.
    """
    try:
        docs.select("_metadata.row_index").schema
    except AnalysisException:
        path = new_work_dir(spark, "documents")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    row_id = F.struct("doc_id", "_metadata.file_path", "_metadata.row_index")
    return docs.select(row_id.alias("id"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))


def drop_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose identifier is not in ``dropped.id``."""
    return rows.join(stored(dropped, "dropped"), "id", "left_anti").select("doc.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one of the corpus's languages, and name the language where it is missing."""
    return language.in_languages(docs, language.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space."""
    rows = with_ids(spark, docs)
    found = exact_duplicates(rows.select("id", "doc.text"), id_col="id")
    return drop_rows(rows, found.where("id != keep_id").select("id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree to 80 % or more."""
    rows = with_ids(spark, docs)
    found = near_duplicates(rows.select("id", "doc.text"), id_col="id")
    return drop_rows(rows, found.where("id != component_id").select("id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in sequences of 2048 tokens."""
    return sequences_of(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's output is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
