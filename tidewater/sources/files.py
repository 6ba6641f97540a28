"""Text datasets as folders of part files: append, compress, compact, list, size.

Operations act on whole folders, never on single files, so they run as
distributed reads and writes: appending adds new part files, compaction
rewrites chosen files into a set number of outputs, and listings come from
the ``binaryFile`` source without reading file contents.
"""

from __future__ import annotations

import math
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.lines import read_lines

PIECE_BYTES = 64 << 20  # what one task writes of a merged file


def _as_text(df: DataFrame, col: str, charset: str) -> DataFrame:
    c = F.col(col)
    if charset.upper().replace("-", "") != "UTF8":
        c = F.encode(c, charset).cast("string")
    return df.select(c.alias("value"))


def append_text(df: DataFrame, path: str, col: str = "line", charset: str = "UTF-8") -> None:
    """Append the lines of ``col`` to the text dataset ``path``, creating it when absent."""
    _as_text(df, col, charset).write.mode("append").text(path)


def write_compressed(df: DataFrame, path: str, codec: str = "gzip", col: str = "line", charset: str = "UTF-8", mode: str = "errorifexists") -> None:
    """Write the lines of ``col`` as text files compressed with ``codec`` (named with its extension)."""
    _as_text(df, col, charset).write.mode(mode).option("compression", codec).text(path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports in file metadata."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _one_slash(fs.makeQualified(jpath).toString())


def _one_slash(uri: str) -> str:
    return "file:/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def relative_path(spark: SparkSession, full: F.Column, root: str) -> F.Column:
    """The part of ``full`` (a file URI) below ``root``."""
    prefix = qualified(spark, root).rstrip("/") + "/"
    norm = F.regexp_replace(full, "^file:/+", "file:/")
    return F.when(norm.startswith(prefix), F.substring(norm, len(prefix) + 1, 1 << 30)).otherwise(full)


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every text file under ``root`` with its path relative to ``root``."""
    lines = read_lines(spark, root)
    return lines.select(relative_path(spark, F.col("path"), root).alias("path"), "line")


def merge_files(spark: SparkSession, src: str, dst: str, contains: str = "", files: int = 1, piece_bytes: int = PIECE_BYTES) -> None:
    """Compact the files under ``src`` whose relative path contains ``contains`` into ``files`` files at ``dst``.

    Files larger than ``piece_bytes`` are written in pieces by many tasks and
    then joined.  Storage that can neither join files nor be written at a given
    place (object stores) gets every file from a single task; so does any
    storage with a ``piece_bytes`` above the size of the files, which HDFS
    needs in encryption zones, where it joins none.
    """
    wanted = F.col("path").contains(contains)
    size = file_inventory(spark, src).where(wanted).agg(F.sum("length")).first()[0] or 0
    pieces = math.ceil(size / files / piece_bytes)
    folder = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    joins = fs.hasPathCapability(folder, "fs.capability.paths.concat")
    in_pieces = pieces > 1 and (joins or fs.getUri().getScheme() == "file")
    lines = read_text_lines(spark, src).where(wanted).select(F.col("line").alias("value"))
    if files > 1 or not in_pieces:  # a single file takes the pieces as they are read
        lines = lines.repartition(files * pieces if in_pieces else files)
    lines.write.option("lineSep", "\n").text(dst)
    if in_pieces:
        written = sorted((f for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())
        for k in range(min(files, len(written))):
            _join_files(spark, fs, written[k::files], joins, piece_bytes)


def _join_files(spark: SparkSession, fs, pieces: list, joins: bool, piece_bytes: int) -> None:
    """Replace ``pieces`` (file statuses of one folder) by one file with their content, named like the first.

    Readers skip the joined file, whose name starts with ``_``, until it is complete.
    """
    paths = [piece.getPath() for piece in pieces]
    joined = spark._jvm.org.apache.hadoop.fs.Path(paths[0].getParent(), f"_{paths[0].getName()}")
    if joins:
        sources = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(paths))
        for k, path in enumerate(paths):
            sources[k] = path
        fs.create(joined).close()
        fs.concat(joined, sources)
    else:
        target, parts = joined.toUri().getPath(), [(piece.getPath().toUri().getPath(), piece.getLen()) for piece in pieces]
        starts = range(0, sum(length for _, length in parts), piece_bytes)
        spark.sparkContext.parallelize(starts, len(starts)).foreach(lambda start: _write_range(target, parts, start, start + piece_bytes))
    for path in paths:
        fs.delete(path, False)
    if not fs.rename(joined, paths[0]):
        raise OSError(f"Cannot rename {joined.toString()} to {paths[0].toString()}")


def _write_range(target: str, parts: list[tuple[str, int]], start: int, end: int) -> None:
    """Write the bytes from ``start`` to ``end`` of the joined ``parts`` (path, length) to their place in ``target``."""
    with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
        out.seek(start)
        first = 0
        for path, length in parts:
            low, high = max(start, first), min(end, first + length)
            if low < high:
                with open(path, "rb") as part:
                    part.seek(low - first)
                    out.write(part.read(high - low))
            first += length


def file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(path, length)`` of every non-empty data file under ``root`` (path relative to it).

    Names starting with ``_`` or ``.`` are skipped; a missing folder gives no rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        files = reader.load(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "path string, length bigint")
        raise
    return files.select(relative_path(spark, F.col("path"), root).alias("path"), F.col("length").cast("bigint"))


def dataset_size(spark: SparkSession, root: str) -> DataFrame:
    """Total bytes of the data files under ``root`` at any depth; 0 when empty or missing."""
    return file_inventory(spark, root).agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))
