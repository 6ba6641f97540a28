"""Benchmark passages in training text, found with DataFrame expressions only.

A benchmark item's passages are all of its runs of ``window`` words, or the
whole item where it is shorter.  They form a hash set that Spark broadcasts to
the tasks reading the corpus, unless it is too large for that.  To look up few
windows, each passage has an anchor, its longest word: a text is split into
words once, the places of anchors are picked out by a bitmap of fixed size, and
only the windows around them are compared word for word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.evaluation import with_computed
from tidewater.session import checkpoint_root, stored

WINDOW = 13
#: ASCII characters that separate words: all but letters and digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Bits of the anchor filter: a word whose bit is set may be an anchor (2 MB; a million anchors let 6 % of other words pass).
ANCHOR_BITS = 1 << 24


def text_words(text: Column) -> Column:
    """Runs of anything but ASCII signs, blanks and control characters, with A to Z lower-cased; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " +"), "")


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def passages(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(passage, length, anchor, offset, items): each distinct passage, its anchor's place in it, and the items, as text, that hold it."""
    item_words = with_computed(items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")), "words", text_words(F.col("text")))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    runs = item_words.where(F.size("words") > 0).select("item", "words", length.alias("length"), starts.alias("start"))
    runs = runs.select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("run"))
    longest = F.array_max(F.transform("run", lambda word, at: F.struct(F.length(word), word.alias("word"), at.alias("at"))))
    return (
        runs.select("item", "length", F.array_join("run", " ").alias("passage"), longest.alias("longest"))
        .groupBy("passage", "length", F.col("longest.word").alias("anchor"), F.col("longest.at").alias("offset"))
        .agg(F.collect_set("item").alias("items"))
    )


def anchor_bit(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(ANCHOR_BITS))


def anchor_filter(known: DataFrame) -> Column:
    """The bitmap of all anchors as a constant array of 64-bit numbers."""
    words = [0] * -(-ANCHOR_BITS // 64)
    places = known.select(anchor_bit(F.col("anchor")).alias("bit")).distinct()
    for at, bits in places.groupBy(F.expr("CAST(bit DIV 64 AS INT)")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))")).collect():
        words[at] = bits
    return F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")


def covered_words(hits: Column) -> Column:
    """Number of words inside any of the (at, length) runs."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def extend(state: Column, hit: Column) -> Column:
        end = F.greatest(state["end"], hit["at"] + hit["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], hit["at"])).cast("long").alias("n"))

    return F.aggregate(F.array_sort(hits), start, extend)["n"]


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of every text comes from the benchmark; one row for every input row.

    Columns: ``id``; ``text_key`` (MD5 of the text); ``n_words``; ``spans``, the
    (at, length) runs of words that are passages; ``n_hit``, the words inside
    them; ``items``, the identifiers, as text and sorted, of the items they come
    from; and ``contaminated``: at least a twentieth of the words are hit.
    Texts that are null or without words are clean.  Items without words are
    ignored, as are other columns and, in ``items``, null identifiers.
    """
    checkpoint_root(docs.sparkSession)
    known = passages(items, window).persist()
    anchors = anchor_filter(known)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = with_computed(texts.select("id", text_key(F.col("text")).alias("text_key"), "text"), "words", text_words(F.col("text")))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))

    def may_be_anchor(at: Column) -> Column:
        bit = anchor_bit(F.get("words", at))
        return F.getbit(F.get(anchors, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

    def around(at: Column) -> Column:
        first = F.greatest(at - (window - 1), F.lit(0))
        return F.struct(at.alias("at"), F.get("words", at).alias("anchor"), first.alias("first"), F.slice("words", first + 1, F.lit(2 * window - 1)).alias("around"))

    read = texts.select("id", "text_key", F.size("words").cast("long").alias("n_words"), F.transform(F.filter(places, may_be_anchor), around).alias("places"), F.spark_partition_id().alias("run"))
    read = read.checkpoint()

    start = F.col("at") - F.col("offset")
    window_text = F.array_join(F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length")), " ")
    looked_up = read.select("text_key", "run", F.explode("places").alias("place")).select("text_key", "run", "place.*")
    found = looked_up.join(known, "anchor").where((start >= 0) & (window_text == F.col("passage")))
    # Copies of a text are counted for each run of the corpus, so that a text with very many copies is spread over tasks.
    spans = found.groupBy("text_key", "run").agg(
        F.collect_set(F.struct(start.alias("at"), "length")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    rows = read.select("id", "text_key", "run", "n_words").join(spans.withColumn("n_hit", covered_words(F.col("spans"))), ["text_key", "run"], "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select(
        "id",
        "text_key",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<at:int,length:int>>")).alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is contaminated, all columns kept."""
    found = contamination(docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), items, window, "id", "text")
    dropped = stored(found.where("contaminated").select(F.col("text_key").alias("dropped_key")).distinct(), "contaminated")
    return docs.join(dropped, text_key(docs[text_col]) == dropped["dropped_key"], "left_anti")
