"""Near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

1. Every text becomes its set of word shingles and a MinHash signature.  Texts
   with equal sets are one node from here on.
2. Bands of the signature put similar sets into common buckets.  Sets that are
   tied by buckets form a neighbourhood; every true link lies inside one.
3. Inside a neighbourhood, odd sketches (the signature's samples folded into a
   parity bitmap) give the similarity of two sets from the number of bits in
   which they differ.  Likely pairs are confirmed on the full sets, and a pair
   that is already connected is skipped, so that a group of thousands of copies
   leaves a spanning tree and not all of its pairs.  Large neighbourhoods are
   compared block against block in separate tasks.
4. The links' connected components are the groups of near duplicates.

A link at the threshold shares no band with probability under one in a million
for the default settings; every reported link is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.caches import WordMemo
from tidewater.llm.components import components
from tidewater.llm.words import spaced_words
from tidewater.session import checkpoint_root

SKETCH_BITS = 2048
#: Shingles whose signatures are computed together, so that the arrays stay in the processor's cache.
SHINGLES_AT_ONCE = 1 << 15
#: Shingles of a neighbourhood that one task compares with each other (8 bytes each); a set's sketch counts as 512.
BLOCK_SHINGLES = 1 << 21
SKETCH_SHINGLES = 512


@dataclass(frozen=True)
class Likeness:
    """Which texts count as near duplicates, and how candidates are found."""

    words: int = 5
    percent: int = 80
    bands: int = 76
    rows: int = 8

    @property
    def samples(self) -> int:
        return self.bands * self.rows


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int, hashes: WordMemo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one run, a text without words none."""
    words = spaced_words(text or "")
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total + h[i : len(h) - size + 1 + i])
    return np.unique(total)


def signatures(sets: list[np.ndarray], samples: int) -> np.ndarray:
    """(set, sample) smallest values of each set under ``samples`` random orders; the sets must not be empty."""
    factors = np.random.default_rng(5).integers(1, 1 << 32, (2, samples), dtype=np.uint32) | np.uint32(1)
    out = np.empty((len(sets), samples), np.uint32)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= SHINGLES_AT_ONCE):
            total += len(sets[last])
            last += 1
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        ordered = np.empty_like(values)
        for k in range(samples):
            np.multiply(values, factors[0, k], out=ordered)
            ordered ^= factors[1, k]
            out[first:last, k] = np.minimum.reduceat(ordered, starts)
        first = last
    return out


def band_keys(signature: np.ndarray, like: Likeness) -> np.ndarray:
    """(set, band) 64-bit keys; two sets share a band's key when all of its samples agree."""
    banded = signature.reshape(len(signature), like.bands, like.rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, like.bands + 1, dtype=np.uint64), banded.shape[:2])
    for k in range(like.rows):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
    return keys.view(np.int64)


def odd_sketches(signature: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit, chosen by its number and value."""
    samples = signature.shape[1]
    bit = (_mixed(signature.astype(np.uint64) * np.uint64(samples) + np.arange(samples, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.zeros((len(signature), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(signature))[:, None], bit), 1)
    return np.packbits(flips & 1, axis=1).view(np.uint64)


def differing_bits(similarity: float, samples: int) -> float:
    """Bits in which two sketches differ on average when the sets' similarity is ``similarity``."""
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples * (1 - similarity)))


def spanning_links(sets: list[np.ndarray], like: Likeness, left: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect.

    With ``left`` only pairs of one of the first ``left`` sets and one of the
    others are compared.  A pair is confirmed on the full sets unless their
    sizes or, by a margin of five standard deviations, their sketches rule it out.
    """
    sizes = np.array([len(s) for s in sets])
    signature = signatures(sets, like.samples)
    sketches = odd_sketches(signature)
    least = like.percent / 100
    unlike = least - 5 * np.sqrt(least * (1 - least) / like.samples)
    most_bits = differing_bits(unlike, like.samples) + 5 * np.sqrt(SKETCH_BITS) / 2
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) if left is None else left):
        others = np.arange(i + 1 if left is None else left, len(sets))
        fits = (group[others] != group[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= like.percent * np.maximum(sizes[others], sizes[i]))
        others = others[fits]
        bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        order = np.argsort(bits, kind="stable")
        for j in others[order[: np.searchsorted(bits[order], most_bits, "right")]]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[i], sets[j])
            shared = int((sets[i][np.minimum(at, sizes[i] - 1)] == sets[j]).sum())
            if 100 * shared >= like.percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _signed(docs: DataFrame, like: Likeness) -> DataFrame:
    """(id, n_shingles, node, bands) for every row; the node is a digest of the whole shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordMemo(xxhash.xxh3_64_intdigest)
        for batch in batches:
            sets = [shingles(t.as_py(), like.words, hashes) for t in batch.column("text")]
            full = [k for k, s in enumerate(sets) if len(s)]
            keys = band_keys(signatures([sets[k] for k in full], like.samples), like) if full else np.zeros((0, like.bands), np.int64)
            ends = np.zeros(len(sets) + 1, np.int32)
            ends[np.array(full, int) + 1] = like.bands
            columns = [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, node binary, bands array<long>")


def _neighbourhoods(signed: DataFrame) -> DataFrame:
    """(node, root): nodes tied by common buckets."""
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(hubs.select("bucket", "hub"), "bucket").where("node != hub")
    return components(ties.select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _links(docs: DataFrame, signed: DataFrame, near: DataFrame, like: Likeness) -> DataFrame:
    """(a, b): confirmed links between nodes, enough to connect every group."""
    size = signed.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("id")).alias("owner"), F.first("n_shingles").alias("n"))
    near = near.join(size, "node")
    blocks = near.groupBy("root").agg(F.ceil(F.sum(F.col("n") + SKETCH_SHINGLES) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = near.join(blocks, "root").select("owner", "node", "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    texts = docs.select(F.struct("id").alias("owner"), "text").join(placed, "owner")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = texts.select("node", "root", "block", "text", other).select(
        "node", "text", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def link(table: pa.Table) -> pa.Table:
        hashes = WordMemo(xxhash.xxh3_64_intdigest)
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        found = {}
        for node, text, block in zip(*(table.column(c) for c in ("node", "text", "block"))):
            s = shingles(text.as_py(), like.words, hashes)
            if xxhash.xxh3_128_digest(s.tobytes()) == node.as_py():  # else another row with the owner's identifier
                found[node.as_py()] = (block.as_py() != low, s)
        nodes = sorted(found, key=lambda n: (found[n][0], n))
        left = sum(not found[n][0] for n in nodes) if low != high else None
        links = spanning_links([found[n][1] for n in nodes], like, left) if nodes else []
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()), "b": pa.array([nodes[j] for _, j in links], pa.binary())})

    return pairs.groupBy("root", "low", "high").applyInArrow(link, "a binary, b binary")


def near_duplicates(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others; one row for every input row.

    Columns: ``id``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest identifier of the group (null before all others).  Null texts and
    texts without a word have an empty set and are linked with nothing.  Other
    columns are ignored; the identifier may be a struct.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = _signed(docs, like).withColumn("run", F.spark_partition_id()).checkpoint()
    groups = components(_links(docs, signed, _neighbourhoods(signed), like)).withColumnRenamed("root", "group")
    firsts = signed.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("id")).alias("first"))
    linked = firsts.join(groups, "node")
    group_first = linked.groupBy("group").agg(F.min("first").alias("group_first"))
    of_node = firsts.join(groups.join(group_first, "group"), "node", "left").select("node", F.coalesce("group_first", "first").alias("first"))
    # A set that a third of the documents share has one row for each run here, and its documents join by run.
    of_run = signed.select("node", "run").distinct().join(of_node, "node")
    found = signed.join(of_run, ["node", "run"], "left")
    return found.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first.id")).otherwise(F.col("id")).alias("component_id"))
