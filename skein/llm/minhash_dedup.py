"""Find near-duplicate documents by fast similarity sketches, bands and exact verification.

A sketch has a fixed number of coordinates; two sets agree in a coordinate with
a chance equal to their Jaccard similarity. Instead of hashing every member
once for every coordinate, each round of hashing places every member in one
random coordinate, which keeps the least value of the first round that reached
it. A few rounds fill the sketch of a large set. If coordinates are still empty
after as many rounds as there are coordinates, further rounds put all members
into one coordinate each, so every sketch is filled.

Documents that agree in a whole band of coordinates are candidates. They form
clusters, in which all full sets are compared, in blocks of bounded size. Equal
sets are compared once. Connected components over the exact links are the
groups. Sets are named by their smallest document id, so a group's root is its
smallest document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.set_blocks import block_visits
from skein.llm.shingle_join import block_links, shingle_sets
from skein.llm.word_hashes import mix
from skein.session import scratch_path
from skein.sources.tables import read_table

#: At 85 percent similarity, about three pairs in a million agree in no band.
BANDS = 40
BAND_ROWS = 8
#: Members of sets that are sketched at once.
SKETCHED_AT_ONCE = 1 << 17
EMPTY = np.iinfo(np.uint64).max


def sketch_sets(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set of 64-bit hashes; none may be empty."""
    sketch = np.full((len(sets), size), EMPTY)
    row, member = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    for turn in range(2 * size):
        h = mix(member ^ mix(np.full(1, turn + 1, np.uint64)))
        place = (h % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketch.ravel(), row * size + place, np.uint64(turn << 48) | (h >> np.uint64(16)))
        open_rows = (sketch == EMPTY).any(1)
        if not open_rows.any():
            break
        left = open_rows[row]
        row, member = row[left], member[left]
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of each row; equal only if the whole band is equal, but for chance."""
    parts = mix(sketch).reshape(len(sketch), bands, -1)
    weights = mix(np.arange(1, parts.shape[2] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((parts * weights).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def sketch_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, key, n, same, bands``: size, identity and band keys of each document's n-gram set."""
    def sketched(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array, pa.Array]:
        sizes = np.array([len(s) for s in sets])
        filled = [s for s in sets if len(s)]
        keys = band_keys(sketch_sets(filled, bands * rows), bands).view(np.int64) if filled else np.empty((0, bands), np.int64)
        same = mix(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
        return (pa.array(sizes, pa.int64()), pa.array(same, mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel())))

    def run(batches):
        for batch in batches:
            at, sets, members = 0, [], 0
            for done, grams in enumerate(shingle_sets(batch.column(2), words), 1):
                sets.append(grams)
                members += len(grams)
                if members >= SKETCHED_AT_ONCE or done == batch.num_rows:
                    ids = batch.slice(at, len(sets))
                    yield pa.RecordBatch.from_arrays([*ids.columns[:2], *sketched(sets)],
                                                     names=["doc_id", "key", "n", "same", "bands"])
                    at, sets, members = done, [], 0

    return docs.mapInArrow(run, "doc_id long, key long, n long, same long, bands array<long>")


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """``node, cluster``: any two of ``sets`` (``node, bands``) that share a band are in one cluster."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = banded.join(shared.select("band", "first"), "band").where("node > first")
    return connected_components(links.select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed("root", "cluster")


def minhash_duplicates(docs: DataFrame, words: int = 5, similarity: int = 85, bands: int = BANDS,
                       rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked when their sets of distinct ``words``-word n-grams have
    a Jaccard similarity of at least ``similarity`` percent; ASCII letters compare
    without case. ``component_id`` is the smallest document id that links lead
    to, and ``kept`` marks that document. A text with fewer words has one n-gram
    of all of them; one without words, or null, has none and stands alone. Rows
    without an id are left out. Rows that repeat an id count as linked, and all
    of them are kept if one is. Other columns are ignored; an empty table gives
    no rows. ``bands`` and ``rows`` decide how many links are missed and how many
    pairs are compared in vain.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    text = F.col("text").cast("string")
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    info = stored(sketch_documents(docs, words, bands, rows), "sketches")
    first = F.min(F.struct("doc_id", "key")).alias("first")
    sets = info.where("same is not null").groupBy("same").agg(first, F.first("n").alias("n"), F.first("bands").alias("bands"))
    sets = stored(sets.select("same", F.col("first.doc_id").alias("node"), "first.key", "n", "bands"), "distinct-sets")
    clusters = candidate_clusters(sets)
    visits = block_visits(sets.select("node", "n").join(clusters, "node"))
    wanted = sets.select("node", "key").join(visits, "node")

    def grams(batches):
        for batch in batches:
            found = [s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in shingle_sets(batch.column(2), words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["node", "visits", "grams"])

    once = docs.select("key", "text").join(wanted, "key").dropDuplicates(["key", "node", "visits"])
    full = once.select("node", "visits", "text").mapInArrow(
        grams, "node long, visits array<struct<block:long,i:int,j:int>>, grams binary")
    roots = connected_components(block_links(full, similarity))
    groups = sets.select("same", "node").join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("least"))
    component = F.coalesce("least", "doc_id")
    return info.select("doc_id", "n", "same").join(groups, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def q_minhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 percent of their five-word n-grams, and the one to keep of each group."""
    return minhash_duplicates(read_table(spark, tables_dir, "documents"))
