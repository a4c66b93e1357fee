"""Group documents whose word n-gram sets overlap: an exact Jaccard join.

The join is a sparse matrix product, documents by n-grams times its transpose,
arranged so that only blocks that can hold a link are multiplied.

1. One pass over the texts gives each document's set size and a signature;
   equal sets are one node from here on. It also counts n-grams per hash bucket
   in a table of fixed size, which tells common n-grams from rare ones.
2. With n-grams ordered rarest first, two sets can reach the threshold only if
   they share one of the first few. Only those are shuffled, and only those
   that two nodes share are kept.
3. Nodes sharing many of these form a cluster. If several clusters share a rare
   n-gram, its nodes also join the cluster that has it most often, so every two
   nodes that may be linked meet somewhere. A node without a partner of fitting
   size in a cluster is not sent there.
4. Clusters grow with the corpus, so they are sent short sketches, not sets. In a
   sketch each n-gram flips one bit: two sets differ in at least as many n-grams
   as their sketches in bits. Nodes that may be linked by this bound form groups.
5. Only the sets of these groups are sent, most of them once. Each group's
   incidence matrix is multiplied in blocks; overlap counts below the bound that
   follows from the two set sizes are discarded. A block returns a spanning tree
   of its links, so a group of n near copies yields n links, not n * n.
6. Connected components over all links give the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.key_marks import key_marks, with_marked_keys
from skein.llm.set_blocks import block_visits
from skein.llm.word_hashes import WHITE_SPACE, mix, words_of
from skein.session import scratch_folder, scratch_path
from skein.sources.tables import read_table

SKETCH_BITS = 22
SKETCH_PARTS = 64
#: N-grams per multiplication.
BLOCK_COLUMNS = 4096
#: The fewest bits of a set's sketch; a larger set has one bit for every n-gram at least.
SKETCH_LENGTH = 1024
#: Half a block of sketches: so many of them, or so many n-grams of all their sets.
PART_SKETCHES = 2048
PART_SKETCHED = 1 << 22


def shingle_sets(texts: pa.Array, words: int):
    """Yield each row's distinct n-gram hashes, sorted; shorter texts have one n-gram of all their words."""
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for found in words_of(texts, WHITE_SPACE):
        h = found.hashes()
        grams = np.zeros(max(len(h) - words + 1, 0), np.uint64)
        for k in range(words):
            grams += h[k:k + len(grams)] * weights[k]
        grams = mix(grams)
        at = 0
        for n in found.counts:
            if n >= words:
                yield np.unique(grams[at:at + n - words + 1])
            else:
                yield mix(np.full(min(n, 1), (h[at:at + n] * weights[:n]).sum(dtype=np.uint64) + np.uint64(n)))
            at += n


def sketch(s: np.ndarray) -> bytes:
    """A bit string in which each n-gram flips one bit; its length is a power of two."""
    length = max(SKETCH_LENGTH, 1 << len(s).bit_length())
    return np.packbits(np.bincount((s & np.uint64(length - 1)).astype(np.int64), minlength=length) & 1).tobytes()


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits each row of ``a`` differs from each row of ``b``; longer rows are folded to the shorter length."""
    length = min(a.shape[1], b.shape[1])
    a, b = (np.bitwise_xor.reduce(x.reshape(len(x), -1, length), axis=1) for x in (a, b))
    a, b = (np.unpackbits(x, axis=1).astype(np.float32) * 2 - 1 for x in (a, b))
    return (length * 8 - a @ b.T) / 2


def summarize_sets(docs: DataFrame, words: int, path: str) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, key, n, node, bits`` of each document, stored at ``path``, and the rarity class of each hash bucket.

    ``bits`` is the sketch of the document's set.
    """
    part = (1 << SKETCH_BITS) // SKETCH_PARTS

    def run(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sizes, nodes, bits = [], [], []
            for s in shingle_sets(batch.column(2), words):
                sizes.append(len(s))
                bits.append(sketch(s))
                nodes.append(int(mix(s[:1] * 0 + s.sum(dtype=np.uint64)).view(np.int64)[0]) if len(s) else None)
                np.add.at(counts, (s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
            none = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(nodes, pa.int64()), pa.array(bits, pa.binary()), *none], names=names)
        blobs = np.minimum(counts, 255).astype(np.uint8).reshape(SKETCH_PARTS, part)
        none = [pa.nulls(SKETCH_PARTS, pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*none, pa.nulls(SKETCH_PARTS, pa.binary()), pa.array(range(SKETCH_PARTS), pa.int32()),
                                          pa.array([b.tobytes() for b in blobs], pa.binary())], names=names)

    names = ["doc_id", "key", "n", "node", "bits", "part", "counts"]
    spark = docs.sparkSession
    docs.select("doc_id", "key", "text").mapInArrow(
        run, "doc_id long, key long, n long, node long, bits binary, part int, counts binary").write.parquet(path)
    stored = spark.read.parquet(path)

    def add(key, batches):
        total = np.zeros(part, np.uint64)
        for batch in batches:
            for blob in batch.column("counts"):
                total += np.frombuffer(blob.as_py(), np.uint8)
        classes = np.ceil(np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([key[0].cast(pa.int32()) if isinstance(key[0], pa.Array)
                                          else pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([classes.tobytes()], pa.binary())], names=["part", "classes"])

    sums = stored.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(
        lambda key, table: pa.Table.from_batches(add(key, table.to_batches())), "part int, classes binary")
    rarity = np.zeros((SKETCH_PARTS, part), np.uint8)
    for row in sums.collect():  # 4 MB for any corpus
        rarity[row["part"]] = np.frombuffer(row["classes"], np.uint8)
    return stored.where("part is null").drop("part", "counts"), rarity.ravel()


def _ordered(s: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """A set's n-grams as numbers that sort rarest first."""
    common = rarity[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
    return np.sort((common << np.uint64(58)) | (s & np.uint64((1 << 58) - 1)))


def rare_shingles(docs: DataFrame, words: int, similarity: int, rarity) -> DataFrame:
    """``gram, node``: the rarest n-grams of each set, of which any partner must share one."""
    def run(batches):
        for batch in batches:
            seen, grams, nodes = set(), [], []
            for s in shingle_sets(batch.column(0), words):
                n = len(s)
                if n and (node := int(mix(s[:1] * 0 + s.sum(dtype=np.uint64)).view(np.int64)[0])) not in seen:
                    seen.add(node)
                    first = n - -(-n * similarity // 100) + 1
                    grams.append(_ordered(s, rarity.value)[:first])
                    nodes.append(np.full(first, node))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in ([g.view(np.int64) for g in grams], nodes)],
                    names=["gram", "node"])

    return docs.select("text").mapInArrow(run, "gram long, node long")


def _spanning_tree(nodes: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every component of the graph whose adjacency matrix is ``linked``."""
    links, todo = [], np.ones(len(nodes), bool)
    for start in range(len(nodes)):
        if todo[start]:
            todo[start], frontier = False, [start]
            while frontier:
                at = frontier.pop()
                reached = np.flatnonzero(linked[at] & todo)
                todo[reached] = False
                links += [(int(nodes[at]), int(nodes[r])) for r in reached]
                frontier += reached.tolist()
    return links


def _as_links(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def possible_links(sketches: DataFrame, similarity: int) -> DataFrame:
    """Links ``a, b`` that span each block's components of sets that may be linked, as far as size and sketch tell.

    ``sketches`` has ``visits, node, n, bits``.
    """
    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("n").to_numpy()
        found, groups = table.column("bits").to_pylist(), {}
        for at, bits in enumerate(found):
            groups.setdefault(len(bits), []).append(at)
        parts = [(np.array(g[k:k + 512]), np.frombuffer(b"".join(found[i] for i in g[k:k + 512]), np.uint8).reshape(-1, length))
                 for length, g in groups.items() for k in range(0, len(g), 512)]
        linked = np.zeros((len(sizes), len(sizes)), bool)
        for i, (mine, a) in enumerate(parts):
            for other, b in parts[i:]:
                x, y = sizes[mine][:, None], sizes[other]
                near = np.minimum(x, y) * 100 >= np.maximum(x, y) * similarity
                if near.any():
                    near &= differing_bits(a, b) * (100 + similarity) <= (x + y) * (100 - similarity)
                    linked[np.ix_(mine, other)], linked[np.ix_(other, mine)] = near, near.T
        return _as_links(_spanning_tree(table.column("node").to_numpy(), linked))

    placed = sketches.select(F.explode("visits").alias("v"), "node", "n", "bits").select("v.*", "node", "n", "bits")
    return placed.groupBy("block", "i", "j").applyInArrow(run, "a long, b long")


def _spanning_links(nodes: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """A spanning tree of every component that the links among these sets form."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    renumber = np.cumsum(count > 1) - 1
    row, column = row[shared], renumber[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)))  # 64 bits, as the products below pass what 32 bits hold exactly
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        block = np.zeros((len(sets), min(BLOCK_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        block[row[lo:hi], column[lo:hi] - first] = 1
        overlap += block @ block.T
    linked = overlap * (100 + similarity) >= (sizes[:, None] + sizes) * similarity
    return _spanning_tree(nodes, linked)


def block_links(sets: DataFrame, similarity: int) -> DataFrame:
    """The links ``a, b`` that span each block's components; ``sets`` has ``visits, node, grams``."""
    def run(table: pa.Table) -> pa.Table:
        found = []
        for g in table.column("grams"):
            six = np.frombuffer(g.as_py(), np.uint8).reshape(-1, 6)  # the upper 48 bits of each hash
            found.append(np.pad(six, ((0, 0), (2, 0))).view(np.uint64).ravel())
        return _as_links(_spanning_links(table.column("node").to_numpy(), found, similarity))

    placed = sets.select(F.explode("visits").alias("v"), "node", "grams").select("v.*", "node", "grams")
    return placed.groupBy("block", "i", "j").applyInArrow(run, "a long, b long")


def _clusters(shared: DataFrame) -> DataFrame:
    """``node, cluster``: the smallest node of most of a node's shared n-grams, followed two steps."""
    votes = shared.groupBy("node", "owner").count()
    owners = votes.groupBy("node").agg(F.max_by("owner", F.struct("count", "owner")).alias("cluster"))
    for _ in range(2):
        above = owners.select(F.col("node").alias("cluster"), F.col("cluster").alias("above"))
        owners = owners.join(above, "cluster").select("node", F.col("above").alias("cluster"))
    return owners


def _within_several(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The rows whose ``key`` has more than one ``value``, with the smallest as ``owner``."""
    same = Window.partitionBy(key)
    ends = rows.withColumn("owner", F.min(value).over(same)).withColumn("_high", F.max(value).over(same))
    return ends.where("owner < _high").drop("_high")


def _guests(mixed: DataFrame) -> DataFrame:
    """``node, cluster``: for n-grams that several clusters have, their nodes join the commonest one.

    So any two nodes that share a rare n-gram meet in a cluster, without forming pairs.
    """
    votes = mixed.groupBy("gram", "cluster").count()
    host = votes.groupBy("gram").agg(F.max_by("cluster", F.struct("count", "cluster")).alias("host"))
    return mixed.join(host, "gram").select("node", F.col("host").alias("cluster")).distinct()


def _with_partner(members: DataFrame, similarity: int) -> DataFrame:
    """The rows of ``members`` (``node, cluster, n``) whose cluster has another set of a size that may be linked.

    Sizes are counted in steps of the largest ratio that a link allows, so partners are at most one step apart.
    """
    ratio = math.log(100 / similarity) * (1 + 1e-9) if similarity < 100 else 1e-9
    members = members.withColumn("step", F.floor(F.log("n") / ratio))
    filled = members.groupBy("cluster", "step").agg(F.count(F.lit(1)).alias("m"))
    around = filled.select("cluster", "m", F.explode(F.array([F.col("step") + k for k in (-1, 0, 1)])).alias("step"))
    around = around.groupBy("cluster", "step").agg(F.sum("m").alias("m")).where("m > 1")
    return members.join(around, ["cluster", "step"], "left_semi").select("node", "cluster", "n")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, doc_key, is_first`` for each row of ``docs`` (``doc_id, text``).

    Two documents are linked when their sets of distinct ``words``-word n-grams
    have a Jaccard similarity of at least ``similarity`` percent; ASCII letters
    compare without case. ``component_id`` is the smallest document id that links
    lead to. A text with fewer words has one n-gram of all of them; one without
    words, or null, has none and stands alone. Repeated rows are linked like any
    equal texts, and a null id is no component's id while another one is there.
    ``is_first`` marks the document that stands for its component; ``doc_key``
    identifies a document by id and text, so rows repeating both share the mark.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("key"), text.alias("text"))
    result = scratch_path(spark, "near-duplicates")
    with scratch_folder(spark, "shingle-join") as base:
        _grouped(docs, words, similarity, base).write.parquet(result)
    return spark.read.parquet(result)


def _grouped(docs: DataFrame, words: int, similarity: int, base: str) -> DataFrame:
    """The result for cleaned ``docs`` (``doc_id, key, text``), from intermediate data in the folder ``base``."""
    spark = docs.sparkSession
    info, rarity = summarize_sets(docs, words, f"{base}/sets")
    rarity = spark.sparkContext.broadcast(rarity)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    rare = rare_shingles(docs, words, similarity, rarity)
    shared = stored(_within_several(rare, "gram", "node").distinct(), "shared-shingles")
    clusters = stored(_clusters(shared), "clusters")
    mixed = stored(_within_several(shared.drop("owner").join(clusters, "node"), "gram", "cluster").drop("owner"), "mixed-shingles")
    members = clusters.unionByName(_guests(mixed)).distinct()
    nodes = info.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    partnered = _with_partner(members.join(nodes.select("node", "n"), "node"), similarity)
    sketches = block_visits(partnered, PART_SKETCHES, PART_SKETCHED).join(nodes, "node")
    groups = connected_components(possible_links(sketches, similarity), f"{base}/groups").withColumnRenamed("root", "cluster")
    visits = block_visits(groups.join(nodes.select("node", "n"), "node"))
    keys = stored(info.groupBy("node").agg(F.min("key").alias("key")).join(visits, "node"), "visits")
    marks = spark.sparkContext.broadcast(key_marks(keys))

    def sent_sets(batches):
        for batch in batches:
            batch = with_marked_keys(batch, marks.value)
            sets = [s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["key", "grams"])

    sets = docs.select("key", "text").mapInArrow(sent_sets, "key long, grams binary")
    sets = sets.join(keys, "key").dropDuplicates(["key", "node", "visits"])
    roots = connected_components(block_links(sets, similarity), f"{base}/components")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("key").alias("doc_key"))
    nodes = info.where("node is not null").groupBy("node").agg(F.min(place).alias("least")).join(roots, "node", "left")
    nodes = nodes.select("node", "least", F.coalesce("root", "node").alias("root"))
    least = nodes.groupBy("root").agg(F.min("least").alias("first"))
    found = nodes.join(least, "root").select("node", "first")
    return info.join(found, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.col("key").alias("doc_key"), F.coalesce(F.col("first.doc_key") == F.col("key"), F.lit(True)).alias("is_first"))


def q_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by five-word n-grams."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("doc_key")
