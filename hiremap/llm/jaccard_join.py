"""Exact near-duplicate groups: all documents linked by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets become one node first. Then prefixes filter the pairs: when a set's
n-grams stand in one global order, rare ones first, two similar sets must share n-grams within short
prefixes, and prefixes that are longer by l - 1 n-grams must share l of them. Every node picks its own
l from 1 to 3 by the estimated cost of its candidates: a longer prefix meets more candidates, but
fewer of them share enough to be verified. A pair needs the smaller l of its two nodes.

The order needs no count of all n-grams. Those with the lowest hashes (a share of the hash range a
little above the prefix length) are counted exactly and sorted by their frequency; the others follow
by hash, and only sets with few n-grams get that far.

Nodes that share a prefix n-gram meet in cells of bounded size, which return links of a spanning
forest instead of all pairs. A hot group is cut into blocks that are compared two by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremap.llm.components import connected_components
from hiremap.llm.hashing import batches, long_list, shingles, words
from hiremap.llm.scratch import key_bitmap, saved, shared_folder, slot, texts_of

LONGEST = 3  # shared prefix n-grams that a node may ask for
VERIFY_COST = 8  # of verifying a candidate, against meeting it once
CELL_NODES, CELL_SHINGLES = 1024, 4_000_000


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes.view(np.int64))
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) > 1 else ordered


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Slices of the batch with each text's sorted n-gram set and its node, a hash of that set."""
    for part in batches(batch, "text"):
        found = words(part.column("text"))
        hashes, sizes = shingles(found, k)
        sets = [_distinct(hashes[b : b + n]) for b, n in zip(found.bounds, sizes, strict=False)]
        digest = b"".join(hashlib.blake2b(s.tobytes(), digest_size=8).digest() for s in sets)
        yield part, sets, np.frombuffer(digest, np.int64)


def _required(n: int, percent: int) -> int:
    """N-grams that a set of n shares with any set similar to it."""
    return -(-n * percent // 100)


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Words are runs without white space, with A-Z lower-cased; a text with fewer than
    ``shingle_words`` words has its whole sequence as its one n-gram. Two documents are linked when
    their sets' intersection is at least ``percent`` percent of the union. ``component_id`` is the
    smallest id that links reach.

    Null and blank texts have no n-grams, and their own id as component. Rows with a null id take
    part and are returned, but do not name a component. Repeated rows are returned each. Other columns
    of ``documents`` are ignored, whatever their names.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark)
    texts = texts_of(documents, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    low_share = 0.7 * (1 - percent / 100) + 0.13
    cut = int(low_share * 2**64) - 2**63 if low_share < 1 else 2**63 - 1

    def summarise(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part, sets, nodes in _sets(batch, shingle_words):
                sizes = np.array([len(s) for s in sets], np.int64)
                low = np.array([np.searchsorted(s, cut) for s in sets], np.int64)
                most = [min(len(s), len(s) - _required(len(s), percent) + LONGEST) for s in sets]
                taken = np.maximum(low, most)
                pool = np.concatenate([s[:t] for s, t in zip(sets, taken, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), pa.array(nodes), pa.array(low),
                     long_list(pool, np.concatenate(([0], np.cumsum(taken))))],
                    ["id", "n", "node", "low", "pool"],
                )

    sets = texts.mapInArrow(summarise, f"id {kind}, n bigint, node bigint, low bigint, pool array<bigint>")
    sets = saved(sets, folder, "sets")
    nodes = (
        sets.where("n > 0")
        .groupBy("node")
        .agg(F.min_by(F.struct("id", "n", "low", "pool"), F.struct(F.isnull("id"), "id")).alias("first"))
        .select("node", "first.*")
    )
    nodes = saved(nodes, folder, "nodes")
    prefixes = saved(_prefixes(nodes, folder, percent, cut), folder, "prefixes")
    links = saved(_links(texts, prefixes, nodes, shingle_words, percent), folder, "links")
    return _named(sets, connected_components(links, folder), folder).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id"
    )


def _prefixes(nodes: DataFrame, folder: str, percent: int, cut: int) -> DataFrame:
    """Of each node that shares prefix n-grams: these, how many a partner must share, and its groups."""
    pool = nodes.select("node", F.explode("pool").alias("token"))
    shared = pool.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # Joins of written tables, so that Spark can split the partition of a very common n-gram.
    shared = saved(shared, folder, "shared")
    of_node = Window.partitionBy("node")
    rare_first = of_node.orderBy(F.col("token") >= cut, "df", "token")
    counted = F.col("token") < cut
    needed = F.expr(f"n - ceil(n * {percent} / 100) + 1")
    hits = (
        pool.join(shared, "token")
        .join(nodes.select("node", "n", "low"), "node")
        .withColumn("needed", needed)
        # N-grams of one node only come first in the order and are not in this table.
        .withColumn("alone", F.col("low") - F.sum(counted.cast("int")).over(of_node))
        .withColumn("at", F.when(counted, F.col("alone") + F.row_number().over(rare_first)).otherwise(1))
    )
    met = [
        F.sum(F.when(F.col("at") < F.col("needed") + length, F.col("df") - 1).otherwise(0)).over(of_node)
        for length in range(1, LONGEST + 1)
    ]
    costs = [m * (1 + VERIFY_COST / length) for length, m in enumerate(met, 1)]
    wanted = F.lit(1)
    for length in range(2, LONGEST + 1):
        cheaper = costs[length - 1] < F.least(*costs[: length - 1]) if length > 2 else costs[1] < costs[0]
        wanted = F.when(cheaper & (F.col("n") - F.col("needed") + 1 >= length), length).otherwise(wanted)
    chosen = hits.withColumn("wanted", wanted).where("at < needed + wanted").select("node", "n", "wanted", "token")
    chosen = saved(chosen, folder, "chosen")
    groups = chosen.groupBy("token").agg(F.count("*").alias("df"), F.min("node").alias("label")).where("df > 1")
    groups = saved(groups, folder, "groups")
    return (
        chosen.join(groups, "token")
        .groupBy("node")
        .agg(
            F.first("n").alias("n"),
            F.first("wanted").alias("wanted"),
            F.collect_list("token").alias("prefix"),
            F.collect_set("label").alias("labels"),
        )
    )


def _links(texts: DataFrame, prefixes: DataFrame, nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between similar nodes, enough of them to connect all that are connected."""
    spark: SparkSession = texts.sparkSession
    members = prefixes.select("node", "n", F.explode("labels").alias("label"))
    blocks = F.greatest(F.ceil(F.count("*") / CELL_NODES), F.ceil(F.sum("n") / CELL_SHINGLES))
    groups = members.groupBy("label").agg(F.count("*").alias("size"), blocks.alias("blocks")).where("size > 1")
    cells = (
        members.join(groups, "label")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node")
    )
    first = prefixes.select("node", "wanted", "prefix").join(nodes.select("node", "id"), "node")
    present = spark.sparkContext.broadcast(key_bitmap(first, "id"))
    kind = texts.schema["id"].dataType.simpleString()

    def fetch(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            batch = batch.filter(pa.array(present.value[batch.column("slot").to_numpy()]))
            for part, sets, own in _sets(batch, k):
                data = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own), data], ["id", "node", "shingles"])

    full = texts.withColumn("slot", slot("id")).mapInArrow(fetch, f"id {kind}, node bigint, shingles binary")
    same = (full["node"] == first["node"]) & full["id"].eqNullSafe(first["id"])
    full = full.join(first, same).select(first["node"], "wanted", "prefix", "shingles")
    return (
        cells.join(full, "node")
        .groupBy("label", "i", "j")
        .applyInArrow(lambda table: _similar(table, percent), "a bigint, b bigint")
    )


def _similar(cell: pa.Table, percent: int) -> pa.Table:
    """A spanning forest of the links within a block (i = j) or between two blocks."""
    node, wanted, block = (cell.column(c).to_numpy() for c in ("node", "wanted", "block"))
    sets = [np.frombuffer(s.as_py(), np.int64) for s in cell.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    stops = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    lists = cell.column("prefix").combine_chunks()
    prefix = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    within = cell.column("i")[0] == cell.column("j")[0]
    in_prefix, in_set = np.zeros(len(prefix), np.int32), np.zeros(len(codes), np.int32)
    root = np.arange(len(node))
    links = []
    for x in range(len(node) - 1):
        rest = slice(x + 1, None)
        in_prefix[prefix[bounds[x] : bounds[x + 1]]] = 1
        common = np.add.reduceat(in_prefix[prefix[bounds[x + 1] :]], bounds[x + 1 : -1] - bounds[x + 1])
        in_prefix[prefix[bounds[x] : bounds[x + 1]]] = 0
        small, large = np.minimum(sizes[x], sizes[rest]), np.maximum(sizes[x], sizes[rest])
        open_ = (common >= np.minimum(wanted[x], wanted[rest])) & (100 * small >= percent * large)
        open_ &= (root[rest] != root[x]) & (within | (block[rest] != block[x]))
        ys = np.flatnonzero(open_) + x + 1
        if not len(ys):
            continue
        mine = codes[stops[x] - sizes[x] : stops[x]]
        in_set[mine] = 1
        theirs = np.concatenate([codes[stops[y] - sizes[y] : stops[y]] for y in ys])
        both = np.add.reduceat(in_set[theirs], np.cumsum(sizes[ys]) - sizes[ys])
        in_set[mine] = 0
        ys = ys[100 * both >= percent * (sizes[x] + sizes[ys] - both)]
        links += [(node[x], node[y]) for y in ys]
        root[np.isin(root, root[ys])] = root[x]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _named(sets: DataFrame, stars: DataFrame, folder: str) -> DataFrame:
    """Name each component by its smallest document id."""
    placed = sets.select("id", "n", "node").join(stars, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    names = placed.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    names = saved(names, folder, "names")
    return placed.join(names, "component", "left").withColumn(
        "component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    )


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near copies among all documents: three-word n-grams, 90 percent similarity."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=3, percent=90)
