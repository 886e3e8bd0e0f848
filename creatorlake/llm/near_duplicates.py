"""Near-duplicate documents, by a chosen-path similarity join of their sets of shingles.

A document's set holds its distinct runs of ``n`` lower-cased words; a shorter document is one
run. Two documents are linked if their sets' intersection is at least 80 % of their union, and
groups are what links connect. Texts with equal sets are one from the start.

Candidates come from trees that are independent of each other. At each node, documents branch
by their smallest token under some hash functions, so that similar sets take the same path with
a chance equal to their similarity. Branching goes on where many documents meet; where few do,
all are compared by their smallest tokens, and where most are alike, they are kept together. What
looks similar is gathered in clusters, each set once, and links are confirmed on full sets; a
large cluster is compared block by block.

Null texts and texts without words are linked with nothing. Repeated rows are in one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import with_text_columns
from creatorlake.llm.components import connected_components
from creatorlake.llm.words import WHITE_SPACE, Words, phrase_hashes
from creatorlake.sources.tables import table_path
from creatorlake.warehouse import Warehouse

FUNCTIONS = 32
_FACTORS = np.random.default_rng(11).integers(1, 2**62, FUNCTIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# Rows up to which a table of two numbers a row is sent to all tasks instead of being shuffled.
SMALL_ROWS = 1_000_000
# Sets of a large node whose smallest tokens show how alike the node's sets are.
SAMPLE = 500


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The hashed shingles of each text, sorted and distinct."""
    words = Words(texts, WHITE_SPACE, fold_case=True)
    hashes = words.hashes()
    for at, end in zip(words.first[:-1], words.first[1:]):
        yield np.unique(phrase_hashes(hashes[at:end], min(n, max(int(end - at), 1))))


def describe(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id`` and ``minima``, the smallest token per function."""

    def compute(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        sizes, ids, minima = [], [], []
        for tokens in shingle_sets(texts, n):
            sizes.append(len(tokens))
            ids.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
            low = np.full(FUNCTIONS, np.iinfo(np.uint64).max)
            for at in range(0, len(tokens), 4096):
                low = np.minimum(low, (tokens[at : at + 4096] * _FACTORS[:, None]).min(axis=1))
            minima.append((low >> np.uint64(32)).astype(np.uint32).view(np.int32))
        flat = np.concatenate(minima) if minima else np.zeros(0, np.int32)
        return {
            "n_shingles": np.array(sizes, np.int64), "set_id": pa.array(ids, pa.binary()),
            "minima": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, FUNCTIONS, np.int32), flat),
        }

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return with_text_columns(rows, "n_shingles long, set_id binary, minima array<int>", compute).drop("text")


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first columns, which the batches are sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        change = np.zeros(len(batch) - 1, bool)
        for k in range(keys):
            column = batch.column(k).to_numpy(zero_copy_only=False)
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for at, to in zip(cuts, cuts[1:]):
            held.append(batch.slice(at, to - at))
            if to < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(new, root)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def _spanning(ids: pa.ChunkedArray, linked: np.ndarray) -> pa.RecordBatch | None:
    """Links that connect what ``linked`` connects."""
    root = _roots(linked)
    moved = np.flatnonzero(root != np.arange(len(root)))
    if not len(moved):
        return None
    ids = ids.combine_chunks()
    return pa.record_batch({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(root[moved]))})


def _close_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    low, high = np.minimum(sizes, sizes[:, None]), np.maximum(sizes, sizes[:, None])
    return 100 * low >= percent * high


def candidate_links(sets: DataFrame, tables: Warehouse, percent: int, trees: int, node_rows: int, depth: int) -> DataFrame:
    """Links between sets that look similar; ``sets`` has set_id, n_shingles and minima."""
    at = lambda k: F.element_at("minima", k + 1)
    nodes = sets.select("set_id", "n_shingles", "minima", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    # The bits of ``used`` are the functions that led to the node; all its sets agree on them.
    nodes = nodes.select(
        F.xxhash64("tree", at(F.col("tree"))).alias("path"), F.expr("shiftleft(1, tree)").alias("used"), "set_id", "n_shingles", "minima"
    )
    # At a similarity of 80 %, one pair in 40,000 has fewer than half of its smallest tokens in common.
    alike = (percent - 30) / 100
    depth = min(depth, FUNCTIONS - 2)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _runs(batches, 1):
            minima = node["minima"].combine_chunks().flatten().to_numpy().reshape(len(node), FUNCTIONS)
            close = _close_sizes(node["n_shingles"].to_numpy(), percent)
            if close.sum() <= len(node):
                continue
            same = np.zeros(close.shape, np.uint8)
            for column in minima.T:
                same += column == column[:, None]
            found = _spanning(node["set_id"], close & (same >= FUNCTIONS * alike))
            if found:
                yield found

    def find_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _runs(batches, 1):
            used, pairs = node["used"][0].as_py(), len(node) * (len(node) - 1)
            minima = node["minima"].combine_chunks().flatten().to_numpy().reshape(len(node), FUNCTIONS)
            counts = [np.unique(minima[:, k], return_counts=True)[1] for k in range(FUNCTIONS) if not used >> k & 1]
            if pairs and sum(int((c * (c - 1)).sum()) for c in counts) >= alike * pairs * len(counts):
                yield pa.record_batch({"path": node["path"].combine_chunks()[:1], "head": node["set_id"].combine_chunks()[:1]})

    links = None
    for level in range(depth + 1):
        sizes = nodes.groupBy("path").agg(F.count("*").alias("members")).where("members > 1")
        nodes = tables.write(nodes.join(sizes, "path"), "scratch", f"level_{level}")
        last = level == depth
        leaves = nodes if last else nodes.where(F.col("members") <= node_rows)
        if last:
            leaves = _in_blocks(leaves, "path", "members", node_rows).withColumn("path", F.xxhash64("path", "one", "two"))
        found = (
            leaves.select("path", "set_id", "n_shingles", "minima").repartition("path").sortWithinPartitions("path")
            .mapInArrow(compare, "a binary, b binary")
        )
        links = found if links is None else links.unionAll(found)
        large = nodes.where(F.col("members") > node_rows)
        if last or large.isEmpty():
            return links
        # Where the average pair is alike, comparing would connect nearly all sets, and branching
        # would multiply them: they are linked as they are, and confirmed on full sets later.
        sample = large.where(F.pmod(F.xxhash64("set_id"), "members") < SAMPLE).select("path", "used", "set_id", "minima")
        dense = tables.write(
            sample.repartition("path").sortWithinPartitions("path", "set_id").mapInArrow(find_dense, "path long, head binary"),
            "scratch", f"dense_{level}",
        )
        links = links.unionAll(large.join(dense, "path").where("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b")))
        # Two functions a node: a pair at 80 % shares 1.6 times as many paths on each level, so that
        # its chance of meeting doesn't fall with depth.
        free = F.expr(f"filter(sequence(0, {FUNCTIONS - 1}), k -> (used & shiftleft(1, k)) = 0)")
        first = F.pmod(F.xxhash64("path", F.lit(0)), F.size("free"))
        second = F.pmod(first + 1 + F.pmod(F.xxhash64("path", F.lit(1)), F.size("free") - 1), F.size("free"))
        branches = large.join(dense, "path", "left_anti").withColumn("free", free)
        branches = branches.withColumn("function", F.explode(F.array(*(F.get("free", k.cast("int")) for k in (first, second)))))
        nodes = branches.select(
            F.xxhash64("path", "function", at(F.col("function"))).alias("path"), F.expr("used | shiftleft(1, function)").alias("used"),
            "set_id", "n_shingles", "minima",
        )


def _in_blocks(rows: DataFrame, group: str, members: str, limit: int) -> DataFrame:
    """Deal each group's rows into blocks; each pair of blocks ``one, two`` gets both blocks' rows."""
    blocks = F.ceil(F.col(members) / limit).cast("int")
    own = F.pmod(F.xxhash64("set_id", group), blocks).cast("int")
    return rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns(
        {"one": F.least("own", "other"), "two": F.greatest("own", "other")}
    ).drop("own", "other")


def confirmed_links(docs: DataFrame, members: DataFrame, n: int, percent: int, block_rows: int) -> DataFrame:
    """Links on full sets within clusters; ``members`` has doc_id, text_key, set_id and cluster."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, 3):
            sets = [x for chunk in group["text"].chunks for x in shingle_sets(chunk.cast(pa.large_string()), n)]
            found = _spanning(group["set_id"], similar_sets(sets, percent))
            if found:
                yield found

    sizes = members.groupBy("cluster").agg(F.count("*").alias("members"))
    wanted = members.join(sizes, "cluster").select(
        F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key"), "set_id", F.xxhash64("cluster").alias("group"), "members"
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    if members.count() <= SMALL_ROWS:
        wanted = F.broadcast(wanted)
    # Sets are dealt into blocks after the join: a cluster has many more rows in blocks than sets.
    same = (F.col("text_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    found = _in_blocks(texts.join(wanted, same), "group", "members", block_rows)
    keys = ["group", "one", "two"]
    return (
        found.select(*keys, "set_id", "text").repartition(*keys)
        .sortWithinPartitions(*keys, "set_id").mapInArrow(confirm, "a binary, b binary")
    )


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have an intersection of at least ``percent`` of their union."""
    sizes = np.array([len(x) for x in sets])
    tokens, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, shared = np.repeat(np.arange(len(sets)), sizes), count[place] > 1
    rows, place = rows[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, [at, at + 4096]))
        has = np.zeros((len(sets), min(4096, int(place[-1]) + 1 - at)), np.float32)
        has[rows[part], place[part] - at] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes + sizes[:, None] - common)


def group_near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, trees: int = 10, node_rows: int = 1_000, depth: int = 12
) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id, component_id, first`` of each row of ``docs``.

    ``component_id`` is the smallest doc_id of the row's group. ``first`` marks the rows that
    have the group's first id and text; repeated rows are all marked. Rows without an id belong to
    groups like others, but are first only in groups without any id.
    """
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    tables = Warehouse.for_run(docs.sparkSession, "near_duplicates")
    rows = tables.write(describe(docs, n), "scratch", "rows")
    sets = tables.write(
        rows.where("set_id IS NOT NULL").groupBy("set_id").agg(
            F.min(own).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima")
        ),
        "scratch", "sets",
    )
    clusters = connected_components(candidate_links(sets, tables, percent, trees, node_rows, depth), tables, "candidates")
    members = clusters.withColumnsRenamed({"node": "set_id", "component": "cluster"}).join(sets, "set_id")
    members = tables.write(members.select("set_id", "cluster", "least.doc_id", "least.text_key"), "scratch", "members")
    groups = connected_components(confirmed_links(docs, members, n, percent, node_rows), tables, "links")
    named = sets.select("set_id", "least").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    least = named.groupBy("component").agg(F.min("least").alias("group_least"))
    found = rows.drop("minima").join(named.join(least, "component").select("set_id", "group_least"), "set_id", "left")
    return found.select(
        "doc_id", "text_key", "n_shingles", "set_id", F.coalesce("group_least.doc_id", "doc_id").alias("component_id"),
        (F.col("group_least").isNull() | own.eqNullSafe(F.col("group_least"))).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with its own columns; all documents without words stay."""
    found = group_near_duplicates(docs, n, percent)
    gone = found.where(~F.col("first")).select("doc_id", "text_key").distinct()
    repeated = (
        found.where(F.col("first") & F.col("set_id").isNotNull()).groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
        .where("rows > 1").select("doc_id", "text_key")
    )
    # Names longer than any of the table's own.
    own_id, own_key = (max(docs.columns, key=len) + end for end in ("_id", "_key"))
    keyed = docs.withColumns({own_id: F.col("doc_id").cast("long"), own_key: F.xxhash64("text")})

    def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        same = [rows[own_id].eqNullSafe(keys["doc_id"]), rows[own_key] == keys["text_key"]]
        return rows.join(F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys, same, how)

    kept = matching(keyed, gone, "left_anti")
    if not repeated.isEmpty():
        once = matching(kept, repeated, "left_semi").dropDuplicates([own_id, own_key])
        kept = matching(kept, repeated, "left_anti").unionAll(once)
    return kept.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of four words; the first of each is kept."""
    found = group_near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), n=4)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
