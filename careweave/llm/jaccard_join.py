"""Set-similarity join of documents by chosen paths.

Documents are sets of word shingles; two are linked if the Jaccard similarity
of their sets reaches the threshold. Each run splits the sets recursively: at
every node two of the set's minimum hashes, the same positions for all sets of
the node, are chosen as tokens, and a set moves on with each of them. Similar
sets keep choosing the same tokens and stay together; others part after a few
steps. Buckets that are small enough are compared by brute force, and buckets
that cannot be split, since all their sets are alike, are compared in blocks.

With two tokens a step, a pair of similarity 0.8 survives to any depth with
probability 0.93 (a branching process with 1.6 children on average), so the
number of runs follows from the recall asked for.

Large buckets are thinned out at every step: their sets are compared with one
of them, the pivot. Those alike are linked to it, and those close to it leave
the bucket, since whatever is similar to them is alike to the pivot too.

Comparisons in buckets use the minimum hashes and a lower threshold. They only
find groups of documents that may be similar. The links themselves are then
counted exactly, on whole sets, inside those groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careweave.llm.components import connected_components
from careweave.llm.textarrays import BASE, SMALL_CHUNK_BYTES, chunks, list_array, mix, shingles, sorted_groups, word_hashes
from careweave.session import new_run_dir

HASHES = 96


def set_identity(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its tokens."""
    return mix(np.add.reduceat(mix(sets), starts))


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each text with words: its set's identity and its minimum hashes as bytes."""
    seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    for batch in chunks(batches, limit=SMALL_CHUNK_BYTES):
        sets, offsets = shingles(*word_hashes(batch.column("text")), width)
        some = np.flatnonzero(np.diff(offsets))
        if not len(some):
            continue
        starts = offsets[some]
        identity = set_identity(sets, starts)
        low = np.empty((len(some), HASHES), np.uint32)
        for k, seed in enumerate(seeds):
            low[:, k] = np.minimum.reduceat(((sets * seed) >> np.uint64(32)).astype(np.uint32), starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(some)), pa.array(identity.view(np.int64)), pa.array(np.diff(offsets)[some]), pa.array([r.tobytes() for r in low], pa.binary())],
            names=["doc_id", "set_id", "size", "sketch"],
        )


# By the triangle inequality of Jaccard distances a set at 0.8 from one that is CLOSE to the pivot is ALIKE to the pivot.
ALIKE, CLOSE = 0.55, 0.75


def _groups_of(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the smallest row that it is connected with."""
    label = np.arange(len(alike))
    while True:
        low = np.where(alike, label[None, :], len(alike)).min(axis=1, initial=len(alike))
        low = np.minimum(label, low)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force in small buckets: links (a, b) that connect all sets whose sketches are alike."""
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for bucket in sorted_groups(batches, "path"):
        node = bucket["node"].to_numpy()
        sketch = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint32).reshape(-1, HASHES)
        alike = np.stack([(sketch == one).sum(axis=1) for one in sketch]) >= ALIKE * HASHES
        root = _groups_of(alike)
        other = np.flatnonzero(root != np.arange(len(node)))
        if len(other):
            links.append((node[other], node[root[other]]))
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links, strict=True)], names=["a", "b"])


def _step(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
    """One step in large buckets: links to the pivot (node, pivot, no path) and the next two paths of the sets that stay."""
    for batch in batches:
        if not batch.num_rows:
            continue
        node, pivot = batch.column("node"), batch.column("pivot")
        path = batch.column("path").to_numpy(zero_copy_only=False).view(np.uint64)
        sketch, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("sketch", "pivot_sketch"))
        shared = (sketch == other).mean(axis=1)
        linked = pa.array(np.flatnonzero((shared >= ALIKE) | last))
        yield pa.RecordBatch.from_arrays([node.take(linked), pivot.take(linked), pa.nulls(len(linked), pa.int64())], names=["node", "pivot", "path"])
        rows = np.flatnonzero((shared < CLOSE) & (not last))
        path, sketch = path[rows], sketch[rows]
        first = (mix(path) % np.uint64(HASHES)).astype(np.int64)
        second = (first + 1 + (mix(path + np.uint64(1)) % np.uint64(HASHES - 1)).astype(np.int64)) % HASHES
        for place in (first, second):
            token = sketch[np.arange(len(rows)), place].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))
            step = mix(path * np.uint64(BASE) + mix(token))
            yield pa.RecordBatch.from_arrays([node.take(pa.array(rows)), pa.nulls(len(rows), pa.int64()), pa.array(step.view(np.int64))], names=["node", "pivot", "path"])


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "similarity")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def candidate_links(sets: DataFrame, threshold: float, recall: float, bucket: int = 1500, depth: int = 12) -> DataFrame:
    """Links (a, b) that connect every two sets (node, sketch) that may reach the threshold, with at least the given recall.

    Sets left in large buckets after ``depth`` steps are linked to their pivots unseen, so none is lost.
    """
    lost = 0.0  # chance that a pair at the threshold parts, at any depth
    for _ in range(1000):
        lost = (1 - threshold + threshold * lost) ** 2
    runs = math.ceil(math.log(1 - recall) / math.log(lost))
    nothing = F.lit(None).cast("long")
    # At the root all sets of a run share one path, and the pivot is nobody.
    start = sets.select("node", nothing.alias("pivot"), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"), "sketch")
    start = start.withColumn("pivot_sketch", F.lit(bytes(4 * HASHES)))
    links, small, step = [], [], _written(start.mapInArrow(partial(_step, last=False), "node long, pivot long, path long"))
    for level in range(depth):
        members = step.where("path is not null").select("node", "path")
        sizes = members.groupBy("path").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node", "path"), "node")).alias("first"))
        sizes = sizes.where("size > 1").select("path", "size", F.col("first.node").alias("pivot"))
        members = _written(members.join(sizes, "path"))
        small.append(members.where(F.col("size") <= bucket).select("path", "node"))
        large = members.where(F.col("size") > bucket)
        if large.isEmpty():
            break
        pivots = large.select("pivot").distinct().join(sets.select(F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
        large = large.join(pivots, "pivot").join(sets, "node").select("node", "pivot", "path", "sketch", "pivot_sketch")
        step = _written(large.mapInArrow(partial(_step, last=level == depth - 1), "node long, pivot long, path long"))
        links.append(step.where("path is null").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    # Paths of different steps differ, so the small buckets of all steps are compared in one go.
    buckets = reduce(DataFrame.union, small).join(sets, "node").select("path", "node", "sketch")
    compared = buckets.repartition("path").sortWithinPartitions("path").mapInArrow(_compare, "a long, b long")
    return reduce(DataFrame.union, links, compared)


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=SMALL_CHUNK_BYTES):
        sets, offsets = shingles(*word_hashes(batch.column("text")), width)
        some = np.flatnonzero(np.diff(offsets))
        if not len(some):
            continue
        found = pa.array(set_identity(sets, offsets[some]).view(np.int64))
        # Rows without words have no tokens, so the others' offsets stay right.
        tokens = list_array(sets.view(np.int64), np.append(offsets[some], len(sets)))
        yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(some)), found, tokens], names=["node", "found", "tokens"])


def _count_links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links inside a group of sets, or between two blocks of a large one: for each set its linked copies and a set it is connected with."""
    for group in sorted_groups(batches, "group"):
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        tokens = group["tokens"].combine_chunks()
        offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        _, token = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        token, sizes, seen = token.astype(np.int32), np.diff(offsets), np.zeros(len(token) + 1, np.int32)
        across = group["across"][0].as_py()
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for k in range(len(node)):
            own = token[offsets[k] : offsets[k + 1]]
            seen[own] = 1
            shared = np.add.reduceat(seen[token], offsets[:-1])
            seen[own] = 0
            similar = np.flatnonzero(shared >= threshold * (sizes + sizes[k] - shared) - 1e-9)
            joined = root[similar]
            if joined.min() < joined.max():
                root[np.isin(root, joined)] = joined.min()
            # Pairs inside a block are counted where the block meets itself.
            links[k] = copies[similar[block[similar] != block[k]] if across else similar].sum() - (0 if across else copies[k])
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(node[root]), group["split"].combine_chunks()], names=["node", "links", "other", "split"])


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999, block_tokens: int = 1_000_000) -> DataFrame:
    """Every document with its class of similar documents: doc_id, class_id, n_links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``threshold``; classes are the connected
    components of the links, named by their smallest doc_id, and n_links counts
    the other documents linked, copies included. Words are runs of letters and
    digits in any script, A-Z folded. A text of fewer words is one shingle;
    texts without words, or null, are alone in their class.

    Documents with equal sets are handled once. Within a group of similar texts
    the work grows with the square of its distinct sets; it is dealt out in
    blocks of about ``block_tokens`` shingles.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = _written(rows.mapInArrow(partial(_sketches, width=width), "doc_id long, set_id long, size long, sketch binary"))
    sets = _written(
        sketched.groupBy(F.col("set_id").alias("node")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    )
    groups = connected_components(candidate_links(sets.select("node", "sketch"), threshold, recall))
    groups = groups.join(sets.select("node", "first_id", "copies", "size"), "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("size") / block_tokens).alias("blocks"))
    groups = _written(groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    # The text of one document for each set. Where ids repeat, the set's identity tells the right one.
    texts = rows.join(groups.select(F.col("first_id"), F.col("node").alias("want")), F.col("doc_id").eqNullSafe(F.col("first_id")))
    whole = texts.select(F.col("want").alias("node"), "text").mapInArrow(partial(_whole_sets, width=width), "node long, found long, tokens array<long>")
    whole = whole.where("node = found").drop("found").dropDuplicates(["node"])
    meets = F.explode(F.expr("transform(sequence(0L, blocks - 1), other -> named_struct("
        "'group', xxhash64(component, least(block, other), greatest(block, other)), 'across', block <> other))"))
    pairs = groups.select("node", "copies", "block", (F.col("blocks") > 1).alias("split"), meets.alias("meets"))
    pairs = pairs.select("node", "copies", "block", "split", "meets.*").join(whole, "node").repartition("group").sortWithinPartitions("group")
    links = _written(pairs.mapInArrow(partial(_count_links, threshold=threshold), "node long, links long, other long, split boolean"))
    # A group in one block is connected already; those in several blocks are connected across them.
    classes = links.where("not split").select("node", F.col("other").alias("component"))
    across = links.where("split").select(F.col("node").alias("a"), F.col("other").alias("b"))
    if not across.isEmpty():
        classes = classes.union(connected_components(across))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = sets.join(counted, "node", "left").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = named.join(names, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = sketched.select("doc_id", F.col("set_id").alias("node")).join(named, "node").select("doc_id", "class_id", "n_links")
    wordless = rows.where(~F.coalesce("text", F.lit("")).rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
    return found.unionAll(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))
