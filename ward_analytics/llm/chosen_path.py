"""Groups of texts that share most of their runs of five words.

Candidates come from a chosen-path join. Every text is a set of word runs and
gets a sample of them, one per hash function. From a root, each text follows
one or two sampled runs chosen by the node it stands at, so texts that share a
run there stay together and others part; nodes that are still crowded are split
again. Several roots, as many as ``RECALL`` needs, make up for similar texts
that part by chance. Longer paths part more of them, so texts of crowded nodes
start from further roots. Inside a node, samples are compared with each other.

Similarities are then computed exactly, from the full sets, for all pairs within
the groups that the candidates form. Large groups are cut into blocks, each pair
of blocks a task of its own; tasks return counts and a few links, never pairs.
Equal texts are represented by one of them throughout.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ward_analytics.llm.text_arrays import SPACES, byte_map, runs_of, seeds, text_bytes, word_hashes

RUN_WORDS = 5
SIMILAR = 0.8
RECALL = 0.999
SAMPLES = 64
DEPTH, DEEPEST = 2, 8
CROWDED = 2000
#: Least share of equal samples for a candidate: three standard deviations below SIMILAR.
CANDIDATE = SIMILAR - 3 * math.sqrt(SIMILAR * (1 - SIMILAR) / SAMPLES)
BLOCK = 1000
_ODD = seeds(SAMPLES) | np.uint64(1)


def roots_needed(depth: int = DEPTH, similar: float = SIMILAR, recall: float = RECALL) -> int:
    """Roots after which two texts of the given similarity have met with probability ``recall``.

    A node has one child, or in one of four cases two. All roots choose from the
    same samples, so chances are worked out for each number of equal samples.
    """
    equal = np.arange(SAMPLES + 1)
    chance = np.array([math.comb(SAMPLES, k) * similar**k * (1 - similar) ** (SAMPLES - k) for k in equal])
    share, meet = equal / SAMPLES, np.ones(SAMPLES + 1)
    for _ in range(depth):
        meet = 0.75 * share * meet + 0.25 * (1 - (1 - share * meet) ** 2)
    roots = 1
    while chance @ (1 - meet) ** roots > 1 - recall:
        roots += 1
    return roots


def word_sets(docs: DataFrame) -> DataFrame:
    """row, doc_id, key (equal for equal sets), sample and runs (sorted hashes) of every text.

    Words are separated by ASCII white space and compared without case. A text
    of fewer than five words is one run; without any word its set is empty.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), 500):
                batch = whole.slice(begin, 500)
                words, first = word_hashes(*text_bytes(batch.column(2)), byte_map(SPACES))
                hashes, owner = runs_of(words, first, RUN_WORDS)
                bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
                samples = np.zeros((len(batch), SAMPLES), np.uint32)
                full = np.flatnonzero(np.diff(bounds))
                for k in range(SAMPLES if len(full) else 0):
                    samples[full, k] = np.minimum.reduceat(hashes * _ODD[k] >> np.uint64(32), bounds[full])
                runs = [np.unique((hashes[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array([hashlib.blake2b(r, digest_size=16).digest() for r in runs], pa.binary()),
                    pa.array([s.tobytes() for s in samples], pa.binary()), pa.array(runs, pa.binary()),
                ], ["row", "doc_id", "key", "sample", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(made, f"row long, doc_id {kind}, key binary, sample binary, runs binary")


def _samples(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SAMPLES)


def _children(nodes: Column) -> Column:
    """The next nodes of a text: by the sampled run that each of ``nodes`` chooses, in one of four cases by two."""

    def child(node: Column, turn: int) -> Column:
        choice = F.xxhash64(node, F.lit(turn))
        start = F.pmod(choice, F.lit(SAMPLES)).cast("int") * 4 + 1
        return F.xxhash64(choice, F.col("sample").substr(start, F.lit(4)))

    both = F.transform(nodes, lambda node: F.when(F.pmod(F.xxhash64(node), F.lit(4)) == 0, F.array(child(node, 1), child(node, 2))).otherwise(F.array(child(node, 1))))
    return F.flatten(both)


def _from_roots(begin: int, end: int, depth: int) -> Column:
    """The nodes that a text reaches from the roots ``begin`` to ``end`` in ``depth`` steps."""
    nodes = F.array(*(F.xxhash64(F.lit(root)) for root in range(begin, end))).cast("array<long>")
    for _ in range(depth):
        nodes = _children(nodes)
    return nodes


def paths(sets: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """node and row: texts that followed the same path, for nodes with at least two.

    Nodes of more than ``crowded`` texts are split again, down to ``DEEPEST``.
    Their texts also follow paths of the new length from as many further roots
    as that length needs.
    """
    texts, roots, done = sets.select("row", "sample"), roots_needed(), None
    reached = texts.select("row", F.explode(_from_roots(0, roots, DEPTH)).alias("node"))
    for depth in range(DEPTH, DEEPEST + 1):
        # Stored sizes let Spark deal the texts of one large node to several tasks.
        sizes = reached.groupBy("node").count().where("count > 1").checkpoint()
        shared = reached.join(sizes, "node").checkpoint()
        inside = shared.where(F.col("count") > crowded).groupBy("row").agg(F.collect_list("node").alias("nodes"))
        last = depth == DEEPEST or (inside := inside.checkpoint()).isEmpty()
        small = (shared if last else shared.where(F.col("count") <= crowded)).select("node", "row")
        done = small if done is None else done.unionByName(small)
        if last:
            return done
        before, roots = roots, roots_needed(depth + 1)
        further = F.concat(_children(F.col("nodes")), _from_roots(before, roots, depth + 1))
        reached = texts.join(inside, "row").select("row", F.explode(further).alias("node"))


def _by_group(keys: int, work: Callable, columns: list[str]) -> Callable:
    """Run ``work`` on each group of consecutive rows that agree in the first ``keys`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in range(keys)), strict=True))
            begin = 0
            out: list[tuple] = []
            for end in range(len(batch) + 1):
                if end < len(batch) and names[end] == last:
                    continue
                if end > begin:
                    waiting.append(batch.slice(begin, end - begin))
                if end < len(batch):
                    if waiting:
                        out.append(work(pa.Table.from_batches(waiting)))
                    waiting, last, begin = [], names[end], end
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], columns)
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(pa.Table.from_batches(waiting))], columns)

    return run


def linked_from(size: int, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` members, the first one it is linked to, directly or through others."""
    root, rest = np.arange(size), np.arange(size)
    while len(rest):
        leader, frontier, rest = rest[0], rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            for begin in range(0, len(frontier), 64):
                near |= similar(frontier[begin : begin + 64], rest).any(0)
            frontier, rest = rest[near], rest[~near]
            root[frontier] = leader
    return root


def _candidates(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    row = group.column("row").to_numpy()
    if len(row) > CROWDED:  # not parted by the deepest split: nearly alike, and compared in full later
        return row, np.full(len(row), row.min())
    samples = _samples(group.column("sample"))

    def similar(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.stack([(samples[others] == samples[i]).mean(1) >= CANDIDATE for i in some])

    return row, row[linked_from(len(row), similar)]


def _exact(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """row, texts linked to it, and one linked row, for all pairs of a group's two blocks."""
    row, copies, block = (group.column(c).to_numpy() for c in ("row", "copies", "block"))
    sets = [np.frombuffer(r, np.uint32) for r in group.column("runs").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    names, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    column = np.cumsum(shared) - 1
    at, owner = column[at[shared[at]]], owner[shared[at]]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(at, (begin, begin + 2048))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[a:b], at[a:b] - begin] = 1
        common += held @ held.T
    linked = common >= np.float32(SIMILAR) * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    one_block = group.column("i")[0] == group.column("j")[0]
    counted = linked if one_block else linked & (block[:, None] != block)
    return row, counted @ copies, row[linked_from(len(row), lambda some, others: linked[np.ix_(some, others)])]


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node) of every connected group; ``edges`` has columns a and b.

    Every node is linked to the smallest of its smaller neighbours, and so are
    its other smaller neighbours. Then each link is replaced by one to the
    neighbour's own smallest, which halves long chains. This is repeated until
    all nodes have one link, to a node without any.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        linked = edges.groupBy("a").agg(F.collect_set("b").alias("smaller")).select("a", F.array_min("smaller").alias("b"), "smaller").checkpoint()
        beyond = linked.select(F.col("a").alias("b"), F.col("b").alias("next"))
        linked = linked.join(beyond, "b", "left").checkpoint()
        if linked.where("next is not null or size(smaller) > 1").isEmpty():
            return linked.select(F.col("a").alias("node"), F.col("b").alias("root"))
        others = F.transform(F.array_remove("smaller", F.col("b")), lambda node: F.struct(node.alias("a"), F.col("b").alias("b")))
        edges = linked.select(F.explode(F.concat(F.array(F.struct("a", F.coalesce("next", "b").alias("b"))), others)).alias("edge")).select("edge.*")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs``.

    Two texts are linked if their sets of five-word runs have a Jaccard
    similarity of ``SIMILAR`` or more; n_links counts a text's links, copies
    included. A class holds all texts that links connect, and class_id is the
    doc_id of its first row. Texts without words (null, empty) are equal.
    """
    sets = word_sets(docs).checkpoint()
    firsts = sets.groupBy("key").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min_by(F.when(F.length("runs") > 0, F.col("sample")), "row").alias("sample")
    ).checkpoint()
    samples = firsts.where("sample is not null").select("row", "sample")
    edges = (
        paths(samples).join(samples, "row").select("node", "row", "sample").repartition("node").sortWithinPartitions("node", "row")
        .mapInArrow(_by_group(1, _candidates, ["a", "b"]), "a long, b long")
    )
    near = components(edges)
    members = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())
    blocks = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others: Column = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j")))
    compared = (
        members.join(blocks, "root").select(F.col("node").alias("row"), "root", "blocks", own.alias("block"))
        .join(firsts.select("row", "copies"), "row").join(sets.select("row", "runs"), "row")
        .select("root", F.explode(others).alias("pair"), "row", "block", "copies", "runs").select("root", "pair.i", "pair.j", "row", "block", "copies", "runs")
        .repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "row")
        .mapInArrow(_by_group(3, _exact, ["row", "links", "b"]), "row long, links long, b long").checkpoint()
    )
    links = compared.groupBy("row").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("row").alias("a"), "b"))
    found = (
        firsts.select("key", "row", "copies").join(links, "row", "left").join(classes.withColumnRenamed("node", "row"), "row", "left")
        .select("key", F.coalesce("root", "row").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = found.join(sets.select(F.col("row").alias("root"), F.col("doc_id").alias("class_id")), "root").select("key", "class_id", "root", "n_links")
    return sets.select("row", "doc_id", "key").join(named, "key").select("doc_id", "class_id", "n_links", (F.col("row") == F.col("root")).alias("is_first"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class.

    Rows that share a doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    gone = similar_groups(docs).groupBy("doc_id").agg(F.max("is_first").alias("stays")).where("not stays").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
