"""Cross-validated accuracy of many decision trees, grown together.

Trees that differ only in their depth and in the rows that a leaf must hold
make the same splits near the root and part further down.  Each node is
therefore counted once for all trees that have it.  Nodes with many rows are
counted by all tasks together, level by level; the rows of a smaller node go to
one task, which grows the rest of its trees.

Splits are chosen as Spark's own tree does: by entropy, among up to 31
thresholds of a numeric feature, the first of equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.ml.features import FEATURES, ID, NUMERIC

BINS = 32
THRESHOLD_ROWS = 10_000  # Spark's tree, too, takes the thresholds from about so many rows
GROUP_ROWS = 500_000  # a node with more rows is counted by all tasks
CELLS_AT_ONCE = 4_000_000  # numbers held at once while nodes are counted
FIT, HELD = [0, 1], [2, 3]  # kinds of rows: label 0 and 1 of the rows to fit, then of those held out


@dataclass
class Trees:
    """The trees to grow: every least leaf size, ascending, with the greatest depth wanted for it."""
    leaf: np.ndarray
    depth: np.ndarray
    features: int

    @property
    def feature_of(self) -> np.ndarray:
        """The feature of each bin: numeric ones have 32 bins, 0/1 ones have two."""
        return np.repeat(np.arange(self.features), [BINS if i < len(NUMERIC) else 2 for i in range(self.features)])


@dataclass
class Nodes:
    """Nodes of one level, each for the trees ``low`` to ``high``."""
    fold: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, at: np.ndarray) -> Nodes:
        return Nodes(self.fold[at], self.low[at], self.high[at])


@dataclass
class Splits:
    """Splits of one level by ``parent``: rows beyond bin ``at`` go right; ``child`` numbers both sides, -1 if it stays a leaf."""
    parent: np.ndarray
    at: np.ndarray
    child: np.ndarray


def _entropy(counts: np.ndarray) -> np.ndarray:
    share = counts / counts.sum(-1, keepdims=True)
    return -(share * (np.log(np.where(share > 0, share, 1)) / np.log(2))).sum(-1)


def _right(counts: np.ndarray) -> np.ndarray:
    """Held-out rows that a leaf with these counts predicts rightly."""
    return np.where(counts[:, 1] > counts[:, 0], counts[:, 3], counts[:, 2])


def split_nodes(trees: Trees, nodes: Nodes, counts: np.ndarray, depth: int) -> tuple[Splits, Nodes, np.ndarray, np.ndarray]:
    """Split nodes at ``depth`` by their ``counts`` (node, bin, kind).

    Returns the splits, the children that may split again, their numbers of rows,
    and what each split adds to the rightly predicted rows: fold, first and last tree, rows.
    """
    whole = counts[:, :BINS].sum(1)
    left = counts.cumsum(1) - trees.feature_of[None, :, None] * whole[:, None]
    right = whole[:, None] - left
    smaller = np.minimum(left[..., FIT].sum(-1), right[..., FIT].sum(-1))
    node, at = np.nonzero(smaller >= trees.leaf[nodes.low][:, None])
    gain = np.zeros(smaller.shape)
    total = whole[:, FIT].sum(-1)[node]
    one, two = left[node, at][:, FIT], right[node, at][:, FIT]
    # Spark puts the value of a 0/1 feature that has fewer rows of label 1 first; sums then round alike, and equal gains stay equal.
    turned = ((trees.feature_of[at] >= len(NUMERIC)) & (one[:, 1] > two[:, 1]))[:, None]
    one, two = np.where(turned, two, one), np.where(turned, one, two)
    gain[node, at] = _entropy(whole[:, FIT][node]) - one.sum(-1) / total * _entropy(one) - two.sum(-1) / total * _entropy(two)

    found = []
    node, low = np.arange(len(counts)), nodes.low
    while len(node):  # a tree whose leaves must hold more than the best split leaves takes the next best
        allowed = np.where(smaller[node] >= trees.leaf[low][:, None], gain[node], 0)
        at = allowed.argmax(1)
        splits = allowed[np.arange(len(node)), at] > 0
        node, low, at = node[splits], low[splits], at[splits]
        last = np.minimum(np.searchsorted(trees.leaf, smaller[node, at], "right") - 1, nodes.high[node])
        found.append((node, at, low, last))
        more = last < nodes.high[node]
        node, low = node[more], last[more] + 1
    parent, at, low, last = (np.concatenate(column) for column in zip(*found, strict=True))
    sides = np.stack([left[parent, at], right[parent, at]], 1).reshape(-1, 4)
    added = _right(sides).reshape(-1, 2).sum(1) - _right(whole)[parent]
    gained = np.stack([nodes.fold[parent], low, last, added], 1)

    # Children go on for trees that are deeper and have room for two leaves.
    deeper = np.flatnonzero(trees.depth > depth + 1)
    rows = sides[:, FIT].sum(1)
    first = np.searchsorted(deeper, np.repeat(low, 2))
    end = np.searchsorted(deeper, np.minimum(np.repeat(last, 2), np.searchsorted(trees.leaf, rows // 2, "right") - 1), "right") - 1
    goes_on = (first <= end) & (sides[:, FIT].min(1) > 0)
    child = np.where(goes_on, goes_on.cumsum() - 1, -1).reshape(-1, 2)
    children = Nodes(nodes.fold[np.repeat(parent, 2)][goes_on], deeper[first[goes_on]], deeper[end[goes_on]])
    return Splits(parent, at, child), children, sides.sum(1)[goes_on], gained


def descend(codes: np.ndarray, feature_of: np.ndarray, row: np.ndarray, node: np.ndarray, splits: Splits) -> tuple[np.ndarray, np.ndarray]:
    """Move rows to the children of their nodes; a row goes along every split of its node.  Rows come back sorted by node."""
    order = np.argsort(splits.parent, kind="stable")
    parent = splits.parent[order]
    first, last = np.searchsorted(parent, node), np.searchsorted(parent, node, "right")
    times = last - first
    row = np.repeat(row, times)
    split = order[np.repeat(first - (times.cumsum() - times), times) + np.arange(len(row))]
    at = splits.at[split]
    child = splits.child[split, (codes[row, feature_of[at]] > at).astype(int)]
    kept = np.flatnonzero(child >= 0)
    kept = kept[np.argsort(child[kept], kind="stable")]
    return row[kept], child[kept]


def count(codes: np.ndarray, kind: np.ndarray, row: np.ndarray, node: np.ndarray, nodes: int, bins: int) -> np.ndarray:
    """Rows by node, bin and kind."""
    total = np.zeros(nodes * bins * 4, np.int64)
    step = max(1, CELLS_AT_ONCE // codes.shape[1])
    for here in (slice(i, i + step) for i in range(0, len(row), step)):
        keys = codes[row[here]] * np.int64(4)
        keys += (node[here] * bins * 4 + kind[row[here]])[:, None]
        total += np.bincount(keys.ravel(), minlength=len(total))
    return total.reshape(nodes, bins, 4)


def grow(trees: Trees, nodes: Nodes, depth: int, codes: np.ndarray, kind: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Grow all trees below one node from its rows; yields each level's depth and gains."""
    feature_of = trees.feature_of
    bins = len(feature_of)
    row, node = np.arange(len(codes)), np.zeros(len(codes), int)
    while len(nodes.fold):
        sizes = np.bincount(node, minlength=len(nodes.fold))
        part = (sizes * codes.shape[1] + bins * 4).cumsum() // CELLS_AT_ONCE
        ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(part))
        begin, children, rows = 0, [], []
        for end in ends:
            here = slice(*np.searchsorted(node, [begin, end]))
            own_row, own_node = row[here], node[here] - begin
            splits, below, _, gained = split_nodes(trees, nodes.take(np.arange(begin, end)),
                                                   count(codes, kind, own_row, own_node, end - begin, bins), depth)
            yield depth + 1, gained
            moved, child = descend(codes, feature_of, own_row, own_node, splits)
            rows.append((moved, child + sum(len(c.fold) for c in children)))
            children.append(below)
            begin = end
        row, node = (np.concatenate(column) for column in zip(*rows, strict=True))
        nodes = Nodes(*(np.concatenate([getattr(c, name) for c in children]) for name in ("fold", "low", "high")))
        depth += 1


def thresholds(values: np.ndarray) -> np.ndarray:
    """Up to 31 thresholds between the values of a numeric feature, about equally many rows apart."""
    found, times = np.unique(values, return_counts=True)
    between = (found[1:] + found[:-1]) / 2
    most = min(BINS, len(values)) - 1
    if len(between) <= most:
        return between
    stride = len(values) / (most + 1)
    seen, target, kept = times[0], stride, []
    for i, n in enumerate(times[1:]):
        if abs(seen - target) < abs(seen + n - target):
            kept.append(between[i])
            target += stride
        seen += n
    return np.array(kept)


def _start(feature: int) -> int:
    """The first bin of a feature."""
    return min(feature, len(NUMERIC)) * BINS + max(feature - len(NUMERIC), 0) * 2


def binned(prepared: DataFrame, fold: int, label: str, held: str) -> tuple[DataFrame, int]:
    """Rows with prepared features as ``fold``, ``kind`` and the bins of all features, and the number of features.

    ``held`` says which rows are held out.  Bins are stored as 16-bit numbers in one binary column.
    """
    arrays = prepared.select(ID, F.col(held).alias("held"), F.col(label).cast("int").alias("label"), vector_to_array(FEATURES).alias("x"))
    some = arrays.where("not held").select("x").orderBy(F.xxhash64(ID), ID).limit(THRESHOLD_ROWS).toArrow().column("x").combine_chunks()
    width = len(some[0])
    numeric = some.flatten().to_numpy().reshape(-1, width)[:, :len(NUMERIC)]
    cuts = [thresholds(column) for column in numeric.T] + [np.array([0.5])] * (width - len(NUMERIC))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            codes = np.stack([_start(i) + np.searchsorted(cut, x[:, i]) for i, cut in enumerate(cuts)], 1).astype(np.int16)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * width), len(x), [None, pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("kind"), packed.cast(pa.binary())], names=["kind", "codes"])

    kinds = arrays.select((F.col("held").cast("int") * 2 + F.col("label")).alias("kind"), "x")
    return kinds.mapInArrow(run, "kind int, codes binary").select(F.lit(fold).alias("fold"), "*"), width


def _read(codes: pa.Array, kind: pa.Array, features: int) -> tuple[np.ndarray, np.ndarray]:
    fixed = codes.cast(pa.binary(2 * features))
    return np.frombuffer(fixed.buffers()[1], np.int16, len(fixed) * features, fixed.offset * 2 * features).reshape(-1, features), kind.to_numpy()


def rightly_predicted(folds: list[tuple[DataFrame, int]], wanted: set[tuple[int, int]]) -> dict[tuple[int, int, int], int]:
    """Held-out rows that each tree predicts rightly, by depth, least leaf size and fold (from 0).

    ``folds`` holds the binned rows of each fold, ``wanted`` depths with least leaf sizes.
    """
    features = max(width for _, width in folds)
    # A category that the rows to fit of a fold lack is a feature that is always 0 there.
    lacking = [bytearray(np.array([_start(i) for i in range(width, features)], np.int16).tobytes()) for _, width in folds]
    same = [rows.withColumn("codes", F.concat("codes", F.lit(more))) for (rows, _), more in zip(folds, lacking, strict=True)]
    rows = reduce(DataFrame.unionByName, same).persist()
    leaf = np.array(sorted({size for _, size in wanted}))
    trees = Trees(leaf, np.array([max(d for d, size in wanted if size == least) for least in leaf]), features)
    feature_of, bins = trees.feature_of, len(trees.feature_of)
    right = np.zeros((len(folds), len(leaf) + 1, trees.depth.max() + 1), np.int64)

    def add(depth: int, gained: np.ndarray) -> None:
        fold, low, last, n = gained.T
        np.add.at(right, (fold, low, depth), n)
        np.add.at(right, (fold, last + 1, depth), -n)

    sizes = {(r.fold, r.kind): r["count"] for r in rows.groupBy("fold", "kind").count().collect()}
    roots = np.array([[sizes.get((f, kind), 0) for kind in range(4)] for f in range(len(folds))])
    add(0, np.stack([np.arange(len(folds)), np.zeros(len(folds), int), np.full(len(folds), len(leaf) - 1), _right(roots)], 1))

    nodes = Nodes(np.arange(len(folds)), np.zeros(len(folds), int), np.full(len(folds), len(leaf) - 1))
    node_rows, levels, small = roots.sum(1), [], []

    def placed(batch: pa.RecordBatch) -> Iterator[tuple]:
        """The rows of a batch at each level, from the folds' roots down."""
        codes, kind = _read(batch.column("codes"), batch.column("kind"), features)
        node = batch.column("fold").to_numpy().astype(int)
        row = np.argsort(node, kind="stable")
        node = node[row]
        yield codes, kind, row, node
        for splits in levels:
            row, node = descend(codes, feature_of, row, node, splits)
            yield codes, kind, row, node

    while len(nodes.fold):
        depth = len(levels)
        large = np.flatnonzero(node_rows > GROUP_ROWS)
        small += [(depth, i, nodes.take(np.array([i]))) for i in np.flatnonzero(node_rows <= GROUP_ROWS)]
        if not len(large):
            break

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(large), bins, 4), np.int64)
            for batch in batches:
                *_, (codes, kind, row, node) = placed(batch)
                at = np.minimum(np.searchsorted(large, node), len(large) - 1)
                own = large[at] == node
                total += count(codes, kind, row[own], at[own], len(large), bins)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(large)), pa.int32()), pa.array(total.reshape(len(large), -1).tolist(), pa.list_(pa.int64()))],
                                             names=["node", "n"])

        sums = rows.mapInArrow(counted, "node int, n array<long>").select("node", F.posexplode("n")).groupBy("node", "pos").agg(F.sum("col").alias("n")).toArrow()
        counts = np.zeros((len(large), bins * 4), np.int64)
        counts[sums["node"].to_numpy(), sums["pos"].to_numpy()] = sums["n"].to_numpy()
        splits, nodes, node_rows, gained = split_nodes(trees, nodes.take(large), counts.reshape(len(large), bins, 4), depth)
        add(depth + 1, gained)
        levels.append(Splits(large[splits.parent], splits.at, splits.child))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, (_, _, row, node) in enumerate(placed(batch)):
                group = np.full(node.max(initial=0) + 1, -1)
                for g, (at_depth, i, _) in enumerate(small):
                    if at_depth == depth and i < len(group):
                        group[i] = g
                own = group[node] >= 0
                part = batch.select(["kind", "codes"]).take(pa.array(row[own]))
                yield pa.RecordBatch.from_arrays([pa.array(group[node[own]], pa.int32()), *part.columns], names=["part", "kind", "codes"])

    def grown(table: pa.Table) -> pa.Table:
        depth, _, node = small[table.column("part")[0].as_py()]
        total = np.zeros_like(right)
        for at, (fold, low, last, n) in ((at, gained.T) for at, gained in grow(trees, node, depth, *_read(*(table.column(name).combine_chunks() for name in ("codes", "kind")), features))):
            np.add.at(total, (fold, low, at), n)
            np.add.at(total, (fold, last + 1, at), -n)
        places = np.nonzero(total)
        return pa.table([*(pa.array(p, pa.int32()) for p in places), pa.array(total[places])], names=["fold", "tree", "depth", "n"])

    parts = rows.mapInArrow(dealt, "part int, kind int, codes binary").groupBy("part").applyInArrow(grown, "fold int, tree int, depth int, n long")
    for r in parts.groupBy("fold", "tree", "depth").agg(F.sum("n").alias("n")).collect():
        right[r.fold, r.tree, r.depth] += r.n
    rows.unpersist()
    # Gains were noted where a range of trees begins and after its end.
    right = right.cumsum(1).cumsum(2)
    return {(depth, size, f): int(right[f, np.searchsorted(leaf, size), depth]) for depth, size in wanted for f in range(len(folds))}
