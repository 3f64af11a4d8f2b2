"""Random forests for many keys at once, grown one level at a time.

MLlib fits one model per call, so a model per symbol would take as many jobs
as there are symbols.  Here every level of all trees of all keys is one
aggregation: each task sends its rows down the trees so far and sums labels by
(key, tree, node, feature, bin), and the best split of each node is read off
the totals.  The number of jobs depends on the depth only.

Rows travel in packs of one key and chunk, such as a symbol's year, which the
caller keeps small; so no task needs all rows of a key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.session import checkpointed

LEAF = -1
NODES = "array<struct<tree:int,node:int,feature:int,bin:int,threshold:double,value:double>>"
LEAST_GAIN = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Trees see each row as often as a Poisson draw says, and each node a random third of the features."""

    trees: int = 20
    depth: int = 7
    bins: int = 32
    seed: int = 13579


def _packed(rows: DataFrame) -> DataFrame:
    """Rows ``key, chunk, row_id, features, label`` as one row per key and chunk."""
    return rows.groupBy("key", "chunk").agg(F.array_sort(F.collect_list(F.struct("row_id", "features", "label"))).alias("rows"))


def _places(nodes: pa.Array, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, threshold and value by tree and node; the root is 1, the children of n are 2n and 2n + 1."""
    shape = (trees, 2 << depth)
    feature, threshold, value = np.full(shape, LEAF), np.zeros(shape), np.zeros(shape)
    if len(nodes):
        at = nodes.field("tree").to_numpy(), nodes.field("node").to_numpy()
        feature[at] = nodes.field("feature").to_numpy()
        threshold[at] = nodes.field("threshold").to_numpy(zero_copy_only=False)
        value[at] = nodes.field("value").to_numpy()
    return feature, threshold, value


def _leaves(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches in one tree."""
    node, each = np.ones(len(x), np.int64), np.arange(len(x))
    for _ in range(depth):
        f = feature[node]
        node = np.where(f == LEAF, node, 2 * node + (x[each, f] > threshold[node]))
    return node


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    features = rows.field("features")
    return features.flatten().to_numpy().reshape(len(rows), -1), rows.field("label").to_numpy()


def _level_sums(batches: Iterator[pa.RecordBatch], level: int, settings: ForestSettings) -> Iterator[pa.RecordBatch]:
    """Rows and labels by tree, node of this level, feature and bin, for each pack."""
    first = 1 << level
    for batch in batches:
        for n in range(len(batch)):
            key, chunk, rows, borders, nodes = (batch.column(c)[n] for c in range(5))
            x, y = _matrix(rows.values)
            borders = borders.as_py()
            binned = np.stack([np.searchsorted(b, x[:, f]) for f, b in enumerate(borders)], axis=1)
            feature, threshold, _ = _places(nodes.values, settings.trees, settings.depth)
            tag, found = zlib.crc32(f"{key.as_py()}/{chunk.as_py()}".encode()), []
            for tree in range(settings.trees):
                weight = np.random.default_rng((settings.seed, tree, tag)).poisson(1.0, len(x))
                node = _leaves(x, feature[tree], threshold[tree], level)
                here = (node >= first) & (weight > 0)
                node, weight, label, bins = node[here] - first, weight[here], y[here], binned[here]
                draws = np.random.default_rng((settings.seed, tree, level)).random((first, x.shape[1]))
                for f in np.argsort(draws, axis=1)[:, :max(1, -(-x.shape[1] // 3))].T:
                    of_row = f[node]
                    code = (node * x.shape[1] + of_row) * settings.bins + bins[np.arange(len(node)), of_row]
                    count, total = np.bincount(code, weight), np.bincount(code, weight * label)
                    some = np.flatnonzero(count)
                    found.append(np.stack([np.full(len(some), tree), some, count[some], total[some]]))
            tree, code, count, total = np.concatenate(found, axis=1, dtype=float)
            code = code.astype(np.int64)
            columns = [tree.astype(np.int32), (code // settings.bins // x.shape[1] + first).astype(np.int32),
                       (code // settings.bins % x.shape[1]).astype(np.int32), (code % settings.bins).astype(np.int32), count, total]
            yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(tree), pa.string()), *map(pa.array, columns)],
                                             ["key", "tree", "node", "feature", "bin", "n", "total"])


def _best_splits(sums: DataFrame, last: bool) -> DataFrame:
    """Each node's value and the split that lowers the squared error most."""
    cells = sums.groupBy("key", "tree", "node", "feature", "bin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    feature = Window.partitionBy("key", "tree", "node", "feature")
    upto = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    n, total, left, left_total = F.col("all_n"), F.col("all_total"), F.col("left_n"), F.col("left_total")
    cells = cells.select("*", F.sum("n").over(feature).alias("all_n"), F.sum("total").over(feature).alias("all_total"),
                         F.sum("n").over(upto).alias("left_n"), F.sum("total").over(upto).alias("left_total"))
    gain = F.when(left < n, left_total ** 2 / left + (total - left_total) ** 2 / (n - left) - total ** 2 / n).otherwise(0.0)
    best = cells.groupBy("key", "tree", "node").agg(F.max(F.struct(gain.alias("gain"), "feature", "bin")).alias("b"),
                                                    F.max(total / n).alias("value"))
    splits = F.lit(not last) & (F.col("b.gain") > LEAST_GAIN)
    return best.select("key", "tree", "node", F.when(splits, F.col("b.feature")).otherwise(LEAF).alias("feature"), "b.bin", "value")


def grow_forests(rows: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One regression forest per key, from rows ``key, chunk, row_id, features, label`` without nulls.

    Columns: ``key, nodes``; ``nodes`` lists every node of every tree with the
    feature's number and threshold (values up to it go left), and its mean label.
    """
    shares = [n / settings.bins for n in range(1, settings.bins)]
    width = (rows.select(F.size("features")).first() or [0])[0]
    borders = rows.groupBy("key").agg(F.array(*[
        F.array_distinct(F.percentile_approx(F.col("features")[f], shares, 1000)) for f in range(width)]).cast("array<array<double>>").alias("borders"))
    forests = checkpointed(borders.select("key", "borders", F.array().cast(NODES).alias("nodes")))
    packs = checkpointed(_packed(rows))
    for level in range(settings.depth + 1):
        sums = packs.join(forests, "key").select("key", F.col("chunk").cast("string"), "rows", "borders", "nodes").mapInArrow(
            lambda it, level=level: _level_sums(it, level, settings),
            "key string, tree int, node int, feature int, bin int, n double, total double")
        grown = _best_splits(sums, level == settings.depth).groupBy("key").agg(
            F.collect_list(F.struct("tree", "node", "feature", "bin", "value")).alias("new"))
        new = F.transform("new", lambda s: F.struct(
            s["tree"].alias("tree"), s["node"].alias("node"), s["feature"].alias("feature"), s["bin"].alias("bin"),
            F.when(s["feature"] != LEAF, F.get(F.get("borders", s["feature"]), s["bin"])).otherwise(0.0).alias("threshold"), s["value"].alias("value")))
        forests = checkpointed(forests.join(grown, "key", "left").select(
            "key", "borders", F.concat("nodes", F.coalesce(new, F.array().cast(NODES))).cast(NODES).alias("nodes")))
    return forests.select("key", "nodes")


def forest_predictions(rows: DataFrame, forests: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """``key, row_id, label, prediction`` of the rows whose key has a forest."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                key, rows, nodes = (batch.column(c)[n] for c in range(3))
                x, y = _matrix(rows.values)
                feature, threshold, value = _places(nodes.values, settings.trees, settings.depth)
                trees = [value[t][_leaves(x, feature[t], threshold[t], settings.depth)] for t in range(settings.trees)]
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(x), pa.string()), rows.values.field("row_id"),
                                                  pa.array(y), pa.array(np.mean(trees, axis=0))], ["key", "row_id", "label", "prediction"])

    return _packed(rows).join(forests, "key").select("key", "rows", "nodes").mapInArrow(
        predict, "key string, row_id bigint, label double, prediction double")
