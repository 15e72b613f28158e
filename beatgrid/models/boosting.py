"""Gradient-boosted regression trees with Poisson and pinball losses.

Spark's built-in boosted trees offer only squared and absolute loss. Here the rows are dealt
at random into blocks that stay in Spark with their scores, so a task holds one block. Each
round takes two steps, as in stochastic gradient boosting:

1. An eighth of the blocks, in turn, finds the splits of the next tree. Gradients are summed
   per leaf, feature and bin; if the eighth is more than one block, Spark adds up their sums
   level by level.
2. All blocks together give the values of its leaves.

``fit_series`` fits one model per short series, such as one with a row per day, each in a
group of its own and with all its rows in both steps.

* Poisson (log link): start at F = log(mean y). With mu = exp(F), a leaf holds the Newton
  step sum(y - mu) / sum(mu).
* Quantile q: start at the q-quantile of y. Splits follow the pinball gradient, and a leaf
  holds the q-quantile of the residuals of its rows.

Categorical features are split by category, others at quantiles.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.session import stage

#: Rounds after which the scores are written, so that lost ones are not computed from the start.
ROUNDS_PER_CHECKPOINT = 50
#: Each block takes part in the search for splits once in so many rounds.
TURNS = 8


@dataclass
class Tree:
    """Nodes in the order they were made. An inner node sends a row left if ``left_bins`` of its feature holds the row's bin."""

    feature: list[int] = field(default_factory=lambda: [-1])
    left_bins: list[np.ndarray | None] = field(default_factory=lambda: [None])
    left: list[int] = field(default_factory=lambda: [-1])
    value: np.ndarray | None = None

    def split(self, node: int, feature: int, left_bins: np.ndarray) -> None:
        self.feature[node], self.left_bins[node], self.left[node] = feature, left_bins, len(self.feature)
        for _ in range(2):
            self.feature.append(-1)
            self.left_bins.append(None)
            self.left.append(-1)

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(np.array(self.feature) < 0)

    def advance(self, nodes: np.ndarray, bins: list[np.ndarray], first: int = 0) -> np.ndarray:
        """Moves rows from the split nodes numbered ``first`` or later to their children, down to the leaves."""
        for node in range(first, len(self.feature)):
            if self.feature[node] >= 0:
                rows = np.flatnonzero(nodes == node)
                goes_left = self.left_bins[node][bins[self.feature[node]][rows]]
                nodes[rows] = self.left[node] + 1 - goes_left
        return nodes


@dataclass
class BoostedTreesModel:
    """A fitted ensemble: F(x) = init + sum of the trees' leaf values; the mean is
    exp(F) for the Poisson loss and F itself for a quantile loss."""

    loss: str
    init: float
    rate: float
    features: list[str]
    categories: dict[str, int]
    edges: list[np.ndarray]
    trees: list[Tree] = field(default_factory=list)
    quantile: float = 0.5

    def binned(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Bin numbers of each feature; missing values and unknown categories have a bin of their own."""
        result = []
        for name, edges, column in zip(self.features, self.edges, columns):
            column = np.asarray(column, float)
            if name in self.categories:
                known = (column >= 0) & (column < self.categories[name])
                result.append(np.where(known, column, self.categories[name]).astype(np.int32))
            else:
                result.append(np.where(np.isnan(column), len(edges) + 1, np.searchsorted(edges, column)).astype(np.int32))
        return result

    def bin_counts(self) -> list[int]:
        return [self.categories[f] + 1 if f in self.categories else len(e) + 2 for f, e in zip(self.features, self.edges)]

    def scores(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        bins = self.binned(columns)
        total = np.full(len(bins[0]), self.init)
        for tree in self.trees:
            total += tree.value[tree.advance(np.zeros(len(total), np.int32), bins)]
        return np.exp(total) if self.loss == "poisson" else total

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Adds the prediction: the mean count (Poisson) or the quantile."""
        @F.arrow_udf("double")
        def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                yield pa.array(self.scores([c.to_numpy(zero_copy_only=False) for c in columns]))

        return df.withColumn(output, predict(*(F.col(c).cast("double") for c in self.features)))


class Block:
    """Rows of a training table: the bins of their features, their label and their score so far."""

    def __init__(self, model: BoostedTreesModel, columns: Sequence[np.ndarray], y: np.ndarray):
        self.loss, self.quantile, self.counts, self.y = model.loss, model.quantile, model.bin_counts(), y
        self.bins = [b.astype(np.min_scalar_type(n)) for b, n in zip(model.binned(columns), self.counts)]
        self.score = np.full(len(y), model.init)

    def leaf_of_rows(self, tree: Tree) -> np.ndarray:
        return tree.advance(np.zeros(len(self.y), np.int32), self.bins)

    def after(self, tree: Tree) -> Block:
        """The rows with their scores after one more round."""
        new = object.__new__(Block)
        new.__dict__.update(self.__dict__, score=self.score + tree.value[self.leaf_of_rows(tree)])
        return new

    def sums(self, tree: Tree, leaves: list[int]) -> np.ndarray:
        """Sums of gradient and weight and the number of rows, per given leaf and bin of each feature."""
        place = np.full(len(tree.feature), -1)
        place[leaves] = np.arange(len(leaves))
        at = place[self.leaf_of_rows(tree)]
        rows = np.flatnonzero(at >= 0)
        at, (slope, weight) = at[rows], (v[rows] for v in self.gradients())
        parts = []
        for bins, count in zip(self.bins, self.counts):
            keys, size = at * count + bins[rows], len(leaves) * count
            parts.append(np.stack([np.bincount(keys, slope, size), np.bincount(keys, weight, size), np.bincount(keys, minlength=size)]).reshape(3, -1, count))
        return np.concatenate(parts, axis=2)

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """The slope of the loss at each row, and its weight."""
        if self.loss == "poisson":
            mean = np.exp(self.score)
            return self.y - mean, mean
        return np.where(self.y < self.score, self.quantile - 1, self.quantile), np.ones(len(self.y))

    def next_tree(self, grower: Grower) -> Tree:
        return grower.tree(self.sums)

    def leaf_sums(self, tree: Tree) -> np.ndarray:
        leaf = self.leaf_of_rows(tree)
        return np.stack([np.bincount(leaf, v, len(tree.feature)) for v in self.gradients()])

    def residuals(self, tree: Tree, step: float) -> np.ndarray:
        """How many rows of each leaf have which residual, in units of ``step``: columns of leaf, residual and number."""
        return _added(np.stack([self.leaf_of_rows(tree), np.floor((self.y - self.score) / step), np.ones(len(self.y))]))


def _added(*counts: np.ndarray) -> np.ndarray:
    leaf, residual, number = np.concatenate(counts, axis=1)
    keys, place = np.unique(np.stack([leaf, residual]), axis=1, return_inverse=True)
    return np.concatenate([keys, np.bincount(place.ravel(), number, keys.shape[1])[None]])


class SparkBlocks:
    """The blocks of a table as one: what they answer is added up by Spark jobs."""

    def __init__(self, blocks: RDD, rounds: int = 0, earlier: RDD | None = None):
        self.blocks, self.rounds, self.earlier = blocks.persist(StorageLevel.MEMORY_AND_DISK), rounds, earlier
        if rounds % ROUNDS_PER_CHECKPOINT == 0:
            blocks.checkpoint()

    def _added_up(self, answer: Callable[[Block], np.ndarray], add: Callable, turn: int | None = None) -> np.ndarray:
        """The answers of all blocks, or of those whose turn it is."""
        def answers(number: int, blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            return map(answer, blocks) if turn is None or number % TURNS == turn else iter(())

        # Many blocks are added up in two steps, so that the driver doesn't receive them all.
        return self.blocks.mapPartitionsWithIndex(answers).treeReduce(add, 1 if self.blocks.getNumPartitions() <= 32 else 2)

    def after(self, tree: Tree) -> SparkBlocks:
        if self.earlier:
            self.earlier.unpersist()
        return SparkBlocks(self.blocks.map(lambda b: b.after(tree)), self.rounds + 1, self.blocks)

    def next_tree(self, grower: Grower) -> Tree:
        turn = self.rounds % TURNS
        if self.blocks.getNumPartitions() <= TURNS:
            return self.blocks.context.runJob(self.blocks, lambda blocks: [b.next_tree(grower) for b in blocks], [turn])[0]
        return grower.tree(lambda tree, leaves: self._added_up(lambda b: b.sums(tree, leaves), operator.add, turn))

    def leaf_sums(self, tree: Tree) -> np.ndarray:
        return self._added_up(lambda b: b.leaf_sums(tree), operator.add)

    def residuals(self, tree: Tree, step: float) -> np.ndarray:
        return self._added_up(lambda b: b.residuals(tree, step), _added)


@dataclass(frozen=True)
class Grower:
    """Finds the splits of a tree from sums of gradients. ``counts`` has the bins of each feature."""

    counts: list[int]
    categorical: list[bool]
    max_leaves: int
    min_rows_per_leaf: int

    def tree(self, sums: Callable[[Tree, list[int]], np.ndarray]) -> Tree:
        tree, leaves = Tree(), 1
        nodes, fresh = [0], sums(tree, [0])
        while True:
            splits = sorted(self.best_splits(fresh), key=lambda s: -s.gain)[: self.max_leaves - leaves]
            for s in splits:
                tree.split(nodes[s.place], s.feature, s.left_bins)
            leaves += len(splits)
            if not splits or leaves == self.max_leaves:
                return tree
            # The larger side's sums are what the smaller one leaves of their parent's.
            left = [tree.left[nodes[s.place]] for s in splits]
            small = [n + s.right_is_smaller for n, s in zip(left, splits)]
            own = sums(tree, small)
            nodes = small + [2 * n + 1 - m for n, m in zip(left, small)]
            fresh = np.concatenate([own, fresh[:, [s.place for s in splits]] - own], axis=1)

    def best_splits(self, sums: np.ndarray) -> Iterator[Split]:
        """The best split of each node that has one, from its sums of gradient, weight and rows per bin."""
        feature = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        # Categories are tried in the order of their mean gradient, other bins in their own.
        rank = np.where(np.array(self.categorical)[feature], sums[0] / np.maximum(sums[1], 1e-12), np.arange(len(feature)))
        order = np.lexsort((rank, np.broadcast_to(feature, rank.shape)), axis=-1)
        before = np.cumsum(np.take_along_axis(sums, order[None], axis=2), axis=2)
        left = before - np.concatenate([np.zeros((*sums.shape[:2], 1)), before], axis=2)[:, :, first]
        total = left[:, :, self.counts[0] - 1 : self.counts[0]]
        right = total - left
        gain = sum(side[0] ** 2 / np.maximum(side[1], 1e-12) for side in (left, right)) - total[0] ** 2 / np.maximum(total[1], 1e-12)
        enough = (np.minimum(left[2], right[2]) >= self.min_rows_per_leaf) & (gain > 1e-9)
        for place, at in enumerate(np.where(enough, gain, -np.inf).argmax(axis=1)):
            if enough[place, at]:
                left_bins = np.zeros(self.counts[feature[at]], bool)
                left_bins[order[place, first[at] : at + 1] - first[at]] = True
                yield Split(place, float(gain[place, at]), int(feature[at]), left_bins, bool(right[2, place, at] < left[2, place, at]))


@dataclass(frozen=True)
class Split:
    #: Which of the nodes in question it splits.
    place: int
    gain: float
    feature: int
    left_bins: np.ndarray
    right_is_smaller: bool


@dataclass
class BoostedTrees:
    """Estimator. ``loss`` is "poisson" or "quantile" (with ``quantile``)."""

    features: Sequence[str]
    label: str = "n"
    loss: str = "poisson"
    quantile: float = 0.5
    rounds: int = 100
    rate: float = 0.1
    max_leaves: int = 31
    min_rows_per_leaf: int = 20
    categories: dict[str, int] = field(default_factory=dict)
    max_bins: int = 64
    #: Rows that one task holds at a time.
    block_rows: int = 65_536

    def _start(self, mean: float | None, quantile: float | None, edges: list[np.ndarray]) -> BoostedTreesModel:
        init = math.log(max(mean or 0.0, 1e-9)) if self.loss == "poisson" else float(quantile or 0.0)
        return BoostedTreesModel(self.loss, init, self.rate, list(self.features), dict(self.categories), edges, quantile=self.quantile)

    def _cuts(self) -> list[float]:
        return [k / self.max_bins for k in range(1, self.max_bins)]

    def fit(self, df: DataFrame) -> BoostedTreesModel:
        """A model of all rows, which stay distributed."""
        names = list(self.features)
        table = stage(df.select(*(F.col(c).cast("double").alias(c) for c in names), F.col(self.label).cast("double").alias("_y")))
        numeric = [c for c in names if c not in self.categories]
        found = table.agg(F.count("*").alias("_n"), F.avg("_y").alias("_mean"), F.percentile_approx("_y", self.quantile, 100_000).alias("_q"),
                          (F.max("_y") - F.min("_y")).alias("_range"), *(F.percentile_approx(c, self._cuts(), 10_000).alias(c) for c in numeric)).first()
        model = self._start(found["_mean"], found["_q"], [np.unique(found[c] or []) if c in numeric else np.empty(0) for c in names])

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [b for b in batches if b.num_rows]
            columns = [np.concatenate([b.column(n).to_numpy(zero_copy_only=False) for b in rows] or [np.empty(0)]) for n in range(len(names) + 1)]
            yield pa.record_batch({"block": pa.array([pickle.dumps(Block(model, columns[:-1], columns[-1]))], pa.binary())})

        packed = table.repartition(TURNS * max(math.ceil(found["_n"] / TURNS / self.block_rows), 1)).mapInArrow(pack, "block binary")
        self._grow(model, SparkBlocks(packed.rdd.map(lambda r: pickle.loads(r["block"]))), found["_range"] or 0.0)
        return model

    def fit_rows(self, columns: Sequence[np.ndarray], y: np.ndarray) -> BoostedTreesModel:
        """A model of one short series."""
        edges = [np.empty(0) if c in self.categories else np.unique(np.quantile(v, self._cuts(), method="lower")) for c, v in zip(self.features, columns)]
        model = self._start(y.mean(), np.quantile(y, self.quantile, method="lower"), edges)
        self._grow(model, Block(model, columns, y), np.ptp(y))
        return model

    def _grow(self, model: BoostedTreesModel, rows: Block | SparkBlocks, span: float) -> None:
        """Adds the trees. ``span`` is the range of the labels."""
        step = max(span, 1e-6) / 2**16
        grower = Grower(model.bin_counts(), [f in self.categories for f in self.features], self.max_leaves, self.min_rows_per_leaf)
        for _ in range(self.rounds):
            tree = rows.next_tree(grower)
            if self.loss == "poisson":
                slope, weight = rows.leaf_sums(tree)
                tree.value = self.rate * slope / np.maximum(weight, 1e-12)
            else:
                leaf, residual, number = rows.residuals(tree, step)
                tree.value = np.zeros(len(tree.feature))
                for n in np.unique(leaf):
                    reached = np.cumsum(number[leaf == n])
                    place = np.searchsorted(reached, self.quantile * reached[-1])
                    tree.value[int(n)] = self.rate * (residual[leaf == n][place] + 0.5) * step
            model.trees.append(tree)
            rows = rows.after(tree)


def fit_series(df: DataFrame, estimators: dict[str, BoostedTrees], keys: Sequence[str] = (), kind: str = "kind") -> DataFrame:
    """One model per series and kind: ``kind`` names the estimator in each row, ``keys`` the
    series. A group is as long as its calendar. Returns the keys, ``kind`` and the pickled ``model``."""
    group = [kind, *keys]

    def fit(rows: pa.Table) -> pa.Table:
        estimator = estimators[rows[kind][0].as_py()]
        model = estimator.fit_rows([rows[c].to_numpy().astype(float) for c in estimator.features], rows[estimator.label].to_numpy().astype(float))
        return rows.select(group).slice(0, 1).append_column("model", pa.array([pickle.dumps(model)], pa.binary()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*group).schema)
    return df.groupBy(*group).applyInArrow(fit, f"{schema}, model binary")


def score_series(df: DataFrame, models: DataFrame, keys: Sequence[str], output: str = "prediction") -> DataFrame:
    """Adds each row's prediction by the model of its series, NULL if it has none."""
    def score(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        if len(rows) and len(fitted):
            model = pickle.loads(fitted["model"][0].as_py())
            found = pa.array(model.scores([rows[c].to_numpy().astype(float) for c in model.features]))
        else:
            found = pa.nulls(len(rows), pa.float64())
        return rows.append_column(output, found)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)
    return df.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInArrow(score, f"{schema}, {output} double")
