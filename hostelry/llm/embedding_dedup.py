"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours.  Sorting the
vectors along a few random projections gives the first lists; each further
round compares the neighbours of a vector with one another, because a
neighbour's neighbour is likely a neighbour, until lists stop finding links.
Links are pairs of equal label whose cosine reaches the threshold.

A list that is full of links says little about how many there are.  Such lists
are enlarged to the whole group that links reach: its vectors are compared in
blocks and only counts leave a block, so large groups never list their pairs.
An audit knows all links of a set of query vectors.  While these miss too many,
more projections are added; if that does not help, or too few query vectors
have links to tell, all vectors of each label are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.operators.components import connected_components
from hostelry.session import materialize

NEIGHBOURS = 8
PROJECTIONS = 4
#: Vectors compared at once.
BLOCK = 512
#: Rounds of further projections before all vectors are compared.
ATTEMPTS = 5
#: Vectors that the audit compares with all others: the next number, until ENOUGH of them have a few links.
QUERIES = (1000, 4000, 16000)
ENOUGH = 100
CODE_BITS = 30
#: Columns that name two blocks of one component.
PAIR = ["component", "i", "j"]


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per input row.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Only vectors of the same label and length are compared.  A
    null id or label, and a vector that is null, zero, or holds a null or a
    non-finite number, links with nothing and is its own component.  Equal
    vectors are links of each other.  ``kept`` marks one vector per component.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(_usable(F.col("embedding")), F.lit(False)))
    distinct = materialize(_units(rows.where(sound).groupBy("label", "embedding")
                                  .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))), "vectors")
    nodes = distinct.select("node", "label", "size", "unit")

    truth = _true_links(nodes, threshold)
    links = lists = None
    for attempt in range(ATTEMPTS if truth is not None else 0):
        trees = range(attempt * PROJECTIONS, (attempt + 1) * PROJECTIONS)
        links, lists = _descend(nodes, _projected(nodes, trees, threshold), links, lists, threshold)
        groups = connected_components(links, "node", "other")
        degrees = materialize(_degrees(distinct.join(groups, "node"), threshold), "link-counts")
        if _recall(truth, degrees) >= recall:
            break
    else:
        groups = connected_components(_joined(distinct, threshold), "node", "other")
        degrees = materialize(_degrees(distinct.join(groups, "node"), threshold), "link-counts")

    found = (distinct.join(groups, "node", "left").join(degrees, "node", "left")
             .select("node", "label", "embedding", F.coalesce("component", "node").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = materialize(found, "vector-groups").select("label", "embedding", "component_id", "n_links")
    return (rows.where(sound).join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .union(rows.where(~sound).select("vec_id", F.lit(0).cast("long"), "vec_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(v, lambda x: x != 0)


def _units(vectors: DataFrame) -> DataFrame:
    """Add ``size`` and ``unit``, the vector at length one as bytes of doubles."""
    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        return column.map(lambda v: _unit(np.asarray(v, dtype=np.float64)).tobytes())
    return vectors.withColumn("size", F.size("embedding")).withColumn("unit", unit("embedding"))


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max()  # squares of very small or large numbers stay in range
    return v / np.sqrt(v @ v)


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=np.float64).reshape(len(units), -1)


def _groups(batches: Iterator[pd.DataFrame], keys: list[str], step: int, most: int = BLOCK) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys from sorted batches, in pieces of up to ``most`` rows.

    Pieces of a longer run start ``step`` rows apart, so with a step below
    ``most`` they overlap.
    """
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        starts = np.flatnonzero((rest[keys] != rest[keys].shift()).any(axis=1).to_numpy())
        for start, stop in zip(starts[:-1], starts[1:]):
            yield from _pieces(rest.iloc[start:stop], step, most)
        rest = rest.iloc[starts[-1]:] if len(starts) else rest
        while len(rest) > most:
            yield rest.iloc[:most]
            rest = rest.iloc[step:]
    if rest is not None and len(rest):
        yield from _pieces(rest, step, most)


def _pieces(run: pd.DataFrame, step: int, most: int) -> Iterator[pd.DataFrame]:
    while len(run) > most:
        yield run.iloc[:most]
        run = run.iloc[step:]
    yield run


def _compare(pieces: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """What each piece adds to the lists of its vectors.

    A vector gets its nearest few if they beat what its list has already
    (``least``), and the first vector of the piece that it links with, which
    holds large groups together.
    """
    for piece in pieces:
        if len(piece) < 2:
            continue
        unit, node, least = _matrix(piece["unit"]), piece["node"].to_numpy(), piece["least"].to_numpy()
        cosine = unit @ unit.T
        cosine[node[:, None] == node[None, :]] = -2
        k = min(NEIGHBOURS, len(piece) - 1)
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        i, j = np.repeat(np.arange(len(piece)), k), near.ravel()
        better = cosine[i, j] > least[i]
        first = np.argmax(cosine >= threshold, axis=1)
        linked = np.flatnonzero(cosine[np.arange(len(piece)), first] >= threshold)
        i, j = np.concatenate([i[better], linked]), np.concatenate([j[better], first[linked]])
        if len(i):
            yield pd.DataFrame({"node": node[i], "other": node[j], "cosine": cosine[i, j]})


def _pairs(sorted_rows: DataFrame, keys: list[str], step: int, threshold: float) -> DataFrame:
    kind = sorted_rows.schema["node"].dataType.simpleString()
    return sorted_rows.mapInPandas(lambda batches: _compare(_groups(batches, keys, step), threshold),
                                   f"node {kind}, other {kind}, cosine double")


def _projected(nodes: DataFrame, trees: range, threshold: float) -> DataFrame:
    """Pairs that lie close together along one of several random projections."""
    @F.pandas_udf("array<long>")
    def codes(units: pd.Series) -> pd.Series:
        out = []
        for unit in units.map(lambda b: np.frombuffer(b, dtype=np.float64)):
            out.append([_planes(t, len(unit)) @ unit > 0 for t in trees])
        return pd.Series([(np.array(signs) @ (1 << np.arange(CODE_BITS)[::-1])).tolist() for signs in out])

    placed = (nodes.select("node", "label", "size", "unit", F.lit(-2.0).alias("least"), F.posexplode(codes("unit")).alias("tree", "code")))
    keys = ["tree", "label", "size"]
    return _pairs(placed.repartitionByRange(*keys, "code", "node").sortWithinPartitions(*keys, "code", "node"),
                  keys, BLOCK // 2, threshold)


_PLANES: dict[tuple[int, int], np.ndarray] = {}


def _planes(tree: int, size: int) -> np.ndarray:
    if (tree, size) not in _PLANES:
        _PLANES[tree, size] = np.random.default_rng(tree).standard_normal((CODE_BITS, size))
    return _PLANES[tree, size]


def _descend(nodes: DataFrame, pairs: DataFrame, links: DataFrame | None, lists: DataFrame | None,
             threshold: float) -> tuple[DataFrame, DataFrame]:
    """Refine the lists until a round adds fewer than one link in a hundred."""
    before = links.count() if links is not None else 0
    while True:
        pairs = materialize(pairs, "compared")
        new_links = pairs.where(F.col("cosine") >= threshold).select(F.least("node", "other").alias("node"),
                                                                      F.greatest("node", "other").alias("other"))
        links = materialize((links.union(new_links) if links is not None else new_links).distinct(), "vector-links")
        every = pairs.union(lists.select("node", "other", "cosine")) if lists is not None else pairs
        nearest = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
        lists = materialize(every.distinct().withColumn("rank", F.row_number().over(nearest))
                            .where(F.col("rank") <= NEIGHBOURS), "neighbours")
        now = links.count()
        if now - before <= now / 100:
            return links, lists
        before = now
        pairs = _neighbours_of_neighbours(nodes, lists, threshold)


def _neighbours_of_neighbours(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors that have a neighbour in common, at that neighbour."""
    least = lists.groupBy("node").agg(F.min("cosine").alias("least"))
    carried = materialize(nodes.select("node", "unit").join(least, "node"), "carried-vectors")
    meet = (lists.select(F.col("other").alias("pivot"), "node").union(lists.select(F.col("node"), F.col("other")))
            .union(lists.select("node", "node")).distinct())
    met = meet.join(carried, "node").repartitionByRange("pivot", "node").sortWithinPartitions("pivot", "node")
    return _pairs(met.select("pivot", "node", "unit", "least"), ["pivot"], BLOCK // 2, threshold)


def _block_pairs(members: DataFrame) -> DataFrame:
    """The vectors of each component in blocks, sorted so that every two blocks meet once."""
    sizes = materialize(members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "group-sizes")
    placed = (members.join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"),
                      "own", "node", "copies", "label", "unit"))
    return placed.repartition(*PAIR).sortWithinPartitions(*PAIR)


def _degrees(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, links, others)``: how many vectors of its group each vector links with, copies counted and not."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, PAIR, 1 << 40, 1 << 40):
            unit, own, copies = _matrix(group["unit"]), group["own"].to_numpy(), group["copies"].to_numpy()
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if group["i"].iloc[0] != group["j"].iloc[0]:
                linked &= own[:, None] != own[None, :]
            yield pd.DataFrame({"node": group["node"], "links": linked @ copies, "others": linked.sum(axis=1)})

    kind = members.schema["node"].dataType.simpleString()
    return (_block_pairs(members).mapInPandas(count, f"node {kind}, links long, others long")
            .groupBy("node").agg(F.sum("links").alias("links"), F.sum("others").alias("others")))


def _joined(distinct: DataFrame, threshold: float) -> DataFrame:
    """``(node, other)`` pairs that hold together all that links hold together, from comparing all vectors of a label."""
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, PAIR, 1 << 40, 1 << 40):
            unit, node = _matrix(group["unit"]), group["node"].to_numpy()
            start = _starts(unit @ unit.T >= threshold)
            reached = np.flatnonzero(start != np.arange(len(start)))
            yield pd.DataFrame({"node": node[reached], "other": node[start[reached]]})

    kind = distinct.schema["node"].dataType.simpleString()
    labels = distinct.groupBy("label", "size").agg(F.min("node").alias("component"))
    return _block_pairs(distinct.join(labels, ["label", "size"])).mapInPandas(join, f"node {kind}, other {kind}")


def _starts(linked: np.ndarray) -> np.ndarray:
    """For each row the first row that links reach it from."""
    start = np.full(len(linked), -1)
    for first in range(len(linked)):
        new = np.array([first] if start[first] < 0 else [], dtype=int)
        while len(new):
            start[new] = first
            new = np.flatnonzero(linked[new].any(axis=0) & (start < 0))
    return start


def _true_links(nodes: DataFrame, threshold: float) -> DataFrame | None:
    """``(node, expected)``: how many others each query vector links with, if it links with any.

    None if too few query vectors have a few links, unless all vectors were
    queries.
    """
    for most in QUERIES:
        queries = nodes.orderBy(F.xxhash64("node"), "node").limit(most).toPandas()
        truth = materialize(_compared_with_all(nodes, queries, threshold), "true-links")
        if len(queries) < most or truth.where(F.col("expected") <= NEIGHBOURS).count() >= ENOUGH:
            return truth
    return None


def _compared_with_all(nodes: DataFrame, queries: pd.DataFrame, threshold: float) -> DataFrame:
    shared = nodes.sparkSession.sparkContext.broadcast(
        {key: (own["node"].to_numpy(), _matrix(own["unit"])) for key, own in queries.groupby(["label", "size"])})

    def true_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expected = {key: np.zeros(len(node), dtype=np.int64) for key, (node, _) in shared.value.items()}
        for batch in batches:
            for key, own in batch.groupby(["label", "size"]):
                for at in range(0, len(own) if key in expected else 0, BLOCK):
                    (node, unit), part = shared.value[key], own.iloc[at:at + BLOCK]
                    linked = unit @ _matrix(part["unit"]).T >= threshold
                    expected[key] += (linked & (node[:, None] != part["node"].to_numpy()[None, :])).sum(axis=1)
        for key, number in expected.items():
            yield pd.DataFrame({"node": shared.value[key][0], "expected": number})[number > 0]

    kind = nodes.schema["node"].dataType.simpleString()
    return nodes.mapInPandas(true_links, f"node {kind}, expected long").groupBy("node").agg(F.sum("expected").alias("expected"))


def _recall(truth: DataFrame, degrees: DataFrame) -> float:
    """Mean share of its links that was found for a query vector.

    Vectors with a few links and with many are averaged apart and the lower
    mean counts, so a large group does not hide pairs that were missed.
    """
    share = F.least("expected", F.coalesce("others", F.lit(0))) / F.col("expected")
    means = truth.join(degrees, "node", "left").groupBy(F.col("expected") <= NEIGHBOURS).agg(F.avg(share).alias("mean"))
    return min((r["mean"] for r in means.collect()), default=1.0)
