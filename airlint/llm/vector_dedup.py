"""Near-duplicate vectors of equal label, by product quantisation.

Directions are grouped into inverted lists around coarse centroids. What a centroid leaves of
a vector is cut into subspaces, each stored as the code of its nearest codeword. A query
visits every list that a linked vector can be in without looking back, looks its distances to all codes
up in tables, and only vectors whose coded distance allows a link are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.operators.graph import connected_components
from airlint.session import new_run_dir

_CODES = 256


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(turns):
        of = _nearest(x, centres)
        n = np.bincount(of, minlength=len(centres))
        sums = np.stack([np.bincount(of, d, len(centres)) for d in x.T], axis=1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass
class Quantizer:
    """Coarse centroids, and the codewords of each subspace of the residuals."""

    coarse: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, subspaces: int, seed: int = 1) -> Quantizer:
        rng = np.random.default_rng(seed)
        coarse = _k_means(x, lists, rng)
        rest = x - coarse[_nearest(x, coarse)]
        return cls(coarse, [_k_means(part, _CODES, rng) for part in np.array_split(rest, subspaces, axis=1)])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its codes, and how far the coded vector is from it."""
        home = _nearest(x, self.coarse)
        parts = np.array_split(x - self.coarse[home], len(self.words), axis=1)
        codes = np.stack([_nearest(p, w) for p, w in zip(parts, self.words)], axis=1)
        error = sum(((p - w[c]) ** 2).sum(axis=1) for p, w, c in zip(parts, self.words, codes.T))
        return home, codes.astype(np.uint8), np.sqrt(error)

    def visits(self, x: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """Which lists begin within ``reach`` of each vector, its own included."""
        far = ((x[:, None, :] - self.coarse[None]) ** 2).sum(axis=2) if len(x) * self.coarse.size < 2**24 else (
            (x**2).sum(axis=1)[:, None] + (self.coarse**2).sum(axis=1) - 2 * x @ self.coarse.T)
        between = np.sqrt(((self.coarse[home][:, None, :] - self.coarse[None]) ** 2).sum(axis=2))
        out = far - far[np.arange(len(x)), home][:, None] <= 2 * between * reach + 1e-12
        out[np.arange(len(x)), home] = True
        return out

    def distances(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distances from vectors to the coded ones of one list, summed up from tables."""
        parts = np.array_split(x - self.coarse[cell], len(self.words), axis=1)
        total = np.zeros((len(x), len(codes)))
        for p, w, c in zip(parts, self.words, codes.T):
            total += ((p[:, None, :] - w[None]) ** 2).sum(axis=2)[:, c]
        return np.sqrt(total)


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", least: float = 0.98, lists: int = 64, subspaces: int = 8,
                    sample: int = 16_384, block: int = 2_048) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors are linked if their labels are equal and not null and their cosine, in double
    precision, is ``least`` or more. ``component_id`` is the smallest id that links lead
    to. Vectors that are null, empty, zero, or hold nulls, infinities or NaN have no links,
    and those of different lengths are never linked. Ids must be set and distinct. Other
    columns are ignored.

    Centroids and codewords are learned from up to ``sample`` distinct vectors; every vector
    is indexed. Equal vectors are merged first. Lists are searched in blocks of about
    ``block`` vectors, so a list that holds most of a label is many tasks' work. Links are
    counted where they are found; only one edge per vector and block leaves a task.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "similar-vectors")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("v"))
    usable = rows.where(
        F.col("label").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    merged = usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    merged = stage(merged.withColumn("size", F.size("v")), "merged")
    models = {}
    for size in [r[0] for r in merged.select("size").distinct().collect()]:
        some = merged.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(sample).select("v").toPandas()["v"]
        x = np.stack(some)
        models[size] = Quantizer.fit(x / np.linalg.norm(x, axis=1)[:, None], min(lists, 1 + len(x) // 64), min(subspaces, size))
    model = spark.sparkContext.broadcast(models)
    # A linked vector lies up to this far off. If a border is between the two, one of them is
    # within half of that from it, and visits the other's list.
    radius = float(np.sqrt(2 - 2 * least))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1024) for i in range(0, len(whole), 1024)):
                sizes = batch["size"].to_numpy()
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    x = part["v"].flatten().to_numpy().reshape(-1, size)
                    x = x / np.linalg.norm(x, axis=1)[:, None]
                    own = model.value[size]
                    home, codes, error = own.encode(x)
                    visits = own.visits(x, home, radius / 2 + 1e-6)
                    binary = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
                    yield pa.RecordBatch.from_arrays([
                        part["id"], part["label"].cast(pa.string()), pa.array(sizes[sizes == size]).cast(pa.int32()), part["copies"], binary(x), pa.array(home.astype(np.int32)),
                        binary(codes), pa.array(error), pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32()))],
                        ["id", "label", "size", "copies", "x", "home", "codes", "error", "visits"])

    schema = "id long, label string, size int, copies long, x binary, home int, codes binary, error double, visits array<int>"
    stage(merged.mapInArrow(indexed, schema), "index")
    cell = ["label", "size", "cell"]

    def in_cells(of: Column) -> DataFrame:
        """The index by the given cells, with the number of blocks of each cell's list."""
        index = spark.read.parquet(f"{folder}/index")
        lengths = index.groupBy("label", "size", F.col("home").alias("cell")).agg(
            F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        return index.withColumn("cell", of).join(lengths, cell)

    queries, listed = in_cells(F.explode("visits")), in_cells(F.col("home"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    queries = queries.withColumn("row", own_block).withColumn("column", every_block)
    listed = listed.withColumn("column", own_block).withColumn("row", every_block)

    def searched(key: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
        size, place = key[1].as_py(), key[2].as_py()
        empty = np.zeros(0, np.int64)
        out = [(empty, empty, empty)]
        if len(asked) and len(stored):
            def columns(t: pa.Table) -> tuple:
                return (t["id"].to_numpy(), t["copies"].to_numpy(), t["home"].to_numpy(),
                        np.frombuffer(b"".join(t["x"].to_pylist())).reshape(-1, size))

            ids, copies, _, x = columns(stored)
            codes = np.frombuffer(b"".join(stored["codes"].to_pylist()), np.uint8).reshape(len(ids), -1)
            error = stored["error"].to_numpy()
            visits = np.zeros((len(ids), len(model.value[size].coarse)), bool)
            for i, v in enumerate(stored["visits"].to_pylist()):
                visits[i, v] = True
            q_ids, q_copies, q_home, q = columns(asked)
            for i in range(0, len(q_ids), 256):
                s = slice(i, i + 256)
                near = model.value[size].distances(q[s], place, codes) - error <= radius + 1e-6
                # A pair that both sides look up counts in the list of the smaller number.
                home = q_home[s][:, None]
                both = visits[:, q_home[s]].T
                mine = np.where(home == place, q_ids[s][:, None] < ids, ~both | (home > place))
                near &= mine
                some = np.flatnonzero(near.any(axis=0))
                linked = near[:, some] & (q[s] @ x[some].T >= least)
                a, b = np.nonzero(linked)
                if len(a):
                    out += _spanning(q_ids[s], ids[some], a, b, linked @ copies[some], q_copies[s] @ linked)
        ids, roots, n = (np.concatenate(c).astype(np.int64) for c in zip(*out))
        return pa.table({"id": ids, "root": roots, "n": n})

    keys = [*cell, "row", "column"]
    found = stage(queries.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInArrow(searched, "id long, root long, n long"), "links")
    links = found.groupBy("id").agg(F.sum("n").alias("links"))
    classes = merged.join(links, "id", "left").select(
        "label", "v", F.col("id").alias("first"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    groups = connected_components(merged.select(F.col("id").alias("node")), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = usable.join(classes, ["label", "v"]).join(groups, F.col("first") == F.col("node")).select("id", "n_links", "component")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _spanning(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, n_left: np.ndarray,
              n_right: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For both sides of the links (a, b): ids, the smallest id each is connected to, and link counts."""
    low, high = left.copy(), right.copy()
    while True:
        before = low.sum(), high.sum()
        np.minimum.at(high, b, low[a])
        np.minimum.at(low, a, high[b])
        if (low.sum(), high.sum()) == before:
            break
    return [(ids[n > 0], root[n > 0], n[n > 0]) for ids, root, n in ((left, low, n_left), (right, high, n_right))]
