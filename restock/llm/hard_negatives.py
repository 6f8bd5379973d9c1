"""Hard negatives by an inverted multi-index: rows of another label that lie almost as close as a positive."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.corpus import absolute_uri, new_file, open_file
from restock.session import scratch_path, ship_package

#: Components are multiplied by this and rounded down, so that scores are exact integers.
STEPS = 256
#: Larger components count as this; sums of their products stay exact in a double.
LARGEST = 1 << 20
#: About this many vectors are drawn to fit the codebooks; every vector is indexed.
SAMPLE = 20_000
ROWS_PER_CELL = 512
MAX_CODEWORDS = 256
ROWS_AT_ONCE, ANCHORS_AT_ONCE, ANCHORS_PER_TASK = 4_096, 128, 2_048
FOUND = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the components as integers; rows with a null or a component that is not finite are left out."""
    missing = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * STEPS))).cast("int"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~missing)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), steps.alias("vector")))


def nearest(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmin((codebook ** 2).sum(1) - 2 * points @ codebook.T, axis=1)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Up to ``size`` means of ``points`` (Lloyd's algorithm); equal points count once."""
    points = np.unique(points, axis=0)
    codebook = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(rounds):
        own = nearest(points, codebook)
        counts, sums = np.bincount(own, minlength=len(codebook)), np.zeros_like(codebook)
        np.add.at(sums, own, points)
        codebook = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codebook)
    return codebook


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def write_index(vectors: DataFrame, width: int, codebooks: tuple[np.ndarray, np.ndarray], folder: str) -> None:
    """Write every vector into the cell of its two nearest codewords, one for each half.

    A partition writes one Arrow file whose batches each hold rows of one cell. ``parts`` lists
    them with the distance of their farthest half from its codeword. A cell with many rows
    spreads over several batches and partitions.
    """
    def into_cells(batches):
        for batch in batches:
            first, second = (nearest(h, c) for h, c in zip(halves(matrix(batch.column("vector"), width)), codebooks))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first, pa.int32()), pa.array(second, pa.int32())],
                                             ["vec_id", "label", "vector", "first", "second"])

    def write(batches):
        number, listed = TaskContext.get().partitionId(), []
        schema = pa.schema({"vec_id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.int32())})
        with new_file(folder, f"{number:06d}.arrow") as out, pa.ipc.new_file(out, schema) as file:
            for batch in batches:
                cells = np.stack([batch.column(c).to_numpy() for c in ("first", "second")], 1)
                starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(1)]) if len(cells) else []
                for start, end in zip(starts, [*starts[1:], len(cells)]):
                    for at in range(start, end, ROWS_AT_ONCE):
                        part = batch.slice(at, min(ROWS_AT_ONCE, end - at)).select(schema.names)
                        file.write_batch(pa.RecordBatch.from_arrays(part.columns, schema=schema))
                        radii = [np.linalg.norm(h - c[k], axis=1).max() for h, c, k in
                                 zip(halves(matrix(part.column("vector"), width)), codebooks, cells[at])]
                        listed.append((number, len(listed), *map(int, cells[at]), *map(float, radii)))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(listed, columns=["file", "batch", "first", "second", "radius1", "radius2"])
                                         .astype({"radius1": float, "radius2": float} | dict.fromkeys(
                                             ["file", "batch", "first", "second"], "int64")), preserve_index=False)

    placed = vectors.mapInArrow(into_cells, "vec_id long, label long, vector array<int>, first int, second int")
    (placed.repartitionByRange("first", "second", "vec_id").sortWithinPartitions("first", "second", "vec_id")
     .mapInArrow(write, "file long, batch long, first long, second long, radius1 double, radius2 double")
     .write.parquet(f"{folder}/parts"))


class MultiIndex:
    """Finds the rows that score highest, reading only cells that may hold one of them."""

    def __init__(self, folder: str, codebooks: tuple[np.ndarray, np.ndarray]):
        store, path = fs.FileSystem.from_uri(f"{folder}/parts")
        parts = pq.read_table(path, filesystem=store).to_pandas()
        self.folder, self.codebooks, self.files, self.parts = folder, codebooks, {}, defaultdict(list)
        for p in parts.itertuples():
            self.parts[p.first, p.second].append((p.file, p.batch))
        self.radii = [np.full(len(c), -np.inf) for c in codebooks]
        np.maximum.at(self.radii[0], parts["first"], parts["radius1"])
        np.maximum.at(self.radii[1], parts["second"], parts["radius2"])

    def rows(self, cell: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for number, batch in self.parts.get(cell, ()):
            if number not in self.files:
                self.files[number] = pa.ipc.open_file(open_file(self.folder, f"{number:06d}.arrow"))
            part = self.files[number].get_batch(batch)
            yield part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), self.width)

    @property
    def width(self) -> int:
        return sum(c.shape[1] for c in self.codebooks)

    def half_bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query and codeword, the most that a half in that codeword's reach can add to the score."""
        return [h @ c.T + np.linalg.norm(h, axis=1)[:, None] * r for h, c, r in zip(halves(queries), self.codebooks, self.radii)]

    @staticmethod
    def cells(bounds: list[np.ndarray]) -> Iterator[tuple[float, int, int]]:
        """Cells by falling bound on any query's score there: the multi-sequence walk over two sorted lists."""
        tops = [b.max(0) for b in bounds]
        orders = [np.argsort(-t) for t in tops]
        bound = lambda a, b: -(tops[0][orders[0][a]] + tops[1][orders[1][b]])
        heap, seen = [(bound(0, 0), 0, 0)], {(0, 0)}
        while heap:
            top, a, b = heappop(heap)
            yield -top, int(orders[0][a]), int(orders[1][b])
            for step in ((a + 1, b), (a, b + 1)):
                if step[0] < len(orders[0]) and step[1] < len(orders[1]) and step not in seen:
                    seen.add(step)
                    heappush(heap, (bound(*step), *step))

    def best(self, queries, ids, labels, same_label: bool, low, high, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Each query's ``top`` partners with a score from ``low`` to ``high``: scores (-inf: none left) and ids.

        The highest score comes first, ties by smaller id. A query needs no further cell once
        its window is certain: no cell left can reach ``low`` or its last partner's score.
        """
        scores, partners = np.full((len(queries), top), -np.inf), np.zeros((len(queries), top), "i8")
        bounds, need = self.half_bounds(queries), low.astype(float)
        for bound, *cell in self.cells(bounds):
            if not len(need) or bound + 0.5 < need.min():
                break
            # Scores are integers; the half covers what rounding takes from a bound.
            open_ = np.flatnonzero(bounds[0][:, cell[0]] + bounds[1][:, cell[1]] + 0.5 >= need)
            for row_ids, row_labels, rows in self.rows(tuple(cell)) if len(open_) else ():
                found = queries[open_] @ rows.T
                fits = (found >= need[open_, None]) & (found <= high[open_, None]) & (row_ids != ids[open_, None])
                fits &= (row_labels == labels[open_, None]) == same_label
                hit = np.flatnonzero(fits.any(1))
                found, own = np.where(fits[hit], found[hit], -np.inf), open_[hit]
                if found.shape[1] > top:
                    found[found < np.partition(found, -top, axis=1)[:, -top, None]] = -np.inf
                at, column = np.nonzero(found > -np.inf)
                group = np.r_[np.repeat(np.arange(len(own)), top), at]
                score, partner = np.r_[scores[own].ravel(), found[at, column]], np.r_[partners[own].ravel(), row_ids[column]]
                order = np.lexsort((partner, -score, group))
                group = group[order]
                first = order[np.arange(len(group)) - np.searchsorted(group, group) < top]
                scores[own], partners[own] = score[first].reshape(-1, top), partner[first].reshape(-1, top)
                need[own] = np.maximum(low[own], scores[own, -1])
        return scores, partners


def negatives_of(index: MultiIndex, anchors: pd.DataFrame, positives: int, negatives: int, percent: int) -> pd.DataFrame:
    """The nearest positives of each anchor and, for each of them, the nearest negatives in its window."""
    queries = np.stack(anchors["vector"]).astype(float)
    ids, labels, everything = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), np.full(len(anchors), np.inf)
    scores, partners = index.best(queries, ids, labels, True, -everything, everything, positives)
    anchor, place = np.nonzero(scores > -np.inf)
    high = scores[anchor, place]
    low = -(-percent * high.astype("i8") // 100)
    found, others = index.best(queries[anchor], ids[anchor], labels[anchor], False, low, high, negatives)
    pair, rank = np.nonzero(found > -np.inf)
    return pd.DataFrame({"anchor_id": ids[anchor[pair]], "positive_id": partners[anchor, place][pair], "rank": rank + 1,
                         "negative_id": others[pair, rank], "positive_score": high[pair].astype("i8"),
                         "negative_score": found[pair, rank].astype("i8")})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the nearest rows of other labels in a window.

    Takes ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns are ignored.
    ``is_anchor`` is a condition on ``vec_id`` and ``label``. The score is the inner product of
    the components in whole steps of 1/256. A negative scores at most as high as the positive,
    and at least ``percent`` % of it, so that it is hard but unlikely to be a missed positive.

    All rows are searched and the result is exact; the index only saves reading. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go
    to the smaller id. Rows with a null id, label, vector or component, or one that is not
    finite, take no part. Vectors shorter than the longest are filled up with zeros. Rows that
    repeat an id are partners of others, each for itself, but never of one another. No rows, or
    no anchors, give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = absolute_uri(scratch_path(spark, "multi-index"))
    rows = whole_vectors(vectors)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return spark.createDataFrame([], FOUND)
    rows = rows.withColumn("vector", F.slice(F.concat("vector", F.array_repeat(F.lit(0), width)), 1, width))
    drawn = rows.select("vector").sample(min(1.0, SAMPLE / count), seed=0).toArrow()
    sample = matrix(drawn.column("vector").combine_chunks(), width) if drawn.num_rows else np.zeros((1, width))
    codewords = min(MAX_CODEWORDS, max(2, round((count / ROWS_PER_CELL) ** 0.5)))
    codebooks = tuple(fit_codebook(h, codewords) for h in halves(sample))
    write_index(rows, width, codebooks, folder)

    def search(frames):
        index = None
        for frame in frames:
            index = index or MultiIndex(folder, codebooks)
            for at in range(0, len(frame), ANCHORS_AT_ONCE):
                yield negatives_of(index, frame.iloc[at:at + ANCHORS_AT_ONCE], positives, negatives, percent)

    anchors = rows.where(is_anchor).checkpoint()
    tasks = max(spark.sparkContext.defaultParallelism, anchors.count() // ANCHORS_PER_TASK)
    return anchors.repartition(tasks, "vec_id").mapInPandas(search, FOUND)
