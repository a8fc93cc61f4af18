"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation of the leading principal directions is learned so that the signs of a rotated vector
give a balanced binary code near to the vector.  Codes are cut into parts, one lookup table each:
close vectors differ in few bits, so at least one part of their codes is equal or one bit apart.
Where the data make that too rare, further rotations give further codes with tables of their own.
Pairs found there are ranked again with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.components import connected_components
from tabspark.session import ship_package, store, table_path

MIN_COSINE = 0.93
#: Rows that the rotation is learned from.  Every row is indexed.
LEARN_ROWS = 10_000
LEARN_STEPS = 30
CODE_BITS, TABLES = 64, 4
PART_BITS = CODE_BITS // TABLES
#: Rotations are added until their tables find this share of pairs that are only just similar enough.
RECALL, MOST_ROTATIONS = 0.97, 32


def _learn_rotation(sample: np.ndarray, seed: int = 0, bits: int = CODE_BITS, steps: int = LEARN_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The mean and a projection to ``bits`` values whose signs are the code.

    Vectors with fewer than ``bits`` dimensions are first spread over random directions.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    if centred.shape[1] >= bits:
        _, axes = np.linalg.eigh(centred.T @ centred)
        basis = axes[:, ::-1][:, :bits]
    else:
        basis = rng.normal(size=(centred.shape[1], bits))
    flat = centred @ basis
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    return mean, basis @ turn


def _learn_rotations(sample: np.ndarray, min_cosine: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """The mean and as many projections as it takes to find pairs with a cosine of ``min_cosine``.

    Such pairs are made by turning each vector of the sample towards another one, so that they differ
    in the directions in which the data do.
    """
    other = sample[np.random.default_rng(0).permutation(len(sample))]
    cosine = (sample * other).sum(axis=1, keepdims=True)
    away = other - cosine * sample
    length = np.linalg.norm(away, axis=1, keepdims=True)
    far = ((cosine < min_cosine) & (length > 1e-9))[:, 0]
    a = sample[far]
    b = min_cosine * a + np.sqrt(1 - min_cosine ** 2) * away[far] / length[far]
    missed = np.ones(len(a), bool)
    turns: list[np.ndarray] = []
    while not turns or (missed.sum() > (1 - RECALL) * len(a) and len(turns) < MOST_ROTATIONS):
        mean, turn = _learn_rotation(sample, len(turns))
        apart = ((a - mean) @ turn > 0) != ((b - mean) @ turn > 0)
        missed &= (apart.reshape(-1, TABLES, PART_BITS).sum(axis=2) > 1).all(axis=1)
        turns.append(turn)
    return mean, turns


def _usable(vector: Column) -> Column:
    """No null or non-finite component, and not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(v, np.float64) for v in column.to_pylist()]


def _code_rows(models: dict[int, tuple[np.ndarray, list[np.ndarray]]], rotations: int):
    """The parts of ``rotations`` codes for each vector; where fewer were learned, the last one again."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(PART_BITS)
        for batch in batches:
            codes = np.zeros((len(batch), rotations, TABLES), np.int32)
            vectors = _matrix(batch.column("vector"))
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                mean, turns = models[int(size)]
                at = np.flatnonzero(sizes == size)
                rows = np.stack([vectors[i] for i in at])
                rows /= np.abs(rows).max(axis=1, keepdims=True)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                for i in range(rotations):
                    bits = (rows - mean) @ turns[min(i, len(turns) - 1)] > 0
                    codes[at, i] = bits.reshape(-1, TABLES, PART_BITS) @ weights
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * rotations * TABLES)
            yield pa.record_batch({"a": batch.column("a"), "label": batch.column("label"), "size": pa.array(sizes, pa.int32()),
                                   "parts": pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))})
    return rows


def _close_rows(min_cosine: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(_matrix(batch.column("of_a")), _matrix(batch.column("of_b")), strict=True):
                x, y = x / np.abs(x).max(), y / np.abs(y).max()
                near.append(bool(x @ y >= min_cosine * np.sqrt((x @ x) * (y @ y))))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return rows


def _candidates(codes: DataFrame) -> DataFrame:
    """Pairs a < b of one label whose codes have a part that is equal or one bit apart.

    A pair that several tables find is taken from the first of them alone.
    """
    stored = codes.select("a", "label", "size", "parts", F.posexplode("parts").alias("table", "part"))
    asked = stored.select(F.col("a").alias("b"), "label", "size", F.col("parts").alias("parts_b"), "table", "part")
    flips = F.explode(F.array(*[F.lit(flip) for flip in (0, *(1 << i for i in range(PART_BITS)))]))
    asked = asked.withColumn("flip", flips).withColumn("part", F.col("part").bitwiseXOR(F.col("flip"))).drop("flip")
    close = F.zip_with("parts", "parts_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= 1)
    found_before = F.exists(F.slice(close, F.lit(1), F.col("table")), lambda x: x)
    # Spark takes the size of the codes for that of the rows made from them, and might broadcast those.
    return stored.join(asked.hint("merge"), ["label", "size", "table", "part"]).where(F.col("a") < F.col("b")).where(~found_before).select("a", "b")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, learn_rows: int = LEARN_ROWS) -> DataFrame:
    """Link vectors of equal label with a cosine of ``min_cosine`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``; returns per row ``vec_id``, ``n_links``,
    ``component_id`` (the smallest vec_id reachable over links) and ``kept`` (whether that is its
    own).  Null or zero vectors, those with null or non-finite components and rows without label or
    vec_id link with nothing, and vectors of different lengths never link.  Equal vectors are
    searched once and counted as links of each other.  Rows that repeat a vec_id count as copies.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    usable = rows.where(_usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    same = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("a"), F.count("*").alias("copies"))
    classes = store(same, "embedding_dedup/classes")
    models = {}
    for row in classes.select(F.size("vector").alias("n")).distinct().collect():
        # A bounded sample in the order of a hash, so that it does not depend on how rows are stored.
        sample = classes.where(F.size("vector") == row.n).orderBy(F.xxhash64("a"), "a").limit(learn_rows).select("vector").toPandas()
        unit = np.stack([np.asarray(v, np.float64) for v in sample.vector])
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        models[row.n] = _learn_rotations(unit / np.linalg.norm(unit, axis=1, keepdims=True), min_cosine)
    rotations = max((len(turns) for _, turns in models.values()), default=1)
    codes = store(classes.mapInArrow(_code_rows(models, rotations), "a long, label int, size int, parts array<int>"), "embedding_dedup/codes")
    pairs = store(_candidates(codes), "embedding_dedup/candidates")
    full = classes.select("a", "vector")
    links = store(pairs.join(full.withColumnRenamed("vector", "of_a"), "a")
                  .join(full.select(F.col("a").alias("b"), F.col("vector").alias("of_b")), "b")
                  .mapInArrow(_close_rows(min_cosine), "a long, b long"), "embedding_dedup/links")
    parts = connected_components(links)
    copies = classes.select("a", "copies")
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (both.join(copies.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.sum("copies").alias("linked")))
    outcome = store(classes.join(linked, "a", "left").join(parts.withColumnRenamed("id", "a"), "a", "left")
                    .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component_id", "a").alias("component_id")), "embedding_dedup/outcome")
    return rows.join(outcome, ["label", "vector"], "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors among the stored embeddings."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
