"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are projected on the leading principal axes of the table, which never moves two of
them further apart, and laid out in the order of grid cells as wide as the largest distance at
which vectors still link. The sequence is cut into blocks with a bounding box each. Starting
from the whole sequence, pairs of intervals are divided into pairs of smaller ones, and those
whose boxes are too far apart are left out; what remains are pairs of blocks to compare exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.components import components

COSINE = 0.98
AXES = 4
BLOCK_VECTORS = 1024
CHILDREN_BITS = 3  # an interval is divided into up to eight

_GROUP = ["label", "width"]
_CELLS = [f"cell_{k}" for k in range(AXES)]
_BOX = [f"{end}_{k}" for k in range(AXES) for end in ("low", "high")]
_CLASS_SCHEMA = ("label bigint, width int, class bigint, copies bigint, vector array<double>, "
                 + ", ".join(f"{c} int" for c in _CELLS))
_BLOCK_SCHEMA = ("label bigint, width int, part int, nth int, classes array<bigint>, "
                 "copies array<bigint>, vectors binary, " + ", ".join(f"{c} double" for c in _BOX))
_LINK_SCHEMA = "class bigint, n_links bigint, root bigint"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column, all ``width`` long, scaled to unit length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    widths = batch.column("width").to_numpy()
    for width in np.unique(widths):
        yield int(width), batch.filter(pa.array(widths == width))


def principal_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """The leading axes of all unit vectors, by vector length. Tasks send sums of products, whose
    size depends on the length of the vectors and not on their number."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, rows in _by_width(batch):
                own = np.column_stack([np.ones(len(rows)), _matrix(rows.column("vector"), width)])
                held[width] = held.get(width, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array([x.ravel() for x in held.values()],
                                                        pa.list_(pa.float64()))], ["width", "sums"])

    parts = classes.select("width", "vector").mapInArrow(sums, "width int, sums array<double>")
    total = parts.select("width", F.posexplode("sums")).groupBy("width", "pos").agg(
        F.sum("col").alias("sum"))
    axes = {}
    for row in total.groupBy("width").agg(F.sort_array(F.collect_list(F.struct("pos", "sum"))).alias(
            "sums")).toLocalIterator():
        x = np.array([s["sum"] for s in row.sums]).reshape(row.width + 1, -1)
        mean = x[0, 1:] / x[0, 0]
        axes[row.width] = np.linalg.eigh(x[1:, 1:] / x[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :AXES]
    return axes


def _project(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(vectors), AXES))
    out[:, :axes.shape[1]] = vectors @ axes
    return out


def build_blocks(classes: DataFrame, reach: float) -> DataFrame:
    """Blocks of vectors next to one another in grid order, with the boxes they lie in."""
    axes = principal_axes(classes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in _by_width(batch):
                unit = _matrix(rows.column("vector"), width)
                cells = np.floor(_project(unit, axes[width]) / reach).astype(np.int32)
                columns = [rows.column(c) for c in ("label", "width", "class", "copies", "vector")]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(c) for c in cells.T],
                    ["label", "width", "class", "copies", "vector", *_CELLS])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in _GROUP])
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for first, last in zip([0, *edges], [*edges, len(keys)], strict=True):
                for at in range(first, last, BLOCK_VECTORS):
                    rows = batch.slice(at, min(BLOCK_VECTORS, last - at))
                    label, width = (int(x) for x in keys[at])
                    unit = _matrix(rows.column("vector"), width)
                    placed = _project(unit, axes[width])
                    box = np.column_stack([placed.min(axis=0), placed.max(axis=0)]).ravel()
                    cells = [label, width, part, nth, rows.column("class").to_pylist(),
                             rows.column("copies").to_pylist(), unit.tobytes(), *box.tolist()]
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()),
                             pa.list_(pa.int64()), pa.binary(), *[pa.float64()] * len(_BOX)]
                    nth += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c], k) for c, k in zip(cells, kinds, strict=True)],
                        [*_GROUP, "part", "nth", "classes", "copies", "vectors", *_BOX])

    order = [*_GROUP, *_CELLS, "class"]
    placed = store(classes.mapInArrow(place, _CLASS_SCHEMA), "vectors")
    blocks = store(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, _BLOCK_SCHEMA), "vectors")
    numbered = blocks.select(*_GROUP, "part", "nth", (F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy("part", "nth")) - 1).alias("block"))
    return blocks.join(numbered, [*_GROUP, "part", "nth"]).drop("part", "nth")


def close_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs (label, width, a, b) of blocks, a <= b, whose boxes are within ``reach``."""
    boxes = store(blocks.select(*_GROUP, "block", *_BOX), "vectors")
    most = boxes.agg(F.max("block")).first()[0] or 0
    levels = -(-int(most).bit_length() // CHILDREN_BITS)
    pairs = boxes.select(*_GROUP, F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    for level in reversed(range(levels)):
        interval = F.shiftright("block", level * CHILDREN_BITS)
        held = boxes.groupBy(*_GROUP, interval.alias("node")).agg(
            *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _BOX])

        def side(name: str, held: DataFrame = held) -> DataFrame:
            return held.select(*_GROUP, F.shiftright("node", CHILDREN_BITS).alias(name),
                               F.col("node").alias(f"{name}_next"),
                               *[F.col(c).alias(f"{name}_{c}") for c in _BOX])

        pairs = pairs.join(side("a"), [*_GROUP, "a"]).join(side("b"), [*_GROUP, "b"]).where(
            (F.col("a_next") <= F.col("b_next")) & (_gap() <= reach * reach)).select(
            *_GROUP, F.col("a_next").alias("a"), F.col("b_next").alias("b"))
    return pairs


def _gap() -> Column:
    """The squared distance of two boxes."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"a_low_{k}") - F.col(f"b_high_{k}"),
                       F.col(f"b_low_{k}") - F.col(f"a_high_{k}")) for k in range(AXES)]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def _compare(cosine: float):
    """Compares the vectors of block pairs. Per vector with links: their number, copies counted,
    and the smallest vector that links within the pair lead to."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[f"{s}_vectors"]).reshape(-1, row["width"]) for s in "ab")
                near = a @ b.T >= cosine
                names, copies = np.array(row["a_classes"]), np.array(row["a_copies"])
                others, more = np.array(row["b_classes"]), np.array(row["b_copies"])
                if row["a"] == row["b"]:
                    np.fill_diagonal(near, False)
                    i, j = np.nonzero(near)
                    counts = near @ more
                else:
                    i, j = np.nonzero(near)
                    j = j + len(names)
                    counts = np.concatenate([near @ more, near.T @ copies])
                    names = np.concatenate([names, others])
                root, before = names.copy(), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, i, before[j])
                    np.minimum.at(root, j, before[i])
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[some].astype(np.int64)) for x in (names, counts, root)],
                    ["class", "n_links", "root"])

    return compare


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between rows (vec_id, embedding, label) with equal labels and a cosine of at least
    ``cosine``: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest vec_id
    that links lead to, and ``kept`` marks the row with that id. A NULL vec_id or label, or a
    vector that is NULL, empty, zero or holds NULL or non-finite numbers, links with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable_rows = vectors.where(usable).select("vec_id", F.col("label").cast("bigint").alias("label"),
                                               F.col("embedding").cast("array<double>").alias("vector"))
    classes = store(usable_rows.groupBy("label", "vector").agg(
        F.min("vec_id").alias("class"), F.count("*").alias("copies")).select(
        "label", F.size("vector").alias("width"), "class", "copies", "vector"), "vectors")
    blocks = store(build_blocks(classes, reach), "vectors")
    payload = ["classes", "copies", "vectors"]
    pairs = close_pairs(blocks, reach)
    for name in "ab":
        pairs = pairs.join(blocks.select(*_GROUP, F.col("block").alias(name), *[
            F.col(c).alias(f"{name}_{c}") for c in payload]), [*_GROUP, name])
    found = store(pairs.repartition(*_GROUP, "a", "b").mapInArrow(_compare(cosine), _LINK_SCHEMA),
                  "vectors")
    groups = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")), "vectors")
    linked = classes.join(found.groupBy("class").agg(F.sum("n_links").alias("n")), "class", "left").join(
        groups, F.col("class") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"))
    with_links = usable_rows.join(linked, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                          F.col("vec_id").alias("component_id"))
    return with_links.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return near_duplicates(read_table(spark, source_dir, "embeddings"))
