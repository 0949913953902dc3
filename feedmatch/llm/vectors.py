"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Equal vectors are counted first and compared as one.  Centres are fitted on a bounded
sample, for each length of vectors apart.  Every vector belongs to the cell of its
closest centre, and visits the cells whose border is within half the longest link's
reach.  Of two linked vectors on either side of a border one is always that close to
it, so no link is lost.  Within a cell, only vectors of equal label are compared, in
blocks of bounded size: a large cell is divided into blocks, and each pair of blocks
is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmatch.operators.graph import stars
from feedmatch.sources.shipping import ship_package
from feedmatch.sources.workdir import checkpoint_root

SAMPLE = 20_000  # vectors that the centres are fitted on
MOST_CELLS = 4096  # keeps the centres that every task gets within a few MB
BLOCK = 2000  # vectors on each side of a matrix product


def unit_vectors(column: pa.Array) -> tuple[list[int], list[np.ndarray]]:
    """(rows, vectors of length 1) of those that are finite and not zero."""
    rows, found = [], []
    for k, vector in enumerate(column.to_pylist()):
        if vector and None not in vector:
            x = np.array(vector, float)
            size = np.linalg.norm(x)
            if np.isfinite(size) and size > 0:
                rows.append(k)
                found.append(x / size)
    return rows, found


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from evenly chosen vectors; an empty cell keeps its centre."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _units(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) of the vectors that can link; ``unit`` holds doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units = unit_vectors(batch.column("embedding"))
            own = batch.select(["vec_id", "label"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array([x.tobytes() for x in units], pa.binary())], ["vec_id", "label", "unit"])

    types = {x: vectors.schema[x].dataType.simpleString() for x in ("vec_id", "label")}
    return (vectors.where("vec_id is not null and label is not null").select("vec_id", "label", "embedding").dropDuplicates(["vec_id"])
            .mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, unit binary"))


def _in_cells(units: DataFrame, centres: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """``units`` with cell, home and open_to: once in each cell that a vector belongs to or visits, all of which open_to lists."""
    reach = sqrt(max(0, 2 - 2 * threshold)) / 2 + 1e-6
    apart = {size: np.sqrt(np.maximum(0, 2 - 2 * x @ x.T)) for size, x in centres.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("unit")).to_numpy() // 8
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                if size not in centres:  # too few vectors of this length for one to be in the sample
                    row, cell, home, edges = np.arange(own.num_rows), np.zeros(own.num_rows, int), np.zeros(own.num_rows, int), np.arange(own.num_rows + 1)
                else:
                    near = np.frombuffer(b"".join(own.column("unit").to_pylist())).reshape(own.num_rows, size) @ centres[size].T
                    home = near.argmax(1)
                    row, cell = np.nonzero(near.max(1)[:, None] - near <= reach * apart[size][home])
                    edges = np.searchsorted(row, np.arange(own.num_rows + 1))
                open_to = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(cell.astype(np.int32)))
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays([*own.take(taken).columns, pa.array(cell.astype(np.int32)), pa.array(home[row].astype(np.int32)), open_to.take(taken)], [*own.schema.names, "cell", "home", "open_to"])

    return units.mapInArrow(run, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in units.schema) + ", cell int, home int, open_to array<int>")


def linked_groups(ids: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Least id that each place reaches by the links between places ``one`` and ``other``."""
    least = ids.copy()
    while True:
        lower = np.minimum(least[one], least[other])
        now = least.copy()
        np.minimum.at(now, one, lower)
        np.minimum.at(now, other, lower)
        if (now == least).all():
            return least
        least = now


def _fit_all(units: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each length of vectors in a sample; the same on every run."""
    count = units.count()
    sample = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(count // SAMPLE + 1)) == 0).limit(2 * SAMPLE).select("vec_id", "unit").collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for x in sorted(sample):
        by_size.setdefault(len(x.unit) // 8, []).append(np.frombuffer(x.unit))
    return {size: fit_centres(np.array(x), min(MOST_CELLS, ceil(sqrt(count * len(x) / len(sample)) / 4))) for size, x in by_size.items()}


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links between two blocks of a cell, or within one: (vec_id, links, least id reached)."""
    ids, copies, own, home, cell = (table.column(x).to_numpy() for x in ("vec_id", "copies", "own", "home", "cell"))
    units = np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(len(ids), -1)
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    near = units[left] @ units[right].T >= threshold
    near &= ~((home != cell)[left][:, None] & (home != cell)[right])  # two visitors meet elsewhere
    if low == high:
        near = np.triu(near, 1)
    one, other = np.nonzero(near)
    one, other = left[one], right[other]
    # A pair that meets in the homes of both counts in the lower one only.
    lists = table.column("open_to").combine_chunks()
    visits = np.zeros((len(ids), 1 + max(int(home.max()), int(np.max(lists.flatten().to_numpy(), initial=0)))), bool)
    visits[np.repeat(np.arange(len(ids)), pa.compute.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()] = True
    guest, host = np.where(home[one] != cell[one], (one, other), (other, one))
    counted = ~(visits[host, home[guest]] & (home[guest] < cell[0]))
    one, other = one[counted], other[counted]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, one, copies[other])
    np.add.at(links, other, copies[one])
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "links": links[found], "least": linked_groups(ids, one, other)[found]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of equal label by cosine.

    Returns one row per input row: vec_id, n_links (others with a cosine of
    ``threshold`` or more), component_id (least vec_id reachable by links, itself
    included) and kept (whether it stands for its group).  Vectors that are null,
    zero or not finite, and those without label or id, link with nothing; others only
    with those of their length.  Rows that repeat a vec_id count as one vector.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package()
    every = _units(vectors).withColumn("seal", F.md5("unit")).checkpoint()
    units = every.groupBy("label", "seal").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")).drop("seal").checkpoint()
    celled = _in_cells(units, _fit_all(units), threshold).withColumn("size", F.octet_length("unit")).checkpoint()

    place = ["label", "size", "cell"]
    blocks = celled.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (celled.join(blocks, place).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*place, "vec_id", "copies", "unit", "home", "open_to", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = dealt.groupBy(*place, "low", "high").applyInArrow(lambda x: _compare(x, threshold), f"vec_id {id_type}, links long, least {id_type}").checkpoint()
    roots = stars(found.select(F.col("vec_id").alias("src"), F.col("least").alias("dst"))).select(F.col("id").alias("vec_id"), "root")

    # What a group of equal vectors has found holds for each of them.
    groups = (units.select("vec_id", "copies").join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(roots, "vec_id", "left")
              .select(F.col("vec_id").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root")))
    firsts = every.groupBy("label", "seal").agg(F.min("vec_id").alias("first"))
    judged = every.select("vec_id", "label", "seal").join(firsts, ["label", "seal"]).join(groups, "first").select("vec_id", "n_links", "root")
    return (vectors.select("vec_id").join(judged, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))
