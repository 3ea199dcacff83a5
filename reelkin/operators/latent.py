"""Low-dimensional dense embeddings of the count vectors, computed by truncated SVD.

The projection matrix has one row per vocabulary term and a few dozen columns, regardless of the
number of movies, so it can be broadcast. Each pass over the movies refines it using partial sums
that Spark aggregates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.model import Model
from reelkin.operators.sparse import SparseRows

NUM_COMPONENTS = 32


def latent_vectors(model: Model, num_components: int = NUM_COMPONENTS) -> DataFrame:
    """Return each normalized vector's ``coordinate`` along every latent ``component``."""
    vectors = model.vectors
    directions = fit_directions(vectors, len(model.terms), num_components)
    directions_bc = vectors.sparkSession.sparkContext.broadcast(directions)

    @F.arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        coordinates = SparseRows(batch).normalized().times(directions_bc.value)
        offsets = np.arange(len(coordinates) + 1, dtype=np.int32) * num_components
        return pa.ListArray.from_arrays(offsets, coordinates.ravel())

    exploded_coordinates = F.posexplode(project("vector")).alias(
        "component", "coordinate"
    )
    return vectors.select(model.key, exploded_coordinates)


def fit_directions(
    vectors: DataFrame,
    num_terms: int,
    num_components: int,
    tolerance: float = 0.03,
    max_iter: int = 12,
) -> np.ndarray:
    """Approximate the top right singular vectors of the normalized rows, as orthonormal columns.

    Uses randomized subspace iteration (Halko et al. 2011), stopping once the relative gain in
    captured energy is at most ``tolerance``. Columns beyond the vocabulary size, ``num_terms``,
    are zero.
    """
    directions = np.zeros((num_terms, num_components))
    if num_terms == 0:
        return directions
    sketch = np.random.default_rng(0).standard_normal(
        (num_terms, min(num_terms, 2 * num_components))
    )
    energy = 0.0
    for _ in range(max_iter):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
        previous_energy = energy
        energy = eigenvalues[-num_components:].sum()
        if energy - previous_energy <= tolerance * energy:
            break
    top_directions = np.linalg.qr(sketch @ eigenvectors[:, ::-1][:, :num_components]).Q
    directions[:, : top_directions.shape[1]] = top_directions
    return directions


def _gram_product(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Return ``X.T @ X @ basis``, where the rows of X are the normalized vectors."""
    basis_bc = vectors.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(basis_bc.value.shape)
        for batch in batches:
            rows = SparseRows(batch["vector"]).normalized()
            for column, projection in zip(sums.T, rows.times(basis_bc.value).T):
                column += np.bincount(
                    rows.terms, rows.weights * projection[rows.rows], len(sums)
                )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.flat[cells]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    basis_bc.unpersist()
    product = np.zeros(basis.shape)
    product.flat[np.asarray(totals["cell"])] = np.asarray(totals["total"])
    return product
