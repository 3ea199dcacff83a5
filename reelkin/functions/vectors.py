"""Sparse vectors: structs of ascending ``terms`` (vocabulary indices) and their ``weights``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_vector(terms: Column, weights: Column) -> Column:
    """Build a sparse vector from parallel arrays."""
    return F.struct(terms.alias("terms"), weights.alias("weights"))


def zero_vector() -> Column:
    """Return a sparse vector with no terms."""
    return sparse_vector(F.array(), F.array())


def entries(vector: Column) -> Column:
    """Return a vector's ``(term_index, weight)`` pairs."""
    pairs = F.arrays_zip(vector["terms"], vector["weights"])
    return pairs.cast("array<struct<term_index: int, weight: double>>")


def term_count(vector: Column) -> Column:
    """Count a vector's distinct terms."""
    return F.size(vector["terms"]).cast("long")


def top_terms(vector: Column, k: int) -> Column:
    """Return a vector's top ``k`` terms by weight, breaking ties by lowest term index."""
    negated_weights = F.transform(vector["weights"], lambda weight: -weight)
    ranked = F.sort_array(
        F.arrays_zip(negated_weights.alias("negated"), vector["terms"].alias("term"))
    )
    return F.slice(ranked, 1, k)["term"]


def total_weight(vector: Column) -> Column:
    """Return the sum of a vector's weights."""
    return F.aggregate(vector["weights"], F.lit(0.0), lambda acc, weight: acc + weight)


def squared_norm(vector: Column) -> Column:
    """Return a vector's squared L2 norm."""
    weights = vector["weights"].cast("array<double>")
    return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)


def reweight(vector: Column, factors: Sequence[float]) -> Column:
    """Multiply each weight by its term's factor. ``factors`` has one value per vocabulary term."""
    factor_lookup = F.from_json(F.lit(json.dumps(list(factors))), "array<double>")
    weights = F.zip_with(
        vector["terms"], vector["weights"], lambda term, w: w * factor_lookup[term]
    )
    return sparse_vector(vector["terms"], weights)


def dot_with(vector: Column, dense_vector: Sequence[float]) -> Column:
    """Return the dot product with a dense vector that has one value per vocabulary term."""
    return total_weight(reweight(vector, dense_vector))


def cosine(dot: Column, squared_norm_a: Column, squared_norm_b: Column) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return F.coalesce(
        F.try_divide(dot, F.sqrt(squared_norm_a * squared_norm_b)), F.lit(0.0)
    )


def fingerprint(vector: Column) -> Column:
    """Return a vector's SHA-256 hash, a compact key for identifying equal vectors."""
    return F.unhex(F.sha2(vector.cast("string"), 256))
