"""Compress vectors to one byte per subvector using integer product quantisation.

Each training iteration is one pass over all vectors. Tasks find the nearest centroids with
Orchard's algorithm and pre-aggregate their subvectors, so only codebook-sized partial sums are
shuffled, however skewed the assignments are. Integer arithmetic makes the result independent of row
order and cluster configuration.

Input DataFrames have ``vec_id`` and ``embedding`` columns. Rows whose vector is null or contains a
null or non-finite value are dropped. Finite values of any magnitude are handled exactly. Rows and
ids are not deduplicated.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    forall,
    posexplode,
    size,
)

from tillwise.llm.blocks import binary_array, sizes_to_offsets
from tillwise.llm.orchard import OrchardCodebook
from tillwise.sources.files import read_json, write_json

Batches = Iterator[pa.RecordBatch]

# Squared distances fit in int64 for subvectors with up to four times this norm.
_INT64_SAFE_NORM = 1 << 28
_INT64_MAX = np.iinfo(np.int64).max
_DIGIT_BITS = 32
_CODEBOOKS_FILE = "codebooks.json"


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantisation parameters.

    Vectors are split into ``parts`` subvectors, each with a codebook of ``entries`` centroids. A
    component x is converted to the integer ``floor(scale * x)``.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError("There must be a part, and from 1 to 256 entries for it.")


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace.

    ``entries`` holds the centroids as Python ints, with shape (subspace, centroid, component).
    """

    entries: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add ``code`` (one nearest-centroid index byte per subvector) and the squared ``error``.

        Ties resolve to the lower index. Both columns are null if the vector's dimension does not
        match the codebooks, and ``error`` is null if it overflows int64. Existing columns with these
        names are replaced; all others are preserved. Empty input produces no rows.
        """

        @arrow_udf("struct<code: binary, error: long>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searchers = self._searches()
            return (self._encode_batch(searchers, embeddings) for embeddings in batches)

        encoded = encode_udf(_embedding_as_doubles())
        return _filter_finite_vectors(vectors).withColumns(
            {"code": encoded["code"], "error": encoded["error"]}
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantisation step."""
        centroids = ((2 * self.entries + 1) / (2 * self.scale)).astype(float)

        @arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            valid_codes = codes.drop_null().to_pylist()
            centroid_indices = np.frombuffer(b"".join(valid_codes), np.uint8).reshape(
                len(valid_codes), len(centroids)
            )
            sizes = codes.is_valid().to_numpy(zero_copy_only=False) * self.dimensions
            values = centroids[np.arange(len(centroids)), centroid_indices].ravel()
            offsets = sizes_to_offsets(sizes).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return decoded(code)

    @property
    def dimensions(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the codebooks to a directory, which must not already contain codebooks."""
        payload = {"shape": self.entries.shape, "values": self.entries.ravel().tolist()}
        write_json(spark, directory, _CODEBOOKS_FILE, payload | {"scale": self.scale})

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Codebooks:
        payload = read_json(spark, directory, _CODEBOOKS_FILE)
        return cls(
            np.array(payload["values"], object).reshape(payload["shape"]),
            payload["scale"],
        )

    def _searches(self) -> list[_SubvectorSearcher]:
        return [_SubvectorSearcher(centroids, self.scale) for centroids in self.entries]

    def _encode_batch(
        self, searchers: list[_SubvectorSearcher], embeddings: pa.Array
    ) -> pa.Array:
        has_valid_dim = pc.list_value_length(embeddings).to_numpy() == (
            self.dimensions or -1
        )
        codes = np.zeros((len(embeddings), len(searchers)), np.uint8)
        errors = np.zeros(codes.shape, np.int64)
        valid_rows = np.flatnonzero(has_valid_dim)
        error_is_null = ~has_valid_dim
        for subspace, assignment in _assign_subvectors(
            searchers, embeddings.filter(has_valid_dim)
        ):
            rows = valid_rows[assignment.rows]
            codes[rows, subspace] = assignment.entries
            errors[rows, subspace] = np.minimum(assignment.distances, _INT64_MAX)
            error_is_null[rows] |= assignment.distances > _INT64_MAX
        error_is_null |= (errors.cumsum(axis=1) < 0).any(axis=1)
        packed_codes = binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * len(searchers)
        )
        columns = pc.if_else(has_valid_dim, packed_codes, None), pa.array(
            errors.sum(axis=1), mask=error_is_null
        )
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def _partial_sums(self, batches: Batches) -> Batches:
        """Yield the partition's sum and count of the values assigned to each centroid component."""
        searchers = self._searches()
        sums = np.zeros_like(self.entries)
        counts = np.zeros(self.entries.shape, np.int64)
        for batch in batches:
            for subspace, assignment in _assign_subvectors(
                searchers, batch["embedding"]
            ):
                batch_sums = np.zeros(sums[subspace].shape, assignment.points.dtype)
                np.add.at(batch_sums, assignment.entries, assignment.points)
                sums[subspace] += batch_sums
                counts[subspace] += np.bincount(
                    assignment.entries, minlength=counts.shape[1]
                )[:, None]
        used_indices = np.flatnonzero(counts)
        digits = pa.array(
            map(_split_digits, sums.flat[used_indices]), pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "place": used_indices,
                "digits": digits,
                "count": counts.flat[used_indices],
            }
        )

    def _refined(self, vectors: DataFrame) -> Codebooks:
        totals = (
            vectors.select("embedding")
            .mapInArrow(
                self._partial_sums, "place long, digits array<long>, count long"
            )
            .select("place", "count", posexplode("digits").alias("power", "digit"))
            .groupBy("place", "power")
            .sum("digit", "count")
        )
        sums, counts = Counter(), {}
        for flat_index, power, digit_sum, count in totals.collect():
            sums[flat_index] += digit_sum << _DIGIT_BITS * power
            if power == 0:
                counts[flat_index] = count
        centroids = self.entries.copy()
        for flat_index, count in counts.items():
            centroids.flat[flat_index] = sums[flat_index] // count
        return replace(self, entries=centroids)


def fit_codebooks(
    vectors: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> Codebooks:
    """Fit codebooks with k-means, seeding the centroids from the vectors with the smallest ids.

    Means are rounded down, and centroids with no assignments are left unchanged. The number of
    centroids is capped at the number of vectors, so empty input gives empty codebooks. Null ids sort
    last, and ties on id are broken by embedding. If dimensions differ, only vectors with the most
    common dimension divisible by ``settings.parts`` are used.
    """
    valid_vectors = _filter_finite_vectors(vectors).select(
        "vec_id", _embedding_as_doubles().alias("embedding")
    )
    dim = size("embedding")
    grouped_by_dim = valid_vectors.filter(
        (dim > 0) & (dim % settings.parts == 0)
    ).groupBy(dim.alias("size"))
    most_common_dim = grouped_by_dim.count().orderBy(desc("count"), "size").first()
    if most_common_dim is None:
        return Codebooks(np.zeros((0, 0, 0), object), settings.scale)

    training_vectors = valid_vectors.filter(dim == most_common_dim["size"])
    seeds = training_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        settings.entries
    )
    initial_centroids = _split_subvectors(
        pa.array([seed.embedding for seed in seeds.collect()]), settings.parts
    )
    codebooks = Codebooks(
        _to_scaled_integers(initial_centroids, settings.scale), settings.scale
    )
    for _ in range(settings.rounds):
        codebooks = codebooks._refined(training_vectors)
    return codebooks


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        forall(_embedding_as_doubles(), lambda number: F.abs(number) < float("inf"))
    )


class _Assignment(NamedTuple):
    """Integer subvectors, nearest centroid indices and squared distances for ``rows`` of a batch."""

    rows: np.ndarray
    points: np.ndarray
    entries: np.ndarray
    distances: np.ndarray


class _SubvectorSearcher:
    """Orchard nearest-centroid search for one subspace, using int64 wherever it cannot overflow.

    If a point and at least one centroid have norms within `_INT64_SAFE_NORM`, the nearest centroid's
    norm is at most three times that limit. The int64 search can therefore skip larger centroids, so
    an outlier does not slow down the search for other vectors.
    """

    def __init__(self, entries: np.ndarray, scale: int) -> None:
        self._entries, self._scale = entries, scale
        squared_norms = np.square(entries).sum(axis=1)
        self._has_short = squared_norms.min() <= _INT64_SAFE_NORM**2
        self._near = np.flatnonzero(squared_norms <= (4 * _INT64_SAFE_NORM) ** 2)

    def assign(self, subvectors: np.ndarray) -> Iterator[_Assignment]:
        with np.errstate(over="ignore"):
            is_int64_safe = self._has_short & (
                np.linalg.norm(subvectors, axis=1) * self._scale <= _INT64_SAFE_NORM
            )
        if len(rows := np.flatnonzero(is_int64_safe)):
            points = np.floor(subvectors[rows] * self._scale).astype(np.int64)
            nearest = self._near_book.nearest(points)
            yield _Assignment(
                rows, points, self._near[nearest.entries], nearest.distances
            )
        if len(rows := np.flatnonzero(~is_int64_safe)):
            points = _to_scaled_integers(subvectors[rows], self._scale)
            nearest = self._whole_book.nearest(points)
            yield _Assignment(rows, points, nearest.entries, nearest.distances)

    @cached_property
    def _near_book(self) -> OrchardCodebook:
        return OrchardCodebook(self._entries[self._near].astype(np.int64))

    @cached_property
    def _whole_book(self) -> OrchardCodebook:
        return OrchardCodebook(self._entries)


def _assign_subvectors(
    searchers: list[_SubvectorSearcher], vectors: pa.Array
) -> Iterator[tuple[int, _Assignment]]:
    if len(vectors):
        for subspace, subvectors in enumerate(
            _split_subvectors(vectors, len(searchers))
        ):
            yield from (
                (subspace, assignment)
                for assignment in searchers[subspace].assign(subvectors)
            )


def _split_subvectors(embeddings: pa.Array, num_subspaces: int) -> np.ndarray:
    """Reshape equal-length vectors into an array of shape (subspace, vector, component)."""
    return (
        embeddings.flatten()
        .to_numpy()
        .reshape(len(embeddings), num_subspaces, -1)
        .swapaxes(0, 1)
    )


def _to_scaled_integers(components: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` as Python ints, even if the product would overflow a double."""

    def scale_component(x: float) -> int:
        return int(x) * scale if x.is_integer() else math.floor(x * scale)

    return np.frompyfunc(scale_component, 1, 1)(components)


def _split_digits(number: int) -> list[int]:
    """Split an integer into signed base-2**32 digits, least significant first.

    Spark sums each digit position separately to avoid overflow.
    """
    sign = -1 if number < 0 else 1
    shifts = range(0, number.bit_length() or 1, _DIGIT_BITS)
    return [sign * ((abs(number) >> shift) % (1 << _DIGIT_BITS)) for shift in shifts]
