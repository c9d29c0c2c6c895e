"""Binary codes for vectors, using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Unit vectors are centred and projected onto their principal components. A rotation is then learned
that minimises their distance to the vertices of a hypercube, so that each sign is a balanced and
stable bit. Several randomly initialised rotations provide as many bits as the search needs.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from matchlake.llm.arrays import lengths_to_offsets, offsets_to_row_indices

MAX_AXES = 128
ITERATIONS = 30

# The substring width is chosen so that each hash bucket holds about this many vectors.
VECTORS_PER_BUCKET = 64
SUBSTRING_WIDTHS = range(8, 31)

_TRIALS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes made of ``tables`` substrings of ``width`` bits.

    Two vectors are a candidate pair if any substring matches exactly and the Hamming distance
    between their codes is at most ``radius``.
    """

    mean: np.ndarray
    projection: np.ndarray
    width: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: float, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit to a ``sample`` of unit vectors, for a search over ``n_vectors`` vectors.

        Half of the sample is held out and paired with synthetic neighbours at a similarity of
        exactly ``cosine``. The table count and radius are the smallest that reach ``recall`` on
        these pairs. Recall is higher for closer pairs.
        """
        rng = np.random.default_rng(0)
        train = sample[::2]
        held_out = sample[min(1, len(sample) - 1) :: 2]
        mean = train.mean(axis=0)
        centred = train - mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_AXES:]

        max_width = math.ceil(
            np.clip(
                math.log2(n_vectors / VECTORS_PER_BUCKET),
                SUBSTRING_WIDTHS[0],
                SUBSTRING_WIDTHS[-1],
            )
        )
        collision_prob = (1 - math.acos(max(cosine, 0.5)) / math.pi) ** max_width
        bit_budget = 2 * max_width * math.ceil(-math.log(1 - recall) / collision_prob)
        rotations = range(min(math.ceil(bit_budget / axes.shape[1]), 64))
        projection = np.hstack(
            [axes @ learn_rotation(centred @ axes, rng) for _ in rotations]
        )

        pairs = _sample_pairs_at_cosine(cosine, held_out, rng)
        for width in range(min(max_width, projection.shape[1]), 0, -1):
            quantiser = cls(mean, projection, width, projection.shape[1] // width, 0)
            differences = quantiser.codes(pairs[0]) ^ quantiser.codes(pairs[1])
            cumulative_recall = np.logical_or.accumulate(differences == 0, axis=1).mean(
                axis=0
            )
            if cumulative_recall[-1] >= recall:
                n_tables = int(np.argmax(cumulative_recall >= recall)) + 1
                radius = int(
                    np.bitwise_count(differences[:, :n_tables]).sum(axis=1).max()
                )
                truncated = projection[:, : width * n_tables].copy()
                return replace(
                    quantiser, projection=truncated, tables=n_tables, radius=radius
                )
        # No width reaches the target recall, so fall back to exact search with a single bucket.
        return cls(mean, projection[:, :0], 0, 1, 0)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of integer substrings."""
        bits = (unit_vectors - self.mean) @ self.projection[
            :, : self.width * self.tables
        ] > 0
        bit_weights = 1 << np.arange(self.width, dtype=np.int32)
        return bits.reshape(len(unit_vectors), self.tables, self.width) @ bit_weights


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(ITERATIONS):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return a matrix of L2-normalised vectors, zero-padded or wrapped to ``dim`` dimensions."""
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    rows = offsets_to_row_indices(offsets)
    values = vectors.flatten().to_numpy().astype(float)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    flat_indices = rows * dim + (np.arange(len(values)) - offsets[rows]) % dim
    return _normalise(
        np.bincount(flat_indices, values, len(vectors) * dim).reshape(-1, dim)
    )


def _normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity ``cosine`` by rotating sampled vectors towards others."""
    anchors, targets = unit_vectors[rng.integers(len(unit_vectors), size=(2, _TRIALS))]
    targets = targets + 1e-6 * rng.standard_normal(targets.shape)
    orthogonal = _normalise(
        targets - anchors * np.sum(anchors * targets, axis=1, keepdims=True)
    )
    return anchors, _normalise(cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal)
