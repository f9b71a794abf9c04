"""NumPy routines that nearest-neighbor search tasks run on each block of points."""

import numpy as np

_BITS_PER_AXIS = 16


def compute_z_order_keys(points: np.ndarray, curve_id: int) -> np.ndarray:
    """Return each point's key on a Z-order curve through the unit cube, as a row of bytes.

    `curve_id` seeds a random rotation and shift, so neighbors far apart on one curve tend to be close on others.
    """
    n_points, n_axes = points.shape
    rng = np.random.default_rng(curve_id)
    rotation, _ = np.linalg.qr(rng.normal(size=(n_axes, n_axes)))
    transformed = (
        (points - 0.5) @ rotation / np.sqrt(n_axes) + 0.5 + rng.random(n_axes)
    ) / 2
    quantized = (
        (transformed * 2**_BITS_PER_AXIS).clip(0, 2**_BITS_PER_AXIS - 1).astype(">u2")
    )
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
        n_points, n_axes, _BITS_PER_AXIS
    )
    return np.packbits(bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1)


def find_k_nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's `k` nearest neighbors, or of all other points if fewer."""
    centered = points - points.mean(axis=0)
    distance_scores = (centered**2).sum(axis=1) - 2 * centered @ centered.T
    np.fill_diagonal(distance_scores, np.inf)
    indices = np.empty((len(points), min(k, len(points) - 1)), np.int64)
    for rank in range(indices.shape[1]):
        indices[:, rank] = distance_scores.argmin(axis=1)
        distance_scores[np.arange(len(points)), indices[:, rank]] = np.inf
    return indices, np.sqrt(((points[:, None] - points[indices]) ** 2).sum(axis=2))
