"""Binary raster format: big-endian samples in row-major order, starting at the north-west corner."""

from collections.abc import Mapping

import numpy as np

COUNT_BYTES = 4


def decode_raster(
    row: Mapping, content_col: str = "content", side_col: str = "side"
) -> np.ndarray:
    """Decode a row's square raster, inferring 16-bit or 32-bit samples from its byte length."""
    bytes_per_sample = len(row[content_col]) // row[side_col] ** 2
    return np.frombuffer(row[content_col], f">i{bytes_per_sample}").reshape(
        row[side_col], row[side_col]
    )


def resample(raster: np.ndarray, side: int) -> np.ndarray:
    """Resample to ``side`` x ``side`` by nearest neighbour, preserving all four edges."""
    stride, remainder = divmod(len(raster) - 1, side - 1)
    if not remainder:
        return raster[::stride, ::stride]
    nearest_indices = (2 * np.arange(side) * (len(raster) - 1) + side - 1) // (
        2 * (side - 1)
    )
    return raster[nearest_indices][:, nearest_indices]


def pack(samples: np.ndarray) -> bytes:
    """Serialise samples as a 32-bit count followed by one 32-bit value per sample."""
    return samples.size.to_bytes(COUNT_BYTES, "big") + samples.astype(">i4").tobytes()


def rounded_mean(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Compute ``floor(total / count + 0.5)`` in exact integer arithmetic; 0 where the count is 0."""
    return (2 * total + count) // np.maximum(2 * count, 1)
