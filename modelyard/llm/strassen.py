"""Exact inner products of int64 vectors using Strassen's algorithm (Strassen, 1969)."""

import numpy as np

# Below twice this size, the additions of another recursion level cost more than the multiplication it saves.
LEAF_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right.T``, treating the narrower matrix as zero-padded.

    Intermediate sums may overflow. This is safe because all arithmetic is modulo 2**64: a result is exact as long
    as it fits in 64 bits itself.
    """
    sizes = len(left), len(right), min(left.shape[1], right.shape[1])
    levels = max(min(sizes) // leaf_size, 1).bit_length() - 1
    rows, columns, width = (-(-size >> levels) << levels for size in sizes)
    operands = _zero_pad(left[:, : sizes[2]], rows, width), _zero_pad(
        right[:, : sizes[2]], columns, width
    )
    return _multiply(*operands, levels)[: len(left), : len(right)]


def _multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    """Multiply recursively with seven quadrant products instead of eight. ``right`` is passed transposed."""
    if levels == 0:
        return left @ right.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right)
    operands = (
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    )
    m1, m2, m3, m4, m5, m6, m7 = (_multiply(*pair, levels - 1) for pair in operands)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    mid_row = len(matrix) // 2
    mid_col = matrix.shape[1] // 2
    return [
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    ]


def _zero_pad(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if matrix.shape == (rows, columns):
        return matrix
    return np.pad(matrix, ((0, rows - len(matrix)), (0, columns - matrix.shape[1])))
