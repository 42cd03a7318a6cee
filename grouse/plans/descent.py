"""Blockwise descent for the group lasso on its Gram matrix, to high accuracy.

Minimises ``0.5*x'Gx - q'x + penalty * sum_g ||x_g||``. Groups are updated in turn by a step of the
size that their own Gram allows; groups at zero are only looked at between rounds, so the cost follows the model, not the catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rounds over the active groups after which a fit counts as failed.
MAX_ROUNDS = 50_000


@dataclass
class Block:
    """Rows of one group in the Gram, and its largest eigenvalue."""

    group_id: int
    rows: slice
    top: float


def eigen_blocks(gram: np.ndarray, groups: np.ndarray) -> list[Block]:
    """Blocks of ``gram``, whose features lie group by group."""
    starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1)) if len(groups) else []
    blocks = []
    for lo, hi in zip(starts, [*starts[1:], len(groups)]):
        top = float(np.linalg.eigvalsh(gram[lo:hi, lo:hi])[-1])
        blocks.append(Block(int(groups[lo]), slice(int(lo), int(hi)), max(top, 0.0)))
    return blocks


def descend(gram: np.ndarray, q: np.ndarray, blocks: list[Block], penalty: float, start: np.ndarray, tolerance: float = 1e-7) -> np.ndarray:
    """The optimum, from ``start``; without a penalty, the least-squares solution of least norm. Steps end when none changes a gradient by ``tolerance`` of the penalty or of ``max|q|``."""
    if penalty == 0:
        return np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ q
    x = np.array(start, dtype=float)
    left = q - gram @ x
    small = tolerance * max(penalty, 1e-3 * float(np.max(np.abs(q), initial=0.0)))

    def step(block: Block) -> float:
        rows = block.rows
        target = x[rows] + left[rows] / block.top
        norm = float(np.sqrt(target @ target))
        shrunk = target * (1 - penalty / (block.top * norm)) if block.top * norm > penalty else np.zeros_like(target)
        change = shrunk - x[rows]
        size = float(np.sqrt(change @ change))
        if size:
            x[rows] = shrunk
            np.subtract(left, change @ gram[rows], out=left)
        return size * block.top

    sound = [b for b in blocks if b.top > 0]
    active: list[Block] = []
    for _ in range(MAX_ROUNDS):
        if max(map(step, active), default=0.0) <= small:
            if max(map(step, sound), default=0.0) <= small:
                return x
            active = [b for b in sound if np.any(x[b.rows])]
    raise RuntimeError(f"the fit at penalty {penalty:g} did not settle")
