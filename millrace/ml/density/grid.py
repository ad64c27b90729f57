"""Grid partitioning over a few axes, such that any two points within the radius share a cell.

Two points within the radius are also within it along every axis. Each point is assigned to its home
cell and replicated to the next cell along each axis where it is within the radius of the upper boundary.
A neighbor pair is compared in the cell with the higher of their two indices along every axis. This is
the only shared cell where the two points were not both replicated along the same axis.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.arrays import as_matrix
from millrace.ml.density.points import FINGERPRINT_COLUMNS, PointSet

MAX_AXES = 12
MAX_SAMPLE_VALUES = 5_000_000
ROUNDING_MARGIN = 1 + 1e-9

# Approximate costs, in comparisons, of shuffling a vector and of bucketing it along one axis.
_COMPARISONS_PER_COPY = 1000
_COMPARISONS_PER_AXIS = 50
_WIDTHS_IN_RADII = [2.0**power for power in range(1, 15)]


@dataclass(frozen=True)
class Grid:
    axes: tuple[int, ...]
    cell_width: float
    reach: float

    @classmethod
    def choose(cls, points: PointSet, radius: float) -> "Grid":
        """Choose the axes and cell width with the lowest cost, estimated from a bounded sample.

        Larger datasets need more axes or narrower cells. The choice affects performance, never results.
        """
        reach = radius * ROUNDING_MARGIN
        if points.size <= _COMPARISONS_PER_COPY:
            return cls((), 2 * reach, reach)
        sample_size = min(
            int(6 * math.sqrt(points.size)), max(MAX_SAMPLE_VALUES // points.width, 100)
        )
        sample_df = points.points.where(
            F.pmod(F.col(FINGERPRINT_COLUMNS[0]), F.lit(points.size)) < sample_size
        )
        sample = as_matrix(
            sample_df.toArrow().sort_by(FINGERPRINT_COLUMNS[0])["vector"], points.width
        ).astype(float)
        with np.errstate(all="ignore"):
            separation = np.log1p(np.abs(np.diff(sample, axis=0)) / reach).sum(axis=0)
            candidate_axes = np.argsort(-separation, kind="stable")[:MAX_AXES].tolist()
            plans = [
                _select_axes(
                    sample, candidate_axes, width_factor * reach, reach, points.size
                )
                for width_factor in _WIDTHS_IN_RADII
            ]
        return min(plans, key=lambda plan: plan[0])[1]

    def place(self, points: DataFrame) -> DataFrame:
        """Return one row per point and ``cell``; ``stepped`` is a bitmask of the axes it was replicated along."""
        point_cols = "point", "weight", "vector"
        replicated_df = points.selectExpr(*point_cols, "0L AS cell", "0 AS stepped")
        for bit, axis in enumerate(self.axes):
            home_idx = f"floor(vector[{axis}] / {self.cell_width!r}D + 0.5D)"
            upper_idx = f"floor((vector[{axis}] + {self.reach!r}D) / {self.cell_width!r}D + 0.5D)"
            replicated_df = replicated_df.selectExpr(
                "*",
                f"posexplode(IF({home_idx} = {upper_idx}, array({home_idx}), array({home_idx}, {upper_idx})))",
            ).selectExpr(
                *point_cols,
                "xxhash64(cell, col) AS cell",
                f"stepped + shiftleft(pos, {bit}) AS stepped",
            )
        return replicated_df


def _select_axes(
    sample: np.ndarray,
    candidate_axes: list[int],
    cell_width: float,
    reach: float,
    num_points: int,
) -> tuple[float, Grid]:
    """Greedily select the axes that save enough comparisons per point, and return the cost and grid.

    Savings are absolute and summed per point. A single dense region that no axis can split may
    dominate the total cost, and must not mask the savings for the other points.
    """
    axes = []
    cost = float(_COMPARISONS_PER_COPY + num_points)
    cells = np.zeros(len(sample), np.int64)
    copies = np.ones(len(sample))
    for axis in candidate_axes:
        home_idx = np.floor(sample[:, axis] / cell_width + 0.5)
        near_boundary = (
            np.floor((sample[:, axis] + reach) / cell_width + 0.5) != home_idx
        )
        cell_keys = cells * len(sample) + np.unique(home_idx, return_inverse=True)[1]
        _, new_cells, cell_sizes = np.unique(
            cell_keys, return_inverse=True, return_counts=True
        )
        candidate_counts = (cell_sizes[new_cells] - 1) * (num_points / len(sample))
        new_copies = copies * (1 + near_boundary)
        new_cost = np.mean(
            new_copies * (_COMPARISONS_PER_COPY + new_copies * candidate_counts)
        )
        if new_cost < cost - _COMPARISONS_PER_AXIS:
            axes = [*axes, axis]
            cost = new_cost
            cells = new_cells
            copies = new_copies
    return cost, Grid(tuple(axes), cell_width, reach)
