"""Per-tile kernels that find neighbor pairs and reduce them to a few rows per point."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from millrace.ml.arrays import as_matrix
from millrace.operators.components import merge_sets

LINKS_SCHEMA = pa.schema(
    {
        "graph": pa.int32(),
        "point": pa.int64(),
        "partner": pa.int64(),
        "degree": pa.int64(),
    }
)
DENSITIES_SCHEMA = pa.schema(
    {
        "point": pa.int64(),
        "degree": pa.int64(),
        "nearest": pa.int64(),
        "distance": pa.float64(),
    }
)
BOXES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["cell", "block", "weight", "any_step", "every_step"], pa.int64()
        ),
        **dict.fromkeys(["low", "high"], pa.list_(pa.float64())),
        "reach": pa.float64(),
    }
)

_ROWS_PER_PRODUCT = 256
_COLUMNS_PER_PRODUCT = 4096
_LEADING_COLUMNS = 64
_PAIRS_PER_RECHECK = 1 << 15


def find_links(
    table: pa.Table, width: int, radii: Sequence[float], min_samples: int
) -> pa.Table:
    """Compute a tile's DBSCAN links and degrees for each radius; ``graph`` is the radius index.

    Points that reach ``min_samples`` within the tile are core regardless of other tiles, so their links
    are reduced to one row each, holding the ``degree`` and the component root as ``partner``.
    The few links of points below ``min_samples`` are emitted individually with degree 0.
    """
    tile = _Tile(table, width)
    states = [_DbscanState(tile, min_samples) for _ in radii]
    for rows, columns, sq_dists, _ in tile.distances(radii):
        for state, radius in zip(states, radii):
            state.add(rows, columns, sq_dists <= radius**2)
    return pa.Table.from_batches(
        [state.links(radius_idx) for radius_idx, state in enumerate(states)]
    )


def find_densities(table: pa.Table, width: int, radius: float) -> pa.Table:
    """Return the total neighbor weight and nearest neighbor of each point with a neighbor in the tile."""
    tile = _Tile(table, width)
    degree = np.zeros(tile.size)
    min_sq_dists = np.full(tile.size, np.inf)
    nearest = np.zeros(tile.size, np.int64)
    for rows, columns, sq_dists, error in tile.distances([radius]):
        is_neighbor = sq_dists <= radius**2
        adjacency = is_neighbor.astype(float)
        degree[rows] += adjacency @ tile.weights[columns]
        degree[columns] += tile.weights[rows] @ adjacency
        for axis in (1, 0):
            is_candidate = is_neighbor & (
                sq_dists <= sq_dists.min(axis, keepdims=True) + 2 * error
            )
            pairs = _pair_indices(rows, columns, is_candidate)
            points, partners = pairs if axis else pairs[::-1]
            exact_sq_dists = tile.exact(points, partners)
            prev_min_sq_dists = min_sq_dists.copy()
            np.minimum.at(min_sq_dists, points, exact_sq_dists)
            nearest[min_sq_dists < prev_min_sq_dists] = np.iinfo(np.int64).max
            is_nearest = exact_sq_dists == min_sq_dists[points]
            np.minimum.at(nearest, points[is_nearest], tile.ids[partners[is_nearest]])
    has_neighbor = degree > 0
    arrays = (
        tile.ids[has_neighbor],
        degree[has_neighbor].astype(np.int64),
        nearest[has_neighbor],
        np.sqrt(min_sq_dists[has_neighbor]),
    )
    return pa.table(list(arrays), schema=DENSITIES_SCHEMA)


def compute_bounding_box(table: pa.Table, width: int, radius: float) -> pa.Table:
    """Compute a block's bounding box, weight and ``reach``, an upper bound on nearest-neighbor distance."""
    tile = _Tile(table, width)
    # Any pair bounds the nearest-neighbor distance, regardless of which cell owns it.
    unmasked_table = table.drop_columns("stepped").append_column(
        "stepped", [np.zeros_like(tile.stepped)]
    )
    nearest_dists = find_densities(unmasked_table, width, radius)["distance"].to_numpy()
    box = {
        "cell": tile.cells[0],
        "block": table["low_block"][0].as_py(),
        "weight": tile.weights.sum(),
        "any_step": np.bitwise_or.reduce(tile.stepped),
        "every_step": np.bitwise_and.reduce(tile.stepped),
        "low": tile.vectors.min(axis=0),
        "high": tile.vectors.max(axis=0),
        "reach": nearest_dists.max() if len(nearest_dists) == tile.size else radius,
    }
    return pa.Table.from_pylist([box], BOXES_SCHEMA)


class _Tile:
    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by(
            [(name, "ascending") for name in ("second", "cell", "point")]
        )
        self.ids, self.weights, self.cells, self.stepped, self.second = (
            table[name].to_numpy()
            for name in ("point", "weight", "cell", "stepped", "second")
        )
        self.vectors = as_matrix(table["vector"], width).astype(float, copy=False)
        self.size = len(table)
        self.two_sided = table["low_block"][0] != table["high_block"][0]

    def distances(
        self, radii: Sequence[float]
    ) -> Iterator[tuple[slice, slice, np.ndarray, float]]:
        """Yield the row slice, column slice, squared distances and error bound of each matrix chunk.

        Distances are computed by matrix multiplication. Those within rounding error of a radius are
        recomputed from coordinate differences, so pairs at exactly the radius are found. Each pair appears
        once; symmetric duplicates and pairs owned by another tile are set to infinity.
        """
        relative_error = 4 * (self.vectors.shape[1] + 4) * np.finfo(float).eps
        for rows, columns in self._products():
            with np.errstate(over="ignore", invalid="ignore"):
                origin = self.vectors[rows.start]
                left, right = (
                    self.vectors[rows] - origin,
                    self.vectors[columns] - origin,
                )
                left_sq_norms, right_sq_norms = np.vecdot(left, left), np.vecdot(
                    right, right
                )
                error = (left_sq_norms.max() + right_sq_norms.max()) * relative_error
                sq_dists = (-2 * left) @ right.T
                sq_dists += left_sq_norms[:, None]
                sq_dists += right_sq_norms
                is_owned = self._meeting(rows, columns)
                for radius in radii:
                    needs_recheck = is_owned & ~(
                        (sq_dists < radius**2 - error) | (sq_dists > radius**2 + error)
                    )
                    sq_dists[needs_recheck] = self.exact(
                        *_pair_indices(rows, columns, needs_recheck)
                    )
            sq_dists[~is_owned] = np.inf
            yield rows, columns, sq_dists, error

    def exact(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sq_dists = np.empty(len(left))
        for start in range(0, len(left), _PAIRS_PER_RECHECK):
            batch = slice(start, start + _PAIRS_PER_RECHECK)
            sq_dists[batch] = (
                (self.vectors[left[batch]] - self.vectors[right[batch]]) ** 2
            ).sum(axis=1)
        return sq_dists

    def _products(self) -> Iterator[tuple[slice, slice]]:
        first_block_size = self.size - int(self.second.sum())
        for row_start in range(0, first_block_size, _ROWS_PER_PRODUCT):
            rows = slice(
                row_start, min(row_start + _ROWS_PER_PRODUCT, first_block_size)
            )
            if self.two_sided:
                low, high = first_block_size, self.size
            else:
                low = row_start
                high = np.searchsorted(self.cells, self.cells[rows.stop - 1], "right")
            for column_start in range(low, high, _COLUMNS_PER_PRODUCT):
                yield rows, slice(
                    column_start, min(column_start + _COLUMNS_PER_PRODUCT, high)
                )

    def _meeting(self, rows: slice, columns: slice) -> np.ndarray:
        """Return a mask of the pairs owned by this tile, excluding symmetric duplicates."""
        is_owned = (self.stepped[rows, None] & self.stepped[columns]) == 0
        if self.two_sided:
            return is_owned
        same_cell = self.cells[rows, None] == self.cells[columns]
        return np.triu(is_owned & same_cell, rows.start - columns.start + 1)


class _DbscanState:
    """DBSCAN state for one radius, updated incrementally from chunks of a tile's distance matrix."""

    def __init__(self, tile: _Tile, min_samples: int):
        self.tile, self.min_samples = tile, min_samples
        self.roots = np.arange(tile.size)
        self.degree = np.zeros(tile.size, np.int64)
        self.loose = np.empty((2, 0), np.intp)

    def add(self, rows: slice, columns: slice, is_neighbor: np.ndarray) -> None:
        # In a dense region a few columns connect nearly all rows, so most remaining pairs can be skipped.
        split_idx = max(is_neighbor.shape[1] - _LEADING_COLUMNS, 0)
        self._link(
            rows,
            slice(columns.start + split_idx, columns.stop),
            is_neighbor[:, split_idx:],
        )
        if split_idx:
            self._link(
                rows,
                slice(columns.start, columns.start + split_idx),
                is_neighbor[:, :split_idx],
            )

    def links(self, radius_idx: int) -> pa.RecordBatch:
        linked_idx = np.flatnonzero(self.degree)
        directed_links = np.concatenate([self.loose, self.loose[::-1]], axis=1)
        non_core_links = directed_links[:, ~self._core()[directed_links[0]]]
        points, partners = self.tile.ids[
            np.concatenate(
                [[linked_idx, self.roots[linked_idx]], non_core_links], axis=1
            )
        ]
        degrees = np.pad(self.degree[linked_idx], (0, non_core_links.shape[1]))
        graphs = np.full(len(points), radius_idx, np.int32)
        return pa.record_batch([graphs, points, partners, degrees], schema=LINKS_SCHEMA)

    def _link(self, rows: slice, columns: slice, is_neighbor: np.ndarray) -> None:
        # Skip pairs with the same union-find root: both points are already core and connected.
        new_pairs = _pair_indices(
            rows, columns, is_neighbor & (self.roots[rows, None] != self.roots[columns])
        )
        np.add.at(
            self.degree, new_pairs.ravel(), self.tile.weights[new_pairs[::-1]].ravel()
        )
        pairs = np.concatenate([self.loose, new_pairs], axis=1)
        both_core = self._core()[pairs].all(axis=0)
        self.roots, self.loose = (
            merge_sets(self.roots, *pairs[:, both_core]),
            pairs[:, ~both_core],
        )

    def _core(self) -> np.ndarray:
        return self.tile.weights + self.degree >= self.min_samples


def _pair_indices(rows: slice, columns: slice, mask: np.ndarray) -> np.ndarray:
    """Return the tile indices of the pairs selected by ``mask``, as an array of shape (2, n)."""
    left, right = np.divmod(np.flatnonzero(mask), mask.shape[1])
    return np.array([left + rows.start, right + columns.start])
