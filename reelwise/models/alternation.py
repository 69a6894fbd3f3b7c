"""Execution strategies for ALS iterations over rating matrix cells that are partitioned once.

Users far outnumber movies, so shuffling user factors between half-steps costs more than solving
for them. When the measured catalog size is small, the movie factors are broadcast instead. Each
task solves its user blocks sequentially and immediately accumulates them into the movies' normal
equations, so the shuffle size per iteration does not grow with the number of users or ratings.
With a large catalog or few users, the same equations are solved in tiles, one half-step at a time.
"""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import to_list_array, to_matrix
from reelwise.models import least_squares
from reelwise.models.least_squares import (
    PART,
    SOLUTION,
    Solver,
    as_parts,
    solve_sorted_parts,
)
from reelwise.models.row_solver import RowSolver, stacks
from reelwise.operators.bundles import BUNDLE, bundle_cells, unbundle_cells
from reelwise.operators.tiles import TILE_COLUMN, block_count, hash_to_block
from reelwise.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize
from reelwise.session import core_count, temporary_settings

CELLS_PER_BLOCK = 2**20
USERS_PER_BLOCK = 2**15

# A catalog counts as small if the normal equations of all its movies fit in this per-task memory budget.
EQUATION_BYTES = 2**28

# Every task emits equations for the whole catalog, so it needs enough cells to justify that overhead.
# Below the minimum ratio of users to movie factor values, shuffling the user factors is cheaper.
MIN_CELLS_PER_TASK = 2**18
MIN_USERS_PER_UNKNOWN = 0.5

_ROWS_PER_BATCH = 384
_NUMBER_TYPES = {"float": np.float32, "double": np.float64}
_CELL = np.dtype(
    [
        ("user_id", "<i8"),
        ("movie_id", "<i8"),
        ("weight", "<f8"),
        ("target", "<f8"),
        ("ratings", "<i8"),
    ]
)

# Blocks and equations are wide rows, so limit the size of the Arrow batches sent to Python workers.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}


@dataclass(frozen=True)
class Objective:
    """The `shared`, `ridge` and `plus_gram` arguments of `Solver.solve`, and factor precision ('float' or 'double')."""

    shared: np.ndarray
    ridge: float
    plus_gram: bool
    precision: str


def half_step(
    solver: Solver, fixed_factors: DataFrame, objective: Objective
) -> DataFrame:
    """Solve for one side's factors and their `gain`, holding the other side's `fixed_factors` constant."""
    return _stored(
        solver.solve(
            fixed_factors,
            objective.shared,
            objective.ridge,
            plus_gram=objective.plus_gram,
        ),
        objective,
    )


def _stored(factors: DataFrame, objective: Objective) -> DataFrame:
    return materialize(
        factors.withColumn(
            "features", F.col("features").cast(f"array<{objective.precision}>")
        )
    )


@dataclass(frozen=True)
class TiledAls:
    """Tiled ALS strategy that scales to any number of users and movies."""

    user_solver: Solver
    movie_solver: Solver

    def best_users(self, movies: DataFrame, objective: Objective) -> DataFrame:
        """Solve for each user's factors and `gain`, holding the movie factors fixed."""
        return half_step(self.user_solver, movies, objective)

    def next_movies(
        self, movies: DataFrame, objective: Objective, users: DataFrame | None = None
    ) -> DataFrame:
        """Compute the next movie factors from `best_users`, whose result can be passed precomputed as `users`."""
        users = self.best_users(movies, objective) if users is None else users
        return half_step(self.movie_solver, users, objective).drop("gain")


@dataclass(frozen=True)
class BlockAls:
    """ALS strategy for small catalogs, using packed blocks of user cells cached on the executors."""

    blocks: DataFrame
    tasks: int

    def best_users(self, movies: DataFrame, objective: Objective) -> DataFrame:
        """Solve for each user's factors and `gain`, holding the movie factors fixed."""
        user_factors = self._map_blocks(
            _solve_user_vectors, movies, objective, SOLUTION
        )
        return _stored(user_factors.withColumnRenamed("row_id", "user_id"), objective)

    def next_movies(
        self, movies: DataFrame, objective: Objective, users: DataFrame | None = None
    ) -> DataFrame:
        """Compute the next movie factors. `users` is ignored because user factors are solved within each block."""
        partial_equations = self._map_blocks(
            _partial_movie_equations, movies, objective, PART
        )
        by_movie = partial_equations.repartition(
            self.tasks, "row_id"
        ).sortWithinPartitions("row_id")
        solve = partial(
            solve_sorted_parts, shared=objective.shared, ridge=objective.ridge, sides=1
        )
        movie_factors = by_movie.mapInArrow(solve, SOLUTION).select(
            F.col("row_id").alias("movie_id"), "features"
        )
        return _stored(movie_factors, objective)

    def _map_blocks(
        self, func: Callable, movies: DataFrame, objective: Objective, schema: str
    ) -> DataFrame:
        catalog = movies.select("movie_id", "features").toArrow().sort_by("movie_id")
        broadcast_catalog = movies.sparkSession.sparkContext.broadcast(catalog)
        return self.blocks.mapInArrow(
            lambda batches: func(batches, broadcast_catalog.value, objective), schema
        )


AlsStrategy = TiledAls | BlockAls


@contextmanager
def alternating(
    cells: DataFrame, movie_count: int, length: int
) -> Iterator[AlsStrategy]:
    """Partition materialized `cells` and yield an ALS strategy for `movie_count` movies and up to `length` factors.

    The movie factors passed to the strategy must cover exactly the movies in `cells`.
    """
    cell_count, user_count = cells.agg(
        F.count("*"), F.approx_count_distinct("user_id")
    ).first()
    is_small_catalog = (
        movie_count <= least_squares.COLUMNS_PER_TILE
        and movie_count * length**2 * 8 <= EQUATION_BYTES
    )
    if (
        not is_small_catalog
        or user_count <= movie_count * length * MIN_USERS_PER_UNKNOWN
    ):
        with Solver(cells, "user_id") as user_solver, Solver(
            cells, "movie_id"
        ) as movie_solver:
            yield TiledAls(user_solver, movie_solver)
        return

    task_count = min(
        core_count(cells.sparkSession), block_count(cell_count, MIN_CELLS_PER_TASK)
    )
    blocks_per_task = max(
        block_count(cell_count, CELLS_PER_BLOCK * task_count),
        block_count(user_count, USERS_PER_BLOCK * task_count),
    )
    # A user has at most one cell per movie, so even the most active user causes little block skew.
    assigned_cells = cells.withColumn(
        TILE_COLUMN, hash_to_block("user_id", task_count * blocks_per_task).cast("int")
    )
    by_block = (
        bundle_cells(assigned_cells, _CELL)
        .repartitionById(task_count, TILE_COLUMN)
        .groupBy(TILE_COLUMN)
    )
    blocks = by_block.applyInArrow(
        _pack_block, f"{TILE_COLUMN} int, data binary"
    ).persist()
    try:
        blocks.count()
        with temporary_settings(
            cells.sparkSession, SHUFFLE_CLEANUP_SETTINGS | _SMALL_BATCH_CONF
        ):
            yield BlockAls(blocks, task_count)
    finally:
        blocks.unpersist()


def _pack_block(bundles: pa.Table) -> pa.Table:
    """Serialize a block into one row of arrays: per-user totals, per-movie totals and cells grouped by user."""
    cells = unbundle_cells(bundles[BUNDLE], _CELL)
    (user_ids, user_idx), (movie_ids, movie_idx) = _factorize_ids(
        cells["user_id"]
    ), _factorize_ids(cells["movie_id"])
    order = np.argsort(user_idx, kind="stable")
    rating_counts = cells["ratings"]
    buffer = io.BytesIO()
    np.savez(
        buffer,
        user_ids=user_ids,
        user_sizes=np.bincount(user_idx),
        user_ratings=np.bincount(user_idx, rating_counts).astype(np.int64),
        movie_ids=movie_ids,
        movie_ratings=np.bincount(movie_idx, rating_counts).astype(np.int64),
        movie=movie_idx[order],
        weight=_narrowed(cells["weight"][order]),
        target=_narrowed(cells["target"][order]),
    )
    return pa.table(
        {TILE_COLUMN: bundles[TILE_COLUMN][:1], "data": [buffer.getvalue()]}
    )


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and each id's index into them, using the smallest sufficient integer dtype."""
    encoded = pa.array(ids).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to float32 if the conversion is lossless."""
    downcast = values.astype(np.float32)
    return downcast if (downcast == values).all() else values


def _solve_blocks(
    batches: Iterator[pa.RecordBatch], catalog: pa.Table, objective: Objective
) -> Iterator[dict]:
    """Yield each block's arrays with its movies' catalog indices (`places`) and solved user `vectors` and `gains`."""
    length = len(objective.shared)
    catalog_ids = catalog["movie_id"].to_numpy()
    movie_factors = to_matrix(catalog["features"])
    shared = objective.shared + (
        movie_factors.T @ movie_factors if objective.plus_gram else 0
    )
    solver = RowSolver(movie_factors, shared, objective.ridge)
    for data in (data for batch in batches for data in batch["data"]):
        block = dict(np.load(io.BytesIO(data.as_py())))
        catalog_indices = np.searchsorted(catalog_ids, block["movie_ids"])
        rating_counts = block["user_ratings"]
        columns = catalog_indices[block["movie"]]
        weight = block["weight"].astype(float)
        target = block["target"].astype(float)
        vectors = np.empty((len(rating_counts), length))
        gains = np.empty(len(rating_counts))
        for user_idx, cell_idx in stacks(block["user_sizes"], length):
            vectors[user_idx], gains[user_idx] = solver.solve(
                columns[cell_idx],
                weight[cell_idx],
                target[cell_idx],
                rating_counts[user_idx],
            )
        yield block | {
            "places": catalog_indices,
            "weight": weight,
            "target": target,
            "vectors": vectors,
            "gains": gains,
        }


def _solve_user_vectors(
    batches: Iterator[pa.RecordBatch], catalog: pa.Table, objective: Objective
) -> Iterator[pa.RecordBatch]:
    for block in _solve_blocks(batches, catalog, objective):
        features = to_list_array(block["vectors"])
        yield pa.record_batch(
            {"row_id": block["user_ids"], "features": features, "gain": block["gains"]}
        )


def _partial_movie_equations(
    batches: Iterator[pa.RecordBatch], catalog: pa.Table, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Yield each movie's partial normal equations over this task's users, including their Gram matrix term."""
    movie_count = len(catalog)
    length = len(objective.shared)
    lhs = np.zeros((movie_count, length, length))
    rhs = np.zeros((movie_count, length))
    rating_counts = np.zeros(movie_count, np.int64)
    gram = np.zeros((length, length))
    for block in _solve_blocks(batches, catalog, objective):
        user_factors = (
            block["vectors"].astype(_NUMBER_TYPES[objective.precision]).astype(float)
        )
        gram += user_factors.T @ user_factors if objective.plus_gram else 0
        rating_counts[block["places"]] += block["movie_ratings"]
        movie_order = np.argsort(block["movie"], kind="stable")
        ends = np.bincount(block["movie"]).cumsum()
        user_idx = np.repeat(np.arange(len(user_factors)), block["user_sizes"])[
            movie_order
        ]
        weight = block["weight"][movie_order, None]
        target = block["target"][movie_order]
        for movie_idx, (start, end) in zip(
            block["places"].tolist(), pairwise([0, *ends.tolist()]), strict=True
        ):
            for batch_start in range(start, end, _ROWS_PER_BATCH):
                cell_slice = slice(batch_start, min(end, batch_start + _ROWS_PER_BATCH))
                rater_factors = user_factors.take(user_idx[cell_slice], axis=0)
                lhs[movie_idx] += (rater_factors * weight[cell_slice]).T @ rater_factors
                rhs[movie_idx] += target[cell_slice] @ rater_factors

    movie_ids = catalog["movie_id"].to_numpy()
    for batch_start in range(0, movie_count, _ROWS_PER_BATCH):
        movie_slice = slice(batch_start, batch_start + _ROWS_PER_BATCH)
        yield as_parts(
            movie_ids[movie_slice],
            rating_counts[movie_slice],
            lhs[movie_slice] + gram,
            rhs[movie_slice],
        )
