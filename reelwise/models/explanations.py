"""Explanations for the implicit model's recommendations (Hu, Koren and Volinsky, ICDM 2008, section 5).

A user's vector is A^-1 sum((1 + w) y) over their liked movies y, so the score of a movie x decomposes
into one contribution (1 + w) * dot(A^-1 x, y) per liked movie. The first pass over the tiles computes
A^-1 x for all of a user's recommendations. The second computes the contributions and emits only each
tile's top n and total. When a tile spans the whole catalog, a single pass does both and no per-user
matrix is shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.vectors import find_indices, to_matrix
from reelwise.models.als import IMPLICIT, AlsSettings
from reelwise.models.least_squares import Solver, gram_matrix, implicit_cells
from reelwise.models.row_solver import stacks
from reelwise.operators.joins import Lookup
from reelwise.operators.lists import to_long_deduplicated, list_length
from reelwise.operators.ordering import top_per_group
from reelwise.operators.scoring import SCORE_DECIMAL_PLACES
from reelwise.schemas import USER_MOVIE_KEY
from reelwise.scratch import materialize_as_parquet

_EXPLANATION_SCHEMA = "user_id bigint, movie_id bigint, because_movie_id bigint, contribution double, tile_total double"


def explain_lists(
    recommendations: DataFrame,
    interactions: DataFrame,
    movies: DataFrame,
    n: int = 3,
    settings: AlsSettings = IMPLICIT,
) -> DataFrame:
    """Return the `n` liked movies contributing most to the `score` of each movie in wide-format `recommendations`.

    Both recommended and liked movies are ignored unless they have a stored vector in `movies`.
    """
    movie_lookup = Lookup(movies, stored=True)
    length = settings.factors
    list_size = list_length(recommendations)
    cells = materialize_as_parquet(
        implicit_cells(movie_lookup.join(interactions, "movie_id", "left_semi"))
    )
    user_recs = movie_lookup.join(
        to_long_deduplicated(recommendations).select(USER_MOVIE_KEY), "movie_id"
    ).groupBy("user_id")
    shared = gram_matrix(movies, length) + settings.regularization * np.eye(length)
    solver = Solver(cells, "user_id")
    explain = partial(_explain_tile, n=n, shared=shared)

    if solver.has_whole_rows:
        explanations = materialize_as_parquet(
            solver.map_rows(
                movies,
                user_recs.agg(F.collect_list("movie_id").alias("picks")),
                explain,
                _EXPLANATION_SCHEMA,
            )
        )
    else:
        user_recs = materialize_as_parquet(
            user_recs.agg(
                F.collect_list(F.struct("movie_id", "features")).alias("picks")
            )
        )
        padding = F.array_repeat(F.lit(0.0), (list_size - F.size("picks")) * length)
        rhs = user_recs.select(
            "user_id", F.concat(F.flatten("picks.features"), padding).alias("features")
        )
        with solver:
            solutions = solver.inverse_times(movies, shared, rhs, list_size)
            solutions = solutions.join(
                user_recs.select("user_id", F.col("picks.movie_id").alias("picks")),
                "user_id",
            )
            explanations = materialize_as_parquet(
                solver.map_rows(movies, solutions, explain, _EXPLANATION_SCHEMA)
            )

    scored = explanations.withColumn(
        "score", F.sum("tile_total").over(Window.partitionBy(USER_MOVIE_KEY))
    ).drop("tile_total")
    return top_per_group(
        scored,
        USER_MOVIE_KEY,
        [F.round("contribution", SCORE_DECIMAL_PLACES).desc(), "because_movie_id"],
        n,
    )


def _explain_tile(
    users: pa.Table, movies: pa.Table, *, n: int, shared: np.ndarray
) -> pa.Table:
    """Compute the top `n` contributions and the tile total for each recommendation.

    If `users` has no precomputed A^-1 x in `features`, all their cells are in this tile and it is solved in batches.
    """
    movies = movies.sort_by("column_id")
    length = len(shared)
    explanations = []
    movie_ids = movies["column_id"].to_numpy()
    movie_factors = to_matrix(movies["features"])
    rated_ids, weight, target = (
        field.to_numpy() for field in pc.list_flatten(users["cells"]).flatten()
    )
    precomputed = (
        to_matrix(users["features"]).reshape(len(users), -1, length)
        if "features" in users.column_names
        else None
    )
    user_ids = users["row_id"].to_numpy()
    rec_counts = pc.list_value_length(users["picks"]).to_numpy()
    rec_mask = np.arange(rec_counts.max()) < rec_counts[:, None]
    rec_ids = np.zeros(rec_mask.shape, np.int64)
    rec_ids[rec_mask] = pc.list_flatten(users["picks"]).to_numpy()

    for user_idx, cell_idx in stacks(
        pc.list_value_length(users["cells"]).to_numpy(), length
    ):
        # Order cells by movie id so that the stable sort below breaks ties by the smaller id.
        cell_idx = np.take_along_axis(cell_idx, rated_ids[cell_idx].argsort(), axis=1)
        rated_factors = movie_factors[find_indices(movie_ids, rated_ids[cell_idx])]
        is_liked = target[cell_idx][:, None] > 0
        if precomputed is None:
            lhs = (
                shared
                + (rated_factors * weight[cell_idx][..., None]).mT @ rated_factors
            )
            solutions = np.linalg.solve(
                lhs, movie_factors[find_indices(movie_ids, rec_ids[user_idx])].mT
            ).mT
        else:
            solutions = precomputed[user_idx, : rec_ids.shape[1]]
        contributions = solutions @ rated_factors.mT * target[cell_idx][:, None]
        ranked = np.where(
            is_liked, -contributions.round(SCORE_DECIMAL_PLACES), np.inf
        ).argsort(kind="stable")[..., :n]
        row, rec_idx, rank = np.nonzero(
            rec_mask[user_idx, :, None] & np.take_along_axis(is_liked, ranked, axis=2)
        )
        top_idx = ranked[row, rec_idx, rank]
        totals = np.where(rank, 0.0, contributions.sum(axis=2)[row, rec_idx])
        ids = np.array(
            [
                user_ids[user_idx[row]],
                rec_ids[user_idx[row], rec_idx],
                rated_ids[cell_idx[row, top_idx]],
            ],
            np.int64,
        )
        explanations.append((*ids, contributions[row, rec_idx, top_idx], totals))
    column_names = [*USER_MOVIE_KEY, "because_movie_id", "contribution", "tile_total"]
    return pa.table(
        list(map(np.concatenate, zip(*explanations, strict=True))), names=column_names
    )
