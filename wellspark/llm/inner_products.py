"""The largest inner products between a block of queries and a block of vectors."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellspark.llm.arrays import concat_ranges

_SCORES_PER_BATCH = 1 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles. Shorter ones end in zeros, and longer ones are cut."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def top_k_inner_products(
    queries: pa.Table,
    rows: pa.Table,
    meetings: Iterable[tuple[np.ndarray, np.ndarray]],
    width: int,
    k: int,
) -> pa.Table:
    """Each query's ``k`` best rows but those with its own id, ties going to the smaller id.

    A meeting gives the numbers of some queries and of the rows that they are to be compared with.
    Matrix products find the contenders. Their last digits depend on the shape of the block, so the
    score itself is summed in a fixed order, and equal vectors tie exactly.
    """
    left = as_matrix(queries["embedding"], width)
    right = as_matrix(rows["embedding"], width)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    slack = 1e-15 * width * np.abs(left).sum(axis=1) * np.abs(right).max(initial=0)
    best = np.full((len(left), k), -np.inf)
    bar = np.full(len(left), -np.inf)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def winners() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, row, rough = map(np.concatenate, zip(*found))
        query, row = query[rough >= bar[query]], row[rough >= bar[query]]
        score = sum(left[query, axis] * right[row, axis] for axis in range(width))
        order = np.lexsort((row_ids[row], -score, query))
        order = order[concat_ranges(0, np.bincount(query)) < k]
        return query[order], row[order], score[order]

    held = 0
    for visitors, members in meetings:
        step = max(1, _SCORES_PER_BATCH // len(members))
        for some in np.split(visitors, range(step, len(visitors), step)):
            is_other = query_ids[some, None] != row_ids[members]
            scores = np.where(is_other, left[some] @ right[members].T, -np.inf)
            best[some] = np.partition(np.hstack([best[some], scores]), -k, axis=1)[
                :, -k:
            ]
            bar[some] = best[some, 0] - slack[some]
            query, row = np.nonzero(is_other & (scores >= bar[some, None]))
            found.append((some[query], members[row], scores[query, row]))
            held += len(query)
            if held > _SCORES_PER_BATCH:
                found, held = [winners()], 0

    query, row, score = winners()
    return pa.table(
        {
            "query_id": query_ids[query],
            "lot": queries["lot"].take(query),
            "vec_id": row_ids[row],
            "leaf": rows["leaf"].take(row),
            "score": score,
        }
    )
