"""NumPy kernels for vector search. Each runs inside a task on a bounded block of vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit each task's scratch memory: the maximum scores held and vector elements gathered per batch.
_SCORES_PER_BATCH = 1 << 21
_ELEMENTS_PER_BATCH = 1 << 18


def extract_valid_vectors(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and matrix of the non-zero vectors that have exactly ``dimensions`` values, all finite."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    row_indices = np.flatnonzero(lengths == dimensions)
    values = pc.list_flatten(column.take(row_indices)).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(row_indices), dimensions)
    is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
    return row_indices[is_valid], matrix[is_valid]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row and return the result as float32."""
    return (matrix / _row_norms(matrix)[:, None]).astype(np.float32)


def paired_cosine_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``(1 + cosine) / 2`` for corresponding rows. Identical pairs get bitwise-identical scores."""
    return (
        1 + np.einsum("ij,ij->i", left, right) / (_row_norms(left) * _row_norms(right))
    ) / 2


def find_top_k_matches(
    queries: np.ndarray, documents: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, ...]:
    """Return the query index, document index, score and rank of each query's top ``k`` documents.

    A float32 matrix product selects the candidates that may be in the top ``k``, allowing for rounding
    error, and only those are rescored in float64. With ``decimals``, cosines are rounded before ranking.
    Ties are broken by the lowest document index.
    """
    if not len(queries) or not len(documents):
        return (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
        )
    candidates = _first_k_duplicate_indices(documents, k)
    unit_vectors = normalise_rows(documents[candidates]).T
    tolerance = 4 * documents.shape[1] * np.finfo(np.float32).eps

    results = []
    for chunk in _chunk_slices(len(queries), _SCORES_PER_BATCH // len(candidates)):
        cosines = normalise_rows(queries[chunk]) @ unit_vectors
        threshold = _kth_largest_lower_bound(cosines, k) - tolerance
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(cosines >= threshold), len(candidates)
        )
        query_idx, doc_idx = query_idx + chunk.start, candidates[candidate_idx]
        batches = _chunk_slices(
            len(query_idx), _ELEMENTS_PER_BATCH // documents.shape[1]
        )
        scores = np.concatenate(
            [
                paired_cosine_scores(queries[query_idx[b]], documents[doc_idx[b]])
                for b in batches
            ]
        )
        if decimals is not None:
            scores = (1 + np.round(2 * scores - 1, decimals)) / 2
        order = np.lexsort((doc_idx, -scores, query_idx))
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        top_k_idx = order[ranks <= k]
        results.append(
            (
                query_idx[top_k_idx],
                doc_idx[top_k_idx],
                scores[top_k_idx],
                ranks[ranks <= k],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def find_candidate_cells(
    queries: np.ndarray,
    centroids: np.ndarray,
    kth_cosines: np.ndarray,
    nearest_cosines: np.ndarray,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and cell indices of the pairs where the cell may contain a better match.

    ``centroids`` holds the mean of each cell's unit vectors. ``kth_cosines`` and ``nearest_cosines`` are each
    query's cosine similarity to its worst match so far and to its nearest centroid, respectively.
    """
    radii = np.sqrt(np.maximum(1 - _row_norms(centroids) ** 2, 0))
    distances = np.sqrt(1 - np.clip(kth_cosines, 0, 1) ** 2)
    pairs = [np.empty((0, 2), np.int64)]
    for chunk in _chunk_slices(
        len(queries), _SCORES_PER_BATCH // max(len(centroids), 1)
    ):
        mean_cosines = normalise_rows(queries[chunk]) @ centroids.T
        is_within_radius = mean_cosines + margin * radii >= kth_cosines[chunk, None]
        is_nearby_cell = (
            mean_cosines / _row_norms(centroids)
            >= (nearest_cosines - margin * distances)[chunk, None]
        )
        pairs.append(np.argwhere(is_within_radius | is_nearby_cell) + [chunk.start, 0])
    return tuple(np.concatenate(pairs).T)


def _kth_largest_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest value, using the maxima of column groups."""
    num_groups = min(scores.shape[1], 16 * k)
    group_size = scores.shape[1] // num_groups
    maxima = (
        scores[:, : group_size * num_groups]
        .reshape(len(scores), group_size, num_groups)
        .max(axis=1)
    )
    kth = max(num_groups - k, 0)
    return np.partition(maxima, kth, axis=1)[:, kth, None]


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _chunk_slices(total: int, size: int) -> list[slice]:
    size = max(size, 1)
    return [slice(start, start + size) for start in range(0, total, size)]


def _first_k_duplicate_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's first ``k`` occurrences. Later duplicates cannot rank in the top ``k``."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(row_bytes, kind="stable")
    sorted_rows = matrix[order]
    is_excess_duplicate = np.zeros(len(matrix), bool)
    is_excess_duplicate[k:] = (sorted_rows[k:] == sorted_rows[:-k]).all(axis=1)
    return np.sort(order[~is_excess_duplicate])
