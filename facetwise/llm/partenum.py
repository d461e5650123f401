"""Candidate generation for set-similarity joins with PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets with a Jaccard similarity of at least t differ in at most k = smaller size * (1 - t) / t
elements. Sets are assigned to size bands bounded by powers of two, and each pair is matched in the band of
its smaller set. Each band partitions the shingle domain into groups, and each group into three parts. A
signature hashes a set's shingles in two parts of one group, for each combination of two parts. It takes
two differences to invalidate all signatures of a group, and there are more groups than k differences can
invalidate, so similar sets always share a signature.

A set usually tolerates more than k differences. That margin is used to prune its most frequent
signatures, which come from boilerplate. All sets use the same signature ordering, so a similar pair
always retains its rarest shared signature.

Frequencies are exact and cost two shuffles of packed arrays. Each batch of documents requests the
frequencies of its distinct signatures, so even a very common signature is sent only once per batch. The
shard that owns a signature responds only if it occurs in more than one set.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetwise.llm.batches import (
    MAX_SLICE_ROWS,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    with_memory_release,
    segment_sums,
    iter_text_slices,
)
from facetwise.llm.shingles import ShingleSets, mix_hash64, build_shingle_sets
from facetwise.session import shuffle_partitions

_PARTS_PER_GROUP = 3
# Added to each band's group count so that the few shingles of a short text rarely collide in one part.
_EXTRA_GROUPS = 24
# Approximate amount of input text whose signatures are counted by one shard.
_SHARD_BYTES = 4 << 20
_BATCHES_PER_PARTITION = 1 << 24
# Above this many tasks per stage, scheduling overhead outweighs the cost of spilling.
_MAX_TASKS = 100_000
# Signatures for long texts are computed in chunks of this many groups.
_GROUPS_PER_CHUNK = 1 << 16

# A batch has at most MAX_SLICE_ROWS documents, so its signer IDs and counts fit in 16 bits.
_SHORTS = pa.list_(pa.int16())
_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
# Per-batch state needed to process the responses. It is shuffled with the requests as a separate row.
_BATCH_METADATA_TYPE = pa.struct(
    {
        "doc_ids": _LONGS,
        "sizes": _LONGS,
        "margins": _LONGS,
        "repeat_keys": _LONGS,
        "repeat_signers": _SHORTS,
    }
)
_MESSAGE_FIELDS = {
    "batch": pa.int64(),
    "shard": pa.int64(),
    "roster": _BATCH_METADATA_TYPE,
    "codes": _INTS,
    "signer_gaps": _SHORTS,
}
_REQUEST_SCHEMA = pa.schema(_MESSAGE_FIELDS | {"counts": _SHORTS})
_RESPONSE_SCHEMA = pa.schema(
    _MESSAGE_FIELDS | {"frequencies": _LONGS, "buckets": _LONGS}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "buckets": _LONGS}
)


class Signatures(NamedTuple):
    """Signatures of multiple sets.

    A signer is a (set, band) pair: signer ``2i`` is set ``i`` in its own band, and ``2i + 1`` in the band below.
    """

    values: np.ndarray
    signers: np.ndarray
    # Number of signatures that can be pruned for each signer.
    margins: np.ndarray


def sign(sets: ShingleSets, percent: int) -> Signatures:
    """Compute signatures such that any two sets with a similarity of at least ``percent`` share one."""
    sizes, bands, max_diffs, groups = _compute_signer_params(sets.sizes, percent)
    hashes = sets.hashes[
        concat_ranges(np.repeat(lengths_to_offsets(sets.sizes)[:-1], 2), sizes)
    ]
    part_ids = np.repeat(
        lengths_to_offsets(groups * _PARTS_PER_GROUP)[:-1], sizes
    ) + _hash_to_part(hashes, np.repeat(groups, sizes))
    subsets, diffs_to_invalidate = _compute_subset_signatures(
        hashes, part_ids, groups.sum()
    )
    non_empty = np.flatnonzero(subsets)

    # Empty subsets would match nearly every set, so only non-empty ones count toward the margin. If neither
    # set of a similar pair has enough of them, the pair falls back to matching on its band's empty signature.
    margins = segment_sums(diffs_to_invalidate, groups) - max_diffs - 1
    fallback_signers = np.flatnonzero((margins < 0) & (sizes > 0))
    signers = np.concatenate(
        [lengths_to_segment_ids(groups * _PARTS_PER_GROUP)[non_empty], fallback_signers]
    )
    values = np.concatenate(
        [subsets[non_empty], np.zeros(len(fallback_signers), np.uint64)]
    )
    return Signatures(
        mix_hash64(values + bands[signers]), signers.astype(np.int32), margins
    )


def sign_in_chunks(
    hashes: np.ndarray, percent: int, groups_per_chunk: int = _GROUPS_PER_CHUNK
) -> Iterator[Signatures]:
    """Yield the output of :func:`sign` for one sorted set in chunks of groups. The last chunk has the final margins.

    Parts are hash ranges, so each chunk of groups reads a contiguous slice of the set.
    """
    sizes, bands, max_diffs, groups = _compute_signer_params(
        np.array([len(hashes)]), percent
    )
    margins = -max_diffs - 1
    for signer in np.flatnonzero(sizes):
        get_part_id = partial(_hash_to_part, groups=groups[signer])
        for first_group in range(0, groups[signer], groups_per_chunk):
            n_groups = min(groups_per_chunk, groups[signer] - first_group)
            start, stop = (
                bisect_left(hashes, group * _PARTS_PER_GROUP, key=get_part_id)
                for group in (first_group, first_group + n_groups)
            )
            subsets, diffs_to_invalidate = _compute_subset_signatures(
                hashes[start:stop],
                get_part_id(hashes[start:stop]) - first_group * _PARTS_PER_GROUP,
                n_groups,
            )
            margins[signer] += diffs_to_invalidate.sum()
            values = mix_hash64(subsets[subsets != 0] + bands[signer])
            yield Signatures(values, np.full(len(values), signer, np.int32), margins)
    fallback_signers = np.flatnonzero((margins < 0) & (sizes > 0))
    yield Signatures(
        mix_hash64(bands[fallback_signers]), fallback_signers.astype(np.int32), margins
    )


def find_candidate_buckets(
    texts: DataFrame, shingle_width: int, percent: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and a list of ``buckets`` for each input row (``doc_id``, non-null ``text``).

    Any two similar rows share a bucket. All signatures that first occur in the same row map to one
    bucket, so a pair that shares hundreds of signatures shares only a few buckets.
    """
    if not 60 <= percent <= 100:
        raise ValueError(
            f"The similarity must be from 60 to 100 percent, not {percent}"
        )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / _SHARD_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        for batch_id, batch_slice in enumerate(
            batch_slices, TaskContext.get().partitionId() * _BATCHES_PER_PARTITION
        ):
            yield from _build_frequency_requests(
                batch_id,
                batch_slice["doc_id"],
                build_shingle_sets(batch_slice["text"], shingle_width),
                percent,
                n_shards,
            )

    # Sort so that a retried task builds the same batches, since shards may hold requests from an earlier attempt.
    requests_df = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    responses_df = repartition_and_group(requests_df, n_shards, "shard").applyInArrow(
        with_memory_release(_build_frequency_responses),
        from_arrow_schema(_RESPONSE_SCHEMA),
    )
    responses_by_batch = repartition_and_group(responses_df, n_shards, "batch")
    return responses_by_batch.applyInArrow(
        with_memory_release(_select_rarest_signatures),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )


def repartition_and_group(df: DataFrame, n_tasks: float, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, targeting ``n_tasks`` partitions so that task size does not grow with the corpus.

    As with Spark's own shuffles, the partition count drops below the session setting only under adaptive execution.
    """
    spark = df.sparkSession
    is_adaptive = spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    min_partitions = (
        spark.sparkContext.defaultParallelism
        if is_adaptive
        else shuffle_partitions(spark)
    )
    target_partitions = min(
        math.ceil(n_tasks), max(_MAX_TASKS, shuffle_partitions(spark))
    )
    return df.repartition(max(target_partitions, min_partitions), *keys).groupBy(*keys)


def _compute_signer_params(
    set_sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return each signer's size (0 if it cannot match in its band), band, maximum differences and group count."""
    sizes = np.repeat(set_sizes, 2)
    bands = np.maximum(np.frexp(sizes)[1] - np.arange(len(sizes)) % 2, 0)
    band_max_sizes = (1 << bands) - 1
    sizes = np.where(sizes * percent <= band_max_sizes * 100, sizes, 0)
    max_diffs = np.minimum(sizes, band_max_sizes) * (100 - percent) // percent
    groups = np.where(
        sizes > 0, band_max_sizes * (100 - percent) // percent + _EXTRA_GROUPS, 0
    )
    return sizes, bands.astype(np.uint64), max_diffs, groups


def _hash_to_part(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return ((hashes >> 33).astype(np.int64) * (groups * _PARTS_PER_GROUP)) >> 31


def _compute_subset_signatures(
    hashes: np.ndarray, part_ids: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's two-part signatures (0 if empty or duplicate) and the differences needed to invalidate them all."""
    # Each part is fingerprinted by the sum of its shingle hashes.
    part_sums = np.zeros(groups * _PARTS_PER_GROUP, np.uint64)
    np.add.at(part_sums, part_ids, hashes)
    part_columns = list(part_sums.reshape(-1, _PARTS_PER_GROUP).T)
    subsets = []
    for combination in combinations(part_columns, _PARTS_PER_GROUP - 1):
        subset = sum(combination)
        for previous in subsets:
            subset[subset == previous] = 0
        subsets.append(subset)
    return np.stack(subsets, axis=1).ravel(), np.minimum(
        sum(column != 0 for column in part_columns), 2
    )


def _build_frequency_requests(
    batch_id: int, doc_ids: pa.Array, sets: ShingleSets, percent: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's distinct signatures grouped by shard, followed by its metadata row.

    A long text forms its own batch and is processed in chunks. Each signature is truncated to a shard ID and
    a 32-bit code; a hash collision only adds a false-positive candidate.
    """
    chunks = (
        sign_in_chunks(sets.hashes, percent)
        if len(doc_ids) == 1
        else [sign(sets, percent)]
    )
    duplicates = []
    for values, signers, margins in chunks:
        keys = (((values >> 32) % n_shards << 32) | (values & 0xFFFFFFFF)).astype(
            np.int64
        )
        key_ids = _factorize(keys)
        is_first = np.diff(np.maximum.accumulate(key_ids), prepend=-1) > 0
        duplicates.append((keys[~is_first], signers[~is_first].astype(np.int16)))

        sorted_by_shard = np.sort(
            (keys[is_first] >> 32 << 32) | np.flatnonzero(is_first)
        )
        request_indices = sorted_by_shard & 0xFFFFFFFF
        shard_ids, lengths = np.unique(sorted_by_shard >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "batch": np.full(len(shard_ids), batch_id),
                "shard": shard_ids,
                "roster": pa.nulls(len(shard_ids), _BATCH_METADATA_TYPE),
                "codes": to_list_array(keys[request_indices].astype(np.int32), lengths),
                "signer_gaps": to_list_array(
                    _delta_encode_signers(signers[request_indices], lengths), lengths
                ),
                "counts": to_list_array(
                    np.bincount(key_ids).astype(np.int16)[key_ids[request_indices]],
                    lengths,
                ),
            },
            schema=_REQUEST_SCHEMA,
        )
    metadata_columns = (
        doc_ids,
        sets.sizes,
        margins,
        *map(np.concatenate, zip(*duplicates)),
    )
    metadata = pa.StructArray.from_arrays(
        [to_list_array(column, [len(column)]) for column in metadata_columns],
        fields=_BATCH_METADATA_TYPE,
    )
    yield pa.record_batch(
        [[batch_id], [batch_id % n_shards], metadata, [[]], [[]], [[]]],
        schema=_REQUEST_SCHEMA,
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    """Return, for each batch, the frequency and first row of each of its shared signatures in this shard.

    A batch only needs a code to look up other signers with the same signature, so the code is null if there are none.
    """
    lengths = pc.list_value_length(questions["codes"]).to_numpy()
    codes = _flatten_to_numpy(questions["codes"])
    counts = _flatten_to_numpy(questions["counts"])
    code_ids = _factorize(codes)
    frequencies = np.bincount(code_ids, counts).astype(np.int64)

    is_shared = frequencies[code_ids] > 1
    code_ids, signers, lengths = (
        code_ids[is_shared],
        _delta_decode_signers(questions)[is_shared],
        segment_sums(is_shared, lengths),
    )
    row_ids = (
        np.repeat(questions["batch"].to_numpy(), lengths) * MAX_SLICE_ROWS
        + signers // 2
    )
    first_row_ids = np.full(len(frequencies), np.iinfo(np.int64).max)
    np.minimum.at(first_row_ids, code_ids, row_ids)

    duplicate_codes = pa.array(codes[is_shared], mask=counts[is_shared] == 1)
    list_values = (
        duplicate_codes,
        _delta_encode_signers(signers, lengths),
        frequencies[code_ids],
        first_row_ids[code_ids],
    )
    passthrough_columns = questions.select(["batch", "shard", "roster"]).columns
    responses = pa.table(
        [
            *passthrough_columns,
            *(to_list_array(values, lengths) for values in list_values),
        ],
        schema=_RESPONSE_SCHEMA,
    )
    return responses.filter(
        pc.or_(pa.array(lengths > 0), responses["roster"].is_valid())
    )


def _select_rarest_signatures(answers: pa.Table) -> pa.Table:
    """Return the buckets of one batch's documents after pruning each signer's most frequent signatures, up to its margin."""
    metadata = answers["roster"].drop_null().combine_chunks()
    shard_ids = np.repeat(
        answers["shard"].to_numpy(), pc.list_value_length(answers["codes"]).to_numpy()
    )
    codes = pc.list_flatten(answers["codes"])
    non_null_indices = np.flatnonzero(codes.is_valid().to_numpy())
    keys = (shard_ids[non_null_indices] << 32) | codes.drop_null().to_numpy().astype(
        np.uint32
    )
    duplicate_indices = non_null_indices[
        pc.index_in(
            metadata.field("repeat_keys").flatten(), value_set=pa.array(keys)
        ).to_numpy()
    ]

    entry_indices = np.concatenate([np.arange(len(codes)), duplicate_indices])
    signers = np.concatenate(
        [
            _delta_decode_signers(answers),
            _flatten_to_numpy(metadata.field("repeat_signers")),
        ]
    )
    buckets = _flatten_to_numpy(answers["buckets"])[entry_indices]
    order = np.lexsort(
        (-buckets, -_flatten_to_numpy(answers["frequencies"])[entry_indices], signers)
    )
    signers, buckets = signers[order], buckets[order]
    frequency_ranks = np.arange(len(signers)) - np.searchsorted(signers, signers)
    keep_mask = frequency_ranks >= _flatten_to_numpy(metadata.field("margins"))[signers]

    sizes = _flatten_to_numpy(metadata.field("sizes"))
    pairs = pa.table({"row": signers[keep_mask] // 2, "bucket": buckets[keep_mask]})
    pairs = (
        pairs.group_by(["row", "bucket"], use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    buckets_per_row = to_list_array(
        pairs["bucket"].to_numpy(),
        np.bincount(pairs["row"].to_numpy(), minlength=len(sizes)),
    )
    return pa.table(
        [metadata.field("doc_ids").flatten(), sizes, buckets_per_row],
        schema=_CANDIDATE_SCHEMA,
    )


def _delta_encode_signers(signers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Delta-encode the signer IDs within each message, storing the first ID as is.

    As the shard count grows, each message holds fewer signatures per signer. Raw IDs then stop repeating
    and compress poorly, whereas the deltas stay small.
    """
    deltas = signers.astype(np.int16)
    deltas[1:] -= signers[:-1]
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[starts] = signers[starts]
    return deltas


def _delta_decode_signers(messages: pa.Table) -> np.ndarray:
    """Invert :func:`_delta_encode_signers`, returning the concatenated signer IDs of all messages."""
    lengths = pc.list_value_length(messages["signer_gaps"]).to_numpy()
    prefix_sums = lengths_to_offsets(_flatten_to_numpy(messages["signer_gaps"]))
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths)
    ).astype(np.int16)


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
