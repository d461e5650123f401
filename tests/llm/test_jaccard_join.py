"""Test the Jaccard similarity join against an all-pairs comparison."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from facetwise.llm import jaccard_join, partenum
from facetwise.llm.batches import MAX_SLICE_ROWS
from facetwise.llm.components import connected_components
from facetwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from facetwise.llm.partenum import sign, sign_in_chunks
from facetwise.llm.shingles import ShingleSets, build_shingle_sets
from tests.comparing import sort_values, rows
from tests.llm.texts import (
    ASCII_LOWER,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_words,
)


def make_shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent=75):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force(records):
    sets = [(doc_id, make_shingles(text)) for doc_id, text in records]
    component = {doc_id: doc_id for doc_id, _ in records}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [entry for entry in sets if entry[0] is not None], 2
    ):
        if component[left_id] != component[right_id] and meets_jaccard_threshold(
            left_set, right_set
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return sort_values(
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in sets
    )


def brute_force_links(records):
    sets = [
        (doc_id, make_shingles(text)) for doc_id, text in records if doc_id is not None
    ]
    links = {}
    for (left_id, left_set), (right_id, right_set) in combinations(sets, 2):
        if left_id != right_id and meets_jaccard_threshold(left_set, right_set):
            link = frozenset((left_id, right_id))
            links[link] = max(
                links.get(link, 0),
                len(left_set & right_set) / len(left_set | right_set),
            )
    return links


def expand_links(join_result):
    classes = defaultdict(list)
    for doc_id, class_id in join_result.members.collect():
        classes[class_id].append(doc_id)
    links = {
        frozenset(link): 1.0
        for ids in classes.values()
        for link in combinations(ids, 2)
    }
    for left, right, similarity in join_result.pairs.collect():
        links |= {
            frozenset(link): similarity
            for link in product(classes[left], classes[right])
        }
    return links


def make_adversarial_corpus():
    """Build near-threshold variants of many lengths, a chain, a large cluster and boilerplate-heavy texts."""
    rng, texts = random.Random(3), []
    for length in [*range(3, 45), 67, 68, 69, 131, 132, 133, 260, 700]:
        words = random_words(rng, length)
        texts += [
            words,
            *(
                apply_random_edits(rng, words, rng.randint(1, 1 + length // 25))
                for _ in range(3)
            ),
        ]
        texts += [words[: 4 + (length - 4) * 3 // 4 + extra] for extra in (0, 1)]
    chain_words = random_words(rng, 400)
    cluster_words = random_words(rng, 120)
    boilerplate = random_words(rng, 60)
    texts += [chain_words[start : start + 74] for start in range(0, 320, 10)]
    texts += [
        apply_random_edits(rng, cluster_words, rng.randint(0, 5)) for _ in range(250)
    ]
    texts += [boilerplate + random_words(rng, rng.randint(6, 60)) for _ in range(80)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_shingles", [600, 100_000])
def test_components_match_brute_force_for_any_tile_size(documents, block_shingles):
    records = make_adversarial_corpus()
    assert rows(
        find_near_duplicates(documents(records), block_shingles=block_shingles)
    ) == brute_force(records)


def make_templated_pages(count):
    """Build pages from a 300-word template with 24 slots of four choices each. Pairs are about 50% similar; few match."""
    rng = random.Random(5)
    template = random_words(rng, 300)
    choices = {position: random_words(rng, 4) for position in range(6, 294, 12)}
    pages = [
        [
            rng.choice(choices.get(position, [word]))
            for position, word in enumerate(template)
        ]
        for _ in range(count)
    ]
    prefixes = [page[: rng.randrange(120, 200)] for page in pages[:30]]
    pages[-30:] = [
        prefix + page[len(prefix) :] for prefix, page in zip(prefixes, pages[-30:])
    ]
    return list(enumerate(map(" ".join, pages)))


def test_templated_pages_match_brute_force_with_bounded_shuffle_per_pass(
    documents, monkeypatch
):
    shuffled_counts = []
    original_links = jaccard_join._links

    def spy_links(texts, tiles, *args):
        shuffled_counts.append(tiles.count())
        return original_links(texts, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    records = make_templated_pages(500)
    assert rows(
        find_near_duplicates(documents(records), block_shingles=10_000)
    ) == brute_force(records)
    assert max(shuffled_counts) <= 3 * len(records)


def test_passes_that_merge_large_cluster_defer_small_buckets_to_final_pass(
    documents, monkeypatch
):
    ids_per_pass = []
    original_links = jaccard_join._links

    def spy_links(texts, tiles, *args):
        ids_per_pass.append({doc_id for (doc_id,) in rows(tiles, "doc_id")})
        return original_links(texts, tiles, *args)

    def make_text(prefix, num_words):
        return " ".join(f"{prefix}-{i}" for i in range(num_words))

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    cluster = [
        (doc_id, f"{make_text('page', 100)} {doc_id}") for doc_id in range(100, 200)
    ]
    near_misses = [
        (doc_id, f"{make_text(doc_id // 2, 85)} {make_text(f'own{doc_id}', 15)}")
        for doc_id in range(20)
    ]
    records = [*cluster, *near_misses, (None, cluster[0][1]), cluster[1], (200, None)]
    assert rows(
        find_near_duplicates(documents(records), block_shingles=400)
    ) == brute_force(records)
    first_pass, *middle_passes, last_pass = (
        {doc_id for doc_id in ids if doc_id < 100} for ids in ids_per_pass
    )
    assert first_pass and first_pass == last_pass
    assert middle_passes and not any(middle_passes)


def test_edge_case_rows(documents):
    records = EDGE_CASE_ROWS + [
        (30, LONG_TEXT[9000:]),
        (31, "another TEXT under the same id"),
        (32, "a text without an id"),
    ]
    assert rows(find_near_duplicates(documents(records))) == brute_force(records)
    deduped_df = drop_near_duplicates(documents(records))
    assert deduped_df.dtypes == documents(records).dtypes
    assert rows(deduped_df, "doc_id", "text") == sort_values(
        row for row in records if row[0] not in (5, 31, 2**62)
    )


@pytest.mark.parametrize("pairs", [[], [(1, None), (2, "")]])
def test_input_without_words(documents, pairs):
    assert rows(find_near_duplicates(documents(pairs))) == brute_force(pairs)


def test_pairs_and_equivalence_classes_cover_all_links(documents):
    corpus = [(doc_id + 100, text) for doc_id, text in make_adversarial_corpus()]
    duplicates = [(20_000 + i, corpus[-100][1].upper()) for i in range(200)]
    records = (
        corpus + duplicates + EDGE_CASE_ROWS + [(31, "another TEXT under the same id")]
    )
    join_result = find_similar_pairs(documents(records), block_shingles=5000)
    expected_links = brute_force_links(records)
    assert expand_links(join_result) == expected_links
    assert join_result.pairs.filter(
        "right_id >= 20000 OR left_id >= right_id"
    ).isEmpty()

    degrees = Counter(doc_id for link in expected_links for doc_id in link)
    ids = {doc_id for doc_id, _ in records} - {None}
    assert rows(join_result.link_counts(), "doc_id", "n_links") == sort_values(
        (doc_id, degrees[doc_id]) for doc_id in ids
    )


def test_empty_table_has_no_pairs(documents):
    join_result = find_similar_pairs(documents([]))
    assert rows(join_result.pairs) == rows(join_result.link_counts()) == []


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
def test_similar_sets_share_a_signature_after_pruning_up_to_margin(percent):
    rng = random.Random(percent)
    for length in [*range(1, 70), 127, 128, 129, 170, 171, 500]:
        words = random_words(rng, length)
        texts = [
            " ".join(
                apply_random_edits(
                    rng, words, rng.randint(0, length * (100 - percent) // 150)
                )
            )
            for _ in range(8)
        ]
        values, signers, margins = sign(build_shingle_sets(pa.array(texts), 1), percent)
        retained = [
            set(np.sort(values[signers == signer])[max(margin, 0) :])
            for signer, margin in enumerate(margins)
        ]
        for i, j in combinations(range(len(texts)), 2):
            if meets_jaccard_threshold(
                make_shingles(texts[i], 1), make_shingles(texts[j], 1), percent
            ):
                assert (retained[2 * i] | retained[2 * i + 1]) & (
                    retained[2 * j] | retained[2 * j + 1]
                )


def run_shard_exchange(batches, shards):
    """Return the frequency requests, the responses and each text's buckets for the given batches of texts."""

    def apply_per_group(func, messages, key):
        groups = (
            messages.filter(messages[key].to_numpy() == value)
            for value in np.unique(messages[key])
        )
        return pa.concat_tables(map(func, groups))

    def build_requests(batch_id, texts):
        return partenum._build_frequency_requests(
            batch_id,
            pa.array(range(len(texts))),
            build_shingle_sets(pa.array(texts), 5),
            75,
            shards,
        )

    requests = pa.Table.from_batches(
        [message for batch in enumerate(batches) for message in build_requests(*batch)]
    )
    responses = apply_per_group(partenum._build_frequency_responses, requests, "shard")
    return (
        requests,
        responses,
        apply_per_group(partenum._select_rarest_signatures, responses, "batch")[
            "buckets"
        ].to_pylist(),
    )


def test_signatures_stay_compact_across_many_shards():
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(300)) for _ in range(400)]
    requests, responses, buckets = run_shard_exchange([texts, texts], shards=500)
    assert buckets == [[i] for i in range(len(texts))] * 2

    def compressed_bytes(messages):
        lists = [
            column.combine_chunks().flatten()
            for column in messages.columns
            if pa.types.is_list(column.type)
        ]
        return sum(
            pa.compress(values.fill_null(0).to_numpy().tobytes(), "lz4").size
            for values in lists
        )

    num_signatures = len(requests["codes"].combine_chunks().flatten())
    assert compressed_bytes(requests) < 5.5 * num_signatures
    assert compressed_bytes(responses) < 5.5 * num_signatures


def test_full_batch_of_duplicate_and_empty_texts_gets_correct_buckets():
    texts = [
        "",
        "a text that stands alone",
        *["the very same few words"] * (MAX_SLICE_ROWS - 3),
        "its copy comes later",
    ]
    *_, buckets = run_shard_exchange([texts, ["its copy comes later"], [""]], shards=7)
    assert buckets == [
        [],
        [],
        *[[2]] * (MAX_SLICE_ROWS - 3),
        [MAX_SLICE_ROWS - 1],
        [MAX_SLICE_ROWS - 1],
        [],
    ]


def test_sets_skewed_into_one_partition_still_share_a_signature():
    values, signers, margins = sign(
        ShingleSets(np.array([1, 2, 3, 1, 2, 3, 4], np.uint64), np.array([3, 4])), 75
    )
    assert set(values[signers < 2]) & set(values[signers >= 2])
    assert margins.max() < 0


def test_connected_components_of_long_path_star_and_self_loop(frame):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 260), 500]
    ]
    assert rows(connected_components(frame("a long, b long", *edges))) == expected


def test_rejects_unsupported_similarity_threshold(odd_docs):
    with pytest.raises(ValueError, match="60 to 100"):
        find_near_duplicates(odd_docs, percent=50)


@pytest.mark.parametrize("piece_bytes", [1, 7, 300])
@pytest.mark.parametrize("width", [1, 5])
def test_chunked_shingling_matches_unchunked(piece_bytes, width):
    words = random_words(random.Random(5), 400)
    for text in [
        "",
        " \t\n ",
        "x" * 900,
        "Only  thrée\nwords ",
        "a b c d e",
        "é ü\r\n" * 90,
        "\x0b".join(words * 2),
    ]:
        unchunked, chunked = (
            build_shingle_sets(pa.array([text]), width, size)
            for size in (1 << 20, piece_bytes)
        )
        assert chunked.sizes.tolist() == [len(make_shingles(text, width))]
        assert chunked.hashes.tolist() == unchunked.hashes.tolist()


@pytest.mark.parametrize("size", [0, 1, 2, 40, 1024, 1300, 2047])
@pytest.mark.parametrize("highest", [1 << 40, (1 << 64) - 1], ids=["crowded", "spread"])
def test_chunked_signatures_match_unchunked(size, highest):
    hashes = np.sort(np.random.default_rng(size).integers(1, highest, size, np.uint64))
    expected = sign(ShingleSets(hashes, np.array([size])), 75)
    chunks = list(sign_in_chunks(hashes, 75, 10))
    actual = [pair for chunk in chunks for pair in zip(chunk.signers, chunk.values)]
    assert sorted(actual) == sorted(zip(expected.signers, expected.values))
    assert chunks[-1].margins.tolist() == expected.margins.tolist()


def test_peak_memory_for_huge_text_is_bounded_by_shingle_set_size():
    chars = np.random.default_rng(1).integers(ord("a"), ord("z"), 20_000_000, np.uint8)
    chars[::8] = ord(" ")
    texts = pa.array([chars.tobytes()], pa.string())
    tracemalloc.start()
    try:
        sets = build_shingle_sets(texts, 5)
        num_signatures = sum(
            len(chunk.values) for chunk in sign_in_chunks(sets.hashes, 75)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sets.sizes.tolist() == [2_500_000 - 4] and num_signatures > 2_500_000
    assert peak_bytes < 4 * sets.hashes.nbytes


def test_texts_larger_than_a_batch_match_each_other_and_shorter_texts(documents):
    words = [f"word{i:07}" for i in range(400_000)]
    texts = [
        words[:200_000],
        words[10_000:210_000],
        words[:160_000],
        words[200_000:],
        words[:9],
    ]
    result_df = find_near_duplicates(documents(list(enumerate(map(" ".join, texts)))))
    assert rows(result_df) == [
        (0, 199_996, 0),
        (1, 199_996, 0),
        (2, 159_996, 0),
        (3, 199_996, 3),
        (4, 5, 4),
    ]
