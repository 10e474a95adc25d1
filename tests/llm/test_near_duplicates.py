import random
from itertools import combinations

import pyarrow as pa
import pytest

from stafftally.llm.minhash import LSHConfig, compute_half_keys, build_shingle_sets
from stafftally.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    words,
)


def brute_force_clusters(texts: dict, threshold_percent: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(shingles, 2):
        if (
            100 * len(shingles[left] & shingles[right])
            >= threshold_percent * len(shingles[left] | shingles[right])
            > 0
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in cluster_ids.items()
            }
    return {
        i: (i, len(shingles[i]), cluster_ids[i], cluster_ids[i] == i) for i in texts
    }


def make_near_duplicates(num_texts: int, seed: int) -> list[str]:
    """Generate texts near the similarity threshold by editing a few words of an earlier text."""
    rng = random.Random(seed)
    versions = [words(120, seed)]
    for version_no in range(num_texts - 1):
        versions.append(list(rng.choice(versions)))
        for edit_no in range(rng.randint(0, 3)):
            versions[-1][rng.randrange(120)] = f"edit{version_no}x{edit_no}"
    return [" ".join(version) for version in versions]


@pytest.mark.parametrize("percent, block_documents", [(85, 256), (80, 8)])
def test_groups_match_brute_force_clusters(spark, percent, block_documents):
    footer = " ".join(words(60, 7))
    boilerplate = [" ".join([*words(3 + n % 9, 100 + n), footer]) for n in range(40)]
    texts = make_near_duplicates(150, 1) + make_near_duplicates(30, 2) + boilerplate
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), LSHConfig(percent / 100), block_documents
    )
    assert collect_by_id(groups_df) == brute_force_clusters(
        dict(enumerate(texts)), percent
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words_a, words_b = words(104, 1), words(104, 2)
    texts = [
        " ".join(tokens) for tokens in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    texts += ["Two  Words", "two\nwords", "words two", "É", "é"]
    groups_df = near_duplicate_groups(make_corpus(spark, texts), LSHConfig(0.85))
    assert collect_by_id(groups_df, "component_id") == dict(
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8])
    )


def test_half_key_collision_rate_matches_lsh_assumptions():
    lsh_config = LSHConfig(0.85)
    assert lsh_config.halves == 24
    texts = [
        " ".join(words(104, seed)[:length])
        for seed in range(1000)
        for length in (104, 89)
    ]
    keys = compute_half_keys(build_shingle_sets(pa.array(texts), 5), lsh_config)
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(24 * 0.85**4, rel=0.03)
    assert collision_counts.var() == pytest.approx(
        24 * 0.85**4 * (1 - 0.85**4), rel=0.15
    )
    assert collision_counts.min() >= 2


def test_handles_edge_case_rows(spark):
    assert collect_by_id(
        near_duplicate_groups(make_edge_case_corpus(spark))
    ) == brute_force_clusters(EDGE_CASE_TEXTS, 80)
