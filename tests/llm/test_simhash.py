import random
from itertools import combinations

import pytest

from matinee.llm import simhash
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_index_mask_excludes_all_changed_bytes(distance):
    masks = simhash.build_index_masks(distance)
    for changed_bytes in combinations(range(8), distance):
        assert any(mask & sum(1 << 8 * n for n in changed_bytes) == 0 for mask in masks)


def test_rejects_distance_too_large_to_guarantee_shared_byte():
    with pytest.raises(ValueError, match="0 to 7"):
        simhash.build_index_masks(8)


@pytest.mark.parametrize(
    ("distance", "tile_entries"), [(3, 16), (5, simhash.TILE_ENTRIES)]
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_grouping_matches_brute_force_on_chains_and_dense_cluster(
    spark, distance, tile_entries
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, values = rng.getrandbits(64), [rng.getrandbits(64)]
    for step in range(60):
        values.append(flip_random_bits(values[-1], distance + (step % 20 == 0)))
    values += [flip_random_bits(centre, rng.randint(2, 6)) for _ in range(400)] + [
        0
    ] * 200
    rng.shuffle(values)
    fingerprints = {n: value - (value >> 63 << 64) for n, value in enumerate(values)}
    df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id bigint, fingerprint bigint"
    )
    groups = collect_by_id(
        simhash.group_fingerprints(df, distance, tile_entries), "component_id"
    )
    assert groups == {
        n: (root,)
        for n, root in brute_force.find_connected_components(
            fingerprints, distance
        ).items()
    }
