import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from stafftally.operators import collaboration, graphs
from stafftally.operators.credits import Exports
from stafftally.plans import network
from tests.comparing import assert_same_rows, collect_sorted
from tests.tables import make_df

MEMBERSHIP_SCHEMA = "module_no bigint, record_id bigint, email string, owns boolean, collaborates boolean"


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [*pairwise(chain), *((999, spoke) for spoke in range(500, 600)), (700, 700)]
    nodes = make_df(spark, "node int", zip([*chain, *range(500, 600), 999, 700, 800]))
    components = graphs.connected_components(
        nodes, make_df(spark, "node int, neighbour int", edges * 2)
    )
    assert collect_sorted(components) == [
        *((node, 0, 400) for node in range(400)),
        *((node, 500, 101) for node in range(500, 600)),
        (700, 700, 1),
        (800, 800, 1),
        (999, 500, 101),
    ]


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 5), (3, 4, 1)]
    weights = np.zeros((6, 6))
    for node, neighbour, weight in edges:
        weights[node, neighbour] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(iterations):
        scores = 0.15 / 6 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranked = graphs.page_rank(
        make_df(spark, "node int", zip(range(6))),
        make_df(spark, "node int, neighbour int, weight int", edges),
        iterations,
    )
    assert_same_rows(ranked.collect(), enumerate(scores.tolist()))


def test_frequent_pairs_match_brute_force_set_intersection(spark):
    rng = random.Random(5)
    people = [f"p{number:03}" for number in range(700)]
    sizes = [700, 520, 30, 30, *rng.choices([1, 2, 3, 4], k=300)]
    records = {person: set() for person in people}
    for record_id, size in enumerate(sizes):
        for person in rng.sample(people[: max(size, 60)], size):
            records[person].add(record_id)
    expected = [
        (a, b, shared, shared / len(records[a] | records[b]))
        for a, b in combinations(people, 2)
        if (shared := len(records[a] & records[b])) >= 2
    ]
    rows = [
        (0, record, person, False, True)
        for person in people
        for record in records[person]
    ]
    assert_same_rows(
        collaboration.find_frequent_pairs(
            make_df(spark, MEMBERSHIP_SCHEMA, rows)
        ).collect(),
        expected,
    )


def test_record_shared_by_all_members_is_not_enough_for_frequent_pair(spark):
    all_people = spark.range(200_000).selectExpr(
        "0L module_no", "1L record_id", "string(id) email"
    )
    members = all_people.union(
        all_people.filter("email IN ('7', '8')").replace(1, 2, "record_id")
    )
    assert collect_sorted(collaboration.find_frequent_pairs(members)) == [
        ("7", "8", 2, 1.0)
    ]


def test_records_with_few_members_skip_self_join(spark, monkeypatch):
    joined_ids = []
    original_join = collaboration._crowded_meetings

    def join_spy(members):
        joined_ids.extend(collect_sorted(members, "record_id"))
        return original_join(members)

    monkeypatch.setattr(collaboration, "_crowded_meetings", join_spy)
    sizes = [40, 30, 3, 2, 2]
    rows = [
        (0, i, f"p{n:02}", False, True)
        for i, size in enumerate(sizes)
        for n in range(size)
    ]
    pairs = collect_sorted(
        collaboration.find_frequent_pairs(make_df(spark, MEMBERSHIP_SCHEMA, rows))
    )
    assert joined_ids == [(1,)] * 30
    assert len(pairs) == 30 * 29 / 2
    assert pairs[:3] == [
        ("p00", "p01", 5, 1.0),
        ("p00", "p02", 3, 0.6),
        ("p00", "p03", 2, 0.4),
    ]


def test_email_encoding_uses_code_point_order_and_round_trips(spark):
    key = "module_no bigint, record_id bigint"
    owners = [(0, 1, "\U0001d518"), (0, 1, "b"), (0, 2, "b"), (0, 2, "b"), (0, 3, None)]
    accounts = [
        ("A", "\uff21", 1),
        ("A", "B", 1),
        (None, "b", 1),
        ("A", "c", 0),
        ("A", None, 1),
    ]
    exports = Exports(
        make_df(spark, f"{key}, reported_by_email string", owners),
        make_df(
            spark,
            f"{key}, user_name string",
            [(0, 1, "A"), (0, 2, None), (0, None, "A")],
        ),
        make_df(spark, "full_name string, email string, is_active int", accounts),
    )
    encoded, email_lookup = collaboration.encode_emails(exports)
    emails = ["B", "b", "c", "\uff21", "\U0001d518"]
    assert collect_sorted(email_lookup, "number", "email") == list(enumerate(emails, 1))
    members = collaboration.decode_emails(
        collaboration.memberships(encoded), email_lookup, "email"
    )
    assert collect_sorted(members) == collect_sorted(collaboration.memberships(exports))


def test_detects_ground_truth_teams_despite_shared_account(spark):
    rng = random.Random(2)
    true_teams = [
        [f"team{t}-{n}" for n in range(size)] for t, size in enumerate([2, 3, 6, 9, 14])
    ]
    all_people = [person for team in true_teams for person in team]
    rows = [(0, -1, "loner", True, False)]
    for record_id in range(900):
        (team,) = rng.choices(true_teams, weights=list(map(len, true_teams)))
        owner, teammate = rng.sample(team, 2)
        extra_member = rng.choices(
            ["desk", rng.choice(all_people), teammate], [4, 1, 5]
        )[0]
        collaborators = {teammate, extra_member} - {owner}
        rows.append((0, record_id, owner, True, False))
        rows += [(0, record_id, person, False, True) for person in collaborators]
    labels = dict(
        collect_sorted(
            collaboration.detect_teams(make_df(spark, MEMBERSHIP_SCHEMA, rows)),
            "email",
            "team_email",
        )
    )
    for team in true_teams:
        assert [
            person for person in all_people if labels[person] == labels[team[0]]
        ] == team
    assert labels["loner"] == "loner"


def test_community_detection_converges_or_raises(spark):
    rng = random.Random(3)
    pairs = rng.sample(list(combinations(range(150), 2)), 500)
    edges = [(*pair, rng.randint(1, 9)) for pair in pairs]
    schema = "node long, neighbour long, weight int"
    graph = spark.range(150).toDF("node"), make_df(spark, schema, edges)
    labels = dict(collect_sorted(graphs.communities(*graph), "node", "group"))
    weights = np.zeros((150, 150))
    for src, dst, weight in edges:
        weights[src, labels[dst]] += weight
        weights[dst, labels[src]] += weight
    assert all(
        weights[node, label] == weights[node].max() for node, label in labels.items()
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        graphs.communities(*graph, max_passes=1)


def test_converged_nodes_are_not_recomputed(spark, monkeypatch):
    cliques = [
        (n + a, n + b, 1)
        for n in range(10, 410, 4)
        for a, b in combinations(range(4), 2)
    ]
    edges = [*cliques, *((n, n + 1, 9 - n) for n in range(3))]
    schema = "node long, neighbour long, weight int"
    graph = spark.range(410).toDF("node"), make_df(spark, schema, edges)
    vote_counts = []
    original_favourites = graphs._favourites

    def favourites_spy(votes, leaders):
        vote_counts.append(votes.count())
        return original_favourites(votes, leaders)

    monkeypatch.setattr(graphs, "_favourites", favourites_spy)
    labels = dict(collect_sorted(graphs.communities(*graph), "node", "group"))
    expected = [0, 0, 0, 0, *range(4, 10), *(n - (n - 10) % 4 for n in range(10, 410))]
    assert labels == dict(enumerate(expected))
    assert vote_counts[0] == 2 * len(edges) and 0 < max(vote_counts[1:]) <= 6


def test_teams_are_compared_with_their_most_common_unit(spark):
    teams = [(email, "a", 4) for email in "abcd"] + [("e", "e", 1)]
    positions = [(1, "9", "a"), (1, "9", "a"), (1, "2", "b"), (1, "9", "b")]
    positions += [(2, "9", "c"), (1, None, "d")]
    comparison = collaboration.compare_teams_to_units(
        make_df(spark, "email string, team_email string, team_size int", teams),
        make_df(spark, "agency_id int, unit string, email string", positions),
    )
    assert collect_sorted(comparison.drop("team_email", "team_size")) == [
        ("a", 1, "9", 1, "9", 2 / 3, True),
        ("b", 1, "9", 1, "9", 2 / 3, True),
        ("c", 2, "9", 1, "9", 2 / 3, False),
        ("d", None, None, 1, "9", 2 / 3, None),
        ("e", None, None, None, None, None, None),
    ]


def test_sample_teams_recover_held_out_roster_units(spark, sample_dir):
    members = (
        network.collaboration_teams(spark, sample_dir).filter("team_size > 1").collect()
    )
    pairs = list(combinations([row for row in members if row.unit is not None], 2))
    same_team = {n for n, (a, b) in enumerate(pairs) if a.team_email == b.team_email}
    same_unit = {
        n
        for n, (a, b) in enumerate(pairs)
        if (a.agency_id, a.unit) == (b.agency_id, b.unit)
    }
    true_positives = len(same_team & same_unit)
    assert (
        true_positives / len(same_team) > 0.8 and true_positives / len(same_unit) > 0.8
    )
