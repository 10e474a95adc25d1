"""Test edit-distance matching against a brute-force baseline. The misspelt names are synthetic."""

import random
import unicodedata
from collections import Counter

import pytest

from stafftally.operators.similarity import generate_candidate_pairs, find_fuzzy_matches
from stafftally.plans import audits
from tests.comparing import sort_rows, collect_sorted
from tests.tables import EMOJI, make_edge_case_tables, make_df, write_tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def add_typos(text: str, alphabet: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("lengths", [(0, 1, 2, 3, 5, 9), (45, 46, 47, 48, 49, 50, 80)])
def test_fuzzy_matches_equal_brute_force(spark, lengths):
    rng, alphabet = random.Random(3), f"aé{EMOJI}"
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    probes, targets = (
        {
            *originals,
            *(add_typos(original, alphabet, rng) for original in originals * copies),
        }
        for copies in (16, 4)
    )
    distances = ((p, t, edit_distance(p, t)) for p in probes for t in targets)
    matches = find_fuzzy_matches(
        make_df(spark, "probe string", zip(probes)),
        make_df(spark, "target string", zip(targets)),
    )
    assert set(collect_sorted(matches)) == {pair for pair in distances if pair[2] <= 2}


def test_fuzzy_matches_equal_brute_force_with_long_common_substrings(spark):
    rng = random.Random(4)
    original = "".join(rng.choices("abcdef", k=56))
    probes, targets = (
        {add_typos(add_typos(original, "xy", rng), "xy", rng) for _ in range(count)}
        for count in (40, 120)
    )
    distances = ((p, t, edit_distance(p, t)) for p in probes for t in targets)
    matches = find_fuzzy_matches(
        make_df(spark, "probe string", zip(probes)),
        make_df(spark, "target string", zip(targets)),
    )
    assert set(collect_sorted(matches.distinct())) == {
        pair for pair in distances if pair[2] <= 2
    }


def test_long_shared_email_domain_avoids_all_pairs_comparison(spark):
    domain = "'@extension.university-of-somewhere.example'"
    address = f"concat(left(md5(string(id)), 10), {domain})"
    targets = spark.range(20_000).selectExpr(f"{address} AS target")
    probes = targets.selectExpr("overlay(target, 'x', 4, 1) AS probe")
    pairs = generate_candidate_pairs(probes, targets).groupBy("probe", "target").count()
    is_match = "probe = overlay(target, 'x', 4, 1)"
    stats = pairs.selectExpr(f"count_if({is_match})", "count(*)", "sum(count)")
    num_matches, num_pairs, num_rows = stats.first()
    assert (
        num_matches == 20_000
        and num_pairs < 2 * num_matches
        and num_rows < num_matches**2 / 100
    )


def test_suggestions_are_the_nearest_active_names(spark, awkward_dir):
    def normalize(name):
        return unicodedata.normalize("NFC", name).lower().strip()

    tables = make_edge_case_tables()
    known_names = {row[0] for row in tables["user_accounts"]} | {None}
    active_names = {row[0] for row in tables["user_accounts"] if row[2] == 1} - {None}
    expected = []
    for name, count in Counter(
        row[2] for row in tables["record_collaborators"]
    ).items():
        if name not in known_names:
            distance, best = min(
                (edit_distance(normalize(name), normalize(other)), other)
                for other in active_names
            )
            expected.append(
                (name, count, *((best, distance) if distance <= 2 else (None, None)))
            )
    assert collect_sorted(
        audits.collaborator_name_suggestions(spark, awkward_dir)
    ) == sort_rows(expected)


def test_misspelt_staff_emails_match_nearest_off_roster_account(spark, tmp_path):
    emails = [
        "ana@e.org",
        "anna@e.org",
        "Bo.Bell@e.org",
        "bo.bel@e.og",
        "cyrus@e.org",
        " ",
        None,
    ]
    accounts = [("ana@e.org", 1), ("bo.bell@e.org", 1), ("cyrus1@e.org", 0), (None, 1)]
    input_dir = write_tables(
        tmp_path,
        person_roster=[(1, "L", "F", email) for email in emails * 2],
        user_accounts=[("N", *account) for account in accounts * 2],
    )
    assert collect_sorted(audits.roster_email_suggestions(spark, input_dir)) == [
        (1, "Bo.Bell@e.org", "bo.bell@e.org", 0),
        (1, "anna@e.org", None, None),
        (1, "bo.bel@e.og", "bo.bell@e.org", 2),
        (1, "cyrus@e.org", None, None),
    ]
