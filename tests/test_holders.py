"""All names and addresses in these tests are fictitious."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from swipehouse.analytics import holders, queries
from tests.compare import assert_frames_equal, run_duckdb_query, rows_of
from tests.made_up import card, make_df, make_transaction

HOME = "12 Véry Test Road, Testville, 00123"
NEW_HOME = "7 Other Lane, Newtest, 00999"

# Records for each person: (card number, cardholder name, billing address, column overrides).
HOLDER_CASES = {
    "respelled, moved and reissued": [
        (1, "Zoë O'Test", HOME, {}),
        (2, "O'TEST, Zoe", "12 VERY TEST RD. TESTVILLE 00123", {}),
        (
            3,
            "Dr Zoë O'Test",
            "12 Vrey Test Road, Testville, 00123, care of the porter",
            {},
        ),
        (4, "Zoë O'Test", "12 Very Test Road", {}),
        (4, "Zoë O'Test", NEW_HOME, {}),
        (5, "Zoë O'Test", NEW_HOME, {}),
        (6, "Zoë Newname", None, {"card_id": "card-5"}),
        (7, "Zoë O'Test", None, {"shipping_address": NEW_HOME}),
    ],
    "namesake down the road": [
        (8, "Zoë O'Test", "14 Véry Test Road, Testville, 00123", {})
    ],
    "namesake defrauded to that address": [
        (9, "Zoë O'Test", None, {"shipping_address": HOME, "fraud_flag": True})
    ],
    "housemate whose card was once borrowed": [
        *[(10, "Sam Test", HOME, {})] * 2,
        (10, "Zoë O'Test", HOME, {}),
    ],
    "same name but junior": [(11, "Sam Test Jr.", HOME, {})],
    "another script": [(12, "テスト 太郎", HOME, {}), (13, "太郎 テスト", HOME, {})],
    "nameless": [(14, "", HOME, {})],
    "also nameless": [(15, "?", HOME, {})],
    "placeholder address": [(16, "Al Test", "n/a", {})],
    "same placeholder": [(17, "Al Test", "n/a", {})],
    "flat in one house": [(18, "Bo Test", "Flat 2, 5 Test Row, Testville", {})],
    "same flat number elsewhere": [(19, "Bo Test", "Flat 2, 9 Far Way, Newtest", {})],
    "same numbers": [(20, "Cy Test", "12 Oak Road, Testville, 00123", {})],
    "same numbers in another street": [
        (21, "Cy Test", "12 Elm Street, Testville, 00123", {})
    ],
    "flat and house": [(22, "Di Test", "Flat 3, 12 Oak Road, Leeds", {})],
    "those numbers swapped": [(23, "Di Test", "Flat 12, 3 Elm Street, York", {})],
    "common street": [(24, "Ed Test", "1 Main Street, Springfield, 11111", {})],
    "that street in another town": [
        (25, "Ed Test", "1 Main Street, Shelbyville, 99999", {})
    ],
    "that street in either town": [(26, "Ed Test", "1 Main Street", {})],
    "short address": [
        (27, "Fy Test", "Hauptstraße 5", {}),
        (28, "Fy Test", "Hauptstraße 5", {}),
    ],
    "house without a number": [
        (31, "Hy Test", "Rose Cottage", {}),
        (32, "Hy Test", "ROSE COTTAGE", {}),
    ],
    "address without spaces": [
        (number, "Gu Test", "東京都千代田区千代田1番", {}) for number in (33, 34)
    ],
}


def test_cards_are_grouped_by_person(spark, at_scale):
    records = [
        record for person_records in HOLDER_CASES.values() for record in person_records
    ]
    rows = [
        make_transaction(
            index,
            card_number=card(number),
            card_id=f"card-{number}",
            card_holder_name=name,
            billing_address=address,
        )
        | overrides
        for index, (number, name, address, overrides) in enumerate(records)
    ]
    cards_by_holder = defaultdict(set)
    for number, holder_id, _, card_count in rows_of(
        holders.resolve_holders(make_df(spark, rows))
    ):
        cards_by_holder[holder_id, card_count].add(int(number))
    assert list(cards_by_holder.values()) == [
        {record[0] for record in person_records}
        for person_records in HOLDER_CASES.values()
    ]
    assert all(
        len(cards) == card_count for (_, card_count), cards in cards_by_holder.items()
    )


def test_precision_and_recall_with_shared_names_address_changes_and_spelling_variants(
    spark,
):
    rng = random.Random(3)
    streets = [
        f"{tree} {suffix}"
        for tree in "Alder Birch Cedar Maple Willow".split()
        for suffix in ("Road", "Street")
    ]

    def generate_address() -> tuple:
        town = rng.randrange(4)
        return (
            rng.randint(1, 30),
            rng.choice(streets),
            ("Aston", "Brook", "Colby", "Derwent")[town],
            10_000 + town,
        )

    def format_noisy_address(number: int, street: str, town: str, postcode: int) -> str:
        street = rng.choice(
            [
                street,
                street.replace("Road", "Rd.").replace("Street", "St"),
                street[0] + street[2:],
            ]
        )
        locality_variants = [
            f" {town.upper()} {postcode}",
            f", {town}",
            f", {postcode}",
        ]
        locality = rng.choice([f", {town}, {postcode}"] * 8 + locality_variants)
        return f"{rng.choice(['', '', 'Flat 1, '])}{number} {street}{locality}"

    true_ids, rows = [], []
    for person in range(300):
        name = f"Holder {'ABCDEFGHIJKLMNOPQRST'[person % 20]}"
        addresses = [generate_address(), generate_address()]
        for card_addresses in (addresses, addresses[:1], addresses[1:]):
            card_fields = {
                "card_number": card(len(true_ids)),
                "card_id": f"card-{len(true_ids)}",
                "card_holder_name": name,
            }
            rows += [
                make_transaction(
                    None, billing_address=format_noisy_address(*address), **card_fields
                )
                for address in card_addresses
            ]
            true_ids.append(person)
    predicted_ids = [
        holder_id
        for _, holder_id, *_ in rows_of(holders.resolve_holders(make_df(spark, rows)))
    ]

    def count_pairs(labels) -> int:
        return sum(size * (size - 1) for size in Counter(labels).values())

    true_positives = count_pairs(zip(true_ids, predicted_ids, strict=True))
    assert (
        true_positives / count_pairs(predicted_ids) > 0.9
        and true_positives / count_pairs(true_ids) > 0.95
    )


@pytest.fixture(scope="module")
def resolved(spark, sample_dir):
    return queries.holder_resolution(spark, sample_dir).toArrow()


def test_every_card_is_resolved_and_exact_matches_share_a_holder(sample_dir, resolved):
    cards = run_duckdb_query(
        sample_dir, "SELECT DISTINCT card_number FROM card_transactions"
    )
    assert_frames_equal(resolved.select(["card_number"]), cards)
    split_matches_sql = """
        SELECT 1 FROM card_transactions JOIN resolved USING (card_number) WHERE billing_address IS NOT NULL
        GROUP BY GROUPING SETS ((card_id), (card_holder_name, billing_address)) HAVING count(DISTINCT holder_id) > 1"""
    assert (
        run_duckdb_query(sample_dir, split_matches_sql, resolved=resolved).num_rows == 0
    )


def test_holder_usage_aggregates_across_cards(spark, sample_dir, resolved):
    expected_sql = """
        SELECT strftime(transaction_date, '%Y-%m') AS month, holder_id, holder_name,
               count(DISTINCT card_number) AS card_count, sum(transaction_amount) AS total_spent,
               count(*) AS transaction_count, avg(transaction_amount) AS avg_transaction_amount
        FROM card_transactions JOIN resolved USING (card_number) GROUP BY ALL"""
    assert_frames_equal(
        queries.resolved_holder_usage(spark, sample_dir),
        run_duckdb_query(sample_dir, expected_sql, resolved=resolved),
    )
