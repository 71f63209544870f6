"""Tests for probabilistic record linkage. All people, addresses and numbers are synthetic."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators import linkage
from starloom.plans.matching.contacts import (
    PERSON_OF_CONTACT,
    probabilistic_contact_linkage,
)
from starloom.scratch import materialize
from starloom.sources.extracts import Extracts
from tests.support import create_df, collect_sorted, write_extracts

FIELDS = [
    linkage.ComparisonField(("coarse", "fine")),
    linkage.ComparisonField(("place",), of_place=True),
]
RECORD_SCHEMA = "id int, coarse string, fine string, place string"
RECORDS = [(i, *random.Random(i).choices([None, "", "a", "b"], k=3)) for i in range(60)]


def comparison_pattern(left, right):
    coarse_match, fine_match, place_match = (
        a is not None and a == b for a, b in zip(left[1:], right[1:])
    )
    return coarse_match + (coarse_match and fine_match), int(place_match)


def pairs_with_same_label(labelled_ids):
    return {
        (a, b)
        for (a, label_a), (b, label_b) in combinations(sorted(labelled_ids), 2)
        if label_a == label_b
    }


def test_pattern_counts_match_naive_pairwise_comparison(spark):
    counts = linkage.count_patterns(create_df(spark, RECORD_SCHEMA, RECORDS), FIELDS)
    assert dict(np.ndenumerate(counts)) == Counter(
        comparison_pattern(*pair) for pair in combinations(RECORDS, 2)
    )


def test_identifiers_link_exactly_the_pairs_satisfying_a_match_pattern(spark):
    pattern_indices = F.lit(
        [list(np.ndindex(3, 2)).index(pattern) for pattern in [(2, 0), (1, 1)]]
    )
    identifiers_df = linkage.build_pattern_identifiers(
        create_df(spark, RECORD_SCHEMA, RECORDS), "id", FIELDS, pattern_indices
    )
    expected = {
        (a[0], b[0])
        for a, b in combinations(RECORDS, 2)
        if comparison_pattern(a, b) in {(2, 0), (2, 1), (1, 1)}
    }
    assert pairs_with_same_label(identifiers_df.collect()) == expected


def test_selects_minimal_patterns_whose_stronger_patterns_also_meet_threshold():
    probabilities = np.array([[[0.0, 0.95], [0.1, 0.5], [0.92, 0.99]], np.ones((3, 2))])
    assert np.argwhere(linkage.select_match_patterns(probabilities, 0.9)).tolist() == [
        [0, 2, 0],
        [1, 0, 1],
        [1, 1, 0],
    ]


def test_value_frequencies_count_distinct_entities_not_duplicates(spark):
    distinct_rows = [(i, str(i), str(i), "head office") for i in range(100)]
    duplicate_rows = [(i, "a", "a", "shop") for i in range(100, 200)]
    frequencies_df = linkage.with_value_frequencies(
        create_df(spark, RECORD_SCHEMA, distinct_rows + duplicate_rows),
        "id",
        FIELDS,
        ["fine"],
    )
    assert collect_sorted(frequencies_df.drop("id").distinct()) == [
        (None, None, "head office", [1, 1, 100]),
        ("a", "a", "shop", [1, 1, 1]),
    ]


@pytest.mark.parametrize("contacts, sharing", [(1000, 60), (100_000, 4000)])
def test_shared_email_causes_no_false_matches_at_small_or_large_scale(
    spark, contacts, sharing
):
    duplicate_count = contacts // 10
    people_df = spark.range(contacts + duplicate_count).selectExpr(
        "id", f"id % {contacts} AS person"
    )
    records_df = people_df.selectExpr(
        "id",
        f"if(id >= {contacts} AND id % 2 = 0, NULL, concat('first ', person)) AS first",
        "concat('last ', hash(person) % 200) AS last",
        f"if(person >= {contacts - sharing}, 'orders@shop.example', concat(person, '@shop.example')) AS mail",
    )
    columns = ["first", "last", "mail"]
    fields = [linkage.ComparisonField((column,)) for column in columns]
    frequencies_df = materialize(
        linkage.with_value_frequencies(records_df, "id", fields, columns)
    )
    identifiers_df = linkage.build_match_identifiers(
        frequencies_df, "id", fields, contacts, 0.9
    )
    groups_df = identifiers_df.groupBy("identifier").agg(
        F.min("id"), F.max("id"), F.count("*").alias("size")
    )
    matches = collect_sorted(groups_df.filter("size > 1").drop("identifier").distinct())
    assert set(matches) <= {
        (person, contacts + person, 2) for person in range(duplicate_count)
    }
    assert len(matches) >= 0.97 * duplicate_count


def test_merges_duplicate_contacts_but_not_colleagues(spark, tmp_path, warehouse):
    rng = random.Random(8)

    def make_name():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeo") for _ in range(3)
        ).title()

    def make_workplace(site):
        return {
            "retailer_site_code": site,
            "fax": f"+00 555 {site}",
            "extension": str(rng.randrange(500)),
        }

    people = [
        {
            "first_name": make_name(),
            "last_name": make_name(),
            "e_mail": f"p{i}@shop.example",
            **make_workplace(i // 4),
        }
        for i in range(600)
    ]
    perturbations = [
        lambda person: {
            "e_mail": "N/A",
            "last_name": f" {person['last_name'].upper()}",
        },
        lambda person: {"e_mail": None, "first_name": person["first_name"][:-1] + "i"},
        lambda person: {"last_name": make_name(), "fax": None},
        lambda person: make_workplace(rng.randrange(150)),
    ]
    later_extract = {"extracted_at": datetime(2024, 1, 1)}
    duplicates = [
        person | perturbations[i % 4](person) | later_extract
        for i, person in enumerate(people[:120])
    ]
    for person in people[200::10]:
        person["e_mail"] = "orders@shop.example"
    for person in people[301::3]:
        person.update(first_name="Unknown", last_name="Buyer")
    contacts = [
        {"retailer_contact_code": code, **row}
        for code, row in enumerate(people + duplicates)
    ]

    extracts_dir = write_extracts(tmp_path / "extracts", retailer_contact=contacts)
    persons_df = probabilistic_contact_linkage(spark, extracts_dir, warehouse.root)
    predicted_pairs = pairs_with_same_label(warehouse.read(PERSON_OF_CONTACT).collect())
    true_pairs = {(i, 600 + i) for i in range(120)}
    assert len(predicted_pairs & true_pairs) >= 0.97 * max(
        len(true_pairs), len(predicted_pairs)
    )
    merged = persons_df.filter("person_code = 0").first()
    assert (merged.record_count, merged.last_name, merged.e_mail) == (
        2,
        duplicates[0]["last_name"],
        "p0@shop.example",
    )


def test_every_contact_maps_to_exactly_one_person(spark, any_extracts):
    persons = probabilistic_contact_linkage(spark, any_extracts).collect()
    assert len({person.person_code for person in persons}) == len(persons)
    contacts_df = Extracts(spark, any_extracts).current("retailer_contact")
    assert sum(person.record_count for person in persons) == contacts_df.count()
