"""Test identity resolution and spelling clustering against brute-force references."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from os.path import commonprefix
from random import Random

from formhouse.models.spellings import cluster_spellings
from formhouse.operators.components import connected_components
from formhouse.queries import models, sql
from tests.support import make_dataframe, run_sql, read_stored_responses


def groups_of(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            (component_by_node[left], component_by_node[right]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def within_one_edit(first, second):
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def brute_force_clusters(values):
    counts = Counter(value for value in values if value is not None)
    pairs = combinations([value for value in counts if len(value) >= 8], 2)
    edges = [(a, b) for a, b in pairs if within_one_edit(a.lower(), b.lower())]
    for members in groups_of(counts, edges):
        canonical = min(members, key=lambda value: (-counts[value], value))
        for value in members:
            yield value, counts[value], canonical, len(members), sum(
                map(counts.get, members)
            )


def test_graph_contraction_alone_resolves_long_chains_and_hubs(spark):
    edges = [
        *pairwise(range(300)),
        *[(1_000, n) for n in range(1_001, 1_200)],
        (2_000, 2_000),
    ]
    edges_df = make_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, small_remainder=0).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(300)],
        [*range(1_000, 1_200)],
        [2_000],
    ]


def test_identity_resolution_links_rows_by_email_and_student_id(spark, data_dir):
    edges = []
    for row in run_sql(data_dir, sql.build_query_sql("harmonize_headers")).to_pylist():
        row_node = ("row", row["sheet_id"], row["row_no"])
        email = row["email"].strip(" ").lower()
        student_id = row["npm"].strip(" ")
        if re.fullmatch("[^@]+@[^@]+", email):
            edges.append((row_node, ("address", email)))
        if re.fullmatch("[0-9]{6,}", student_id):
            edges.append((row_node, ("number", student_id)))
    expected = []
    for component in groups_of({node for edge in edges for node in edge}, edges):
        type_counts = Counter(node[0] for node in component)
        row_keys = sorted(node[1:] for node in component if node[0] == "row")
        counts = type_counts["row"], type_counts["address"], type_counts["number"]
        expected += [(*row_key, *row_keys[0], *counts) for row_key in row_keys]

    assert sorted(models.respondent_identities(spark, data_dir).collect()) == sorted(
        expected
    )


def test_institution_clusters_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        row["instansi"] for row in read_stored_responses(data_dir)
    )
    clusters = models.institution_spelling_clusters(spark, data_dir)
    assert sorted(clusters.collect()) == sorted(expected)


def test_clusters_very_long_values(spark):
    long_value = "".join(Random(5).choices("abé", k=100_000))
    values = [
        long_value,
        long_value[:70_000] + long_value[70_001:],
        "x" + long_value[1:-1] + "x",
    ]
    clusters = cluster_spellings(
        make_dataframe(spark, zip(values), {"name": "string"}), "name"
    )
    assert sorted(row.spellings for row in clusters.collect()) == [1, 2, 2]


def test_clusters_match_brute_force_with_many_similar_spellings(spark):
    random = Random(3)
    values = [
        "".join(random.choices("aAb🎉", k=random.randint(7, 9))) for _ in range(900)
    ]
    clusters = cluster_spellings(
        make_dataframe(spark, zip(values), {"name": "string"}), "name"
    )
    assert sorted(clusters.collect()) == sorted(brute_force_clusters(values))
