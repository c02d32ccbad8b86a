"""Test connected components and vacancy and employer clustering against pure Python references."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from os.path import commonprefix
from random import Random

import pytest

from jobtide.operators import employers
from jobtide.operators.components import connected_components
from jobtide.operators.vacancies import vacancy_clusters
from jobtide.queries import vacancies as queries
from jobtide.queries.reports import TOP_COMPANIES_SQL
from tests.support import (
    assert_rows,
    make_jobs_df,
    read_rows,
    run_sql,
    collect_sorted_rows,
    write_tables,
)


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        larger, smaller = sorted(
            (component_by_node[a], component_by_node[b]), key=len, reverse=True
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in component_by_node.values()}


def is_within_one_edit(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(800)),
        *((1_000, leaf) for leaf in range(1_001, 1_600)),
        *(tuple(rng.sample(range(2_000, 2_700), 2)) for _ in range(400)),
    ]
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame([*edges, *edges[:50], (7, 7)], "a long, b long")
    rows = connected_components(edges_df).collect()
    for row in rows:
        nodes_by_component[row.component].add(row.node)
    nodes = {node for edge in edges for node in edge}
    assert len(rows) == len(nodes)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(nodes, edges)


def test_vacancy_clusters(spark, data_dir):
    rows = read_rows(data_dir, "job_history")
    ids_by_match_key = defaultdict(list)
    for row in rows:
        if (row["url"] or "").startswith("http"):
            ids_by_match_key[re.split("[?#]", row["url"])[0]].append(row["id"])
        if row["title"] and row["company"] and row["company"] != "Not Specified":
            ids_by_match_key[row["title"], row["company"]].append(row["id"])
    edges = (edge for ids in ids_by_match_key.values() for edge in pairwise(ids))
    expected = [
        {"id": id_, "cluster_id": min(cluster), "cluster_rows": len(cluster)}
        for cluster in find_connected_components([row["id"] for row in rows], edges)
        for id_ in cluster
    ]
    assert_rows(queries.vacancy_clusters(spark, data_dir), expected)


def test_composite_keys_containing_delimiter_do_not_collide(spark):
    jobs_df = make_jobs_df(
        spark, {"title": "a:b", "company": "c"}, {"title": "a", "company": "b:c"}
    )
    assert collect_sorted_rows(vacancy_clusters(jobs_df)) == [(1, 1, 1), (2, 2, 1)]


def test_employer_name_clusters(spark, data_dir):
    companies = (row["company"] for row in read_rows(data_dir, "job_history"))
    listing_counts = Counter(company for company in companies if company is not None)
    normalized_names = {}
    for name in listing_counts:
        words = re.findall(r"[^\W_]+", name.lower())
        has_suffix = words and words[-1] in ("ltd", "limited", "plc", "dac")
        normalized_names[name] = "".join(words[:-1] if has_suffix else words)
    edges = [
        (name_a, name_b)
        for (name_a, a), (name_b, b) in combinations(normalized_names.items(), 2)
        if (a and a == b) or (min(len(a), len(b)) >= 8 and is_within_one_edit(a, b))
    ]
    expected = [
        {
            "company": name,
            "canonical_company": min(
                cluster, key=lambda member: (-listing_counts[member], member)
            ),
            "listings": listing_counts[name],
            "cluster_listings": sum(listing_counts[member] for member in cluster),
        }
        for cluster in find_connected_components(listing_counts, edges)
        for name in cluster
    ]
    assert_rows(queries.employer_name_clusters(spark, data_dir), expected)


def test_merged_top_companies_matches_ranking_by_canonical_name(
    spark, data_dir, tmp_path
):
    clusters_df = queries.employer_name_clusters(spark, data_dir)
    canonical_names = dict(
        collect_sorted_rows(clusters_df, "company", "canonical_company")
    )
    rows = read_rows(data_dir, "job_history")
    canonical_rows = [
        row | {"company": canonical_names.get(row["company"])} for row in rows
    ]
    expected = run_sql(
        write_tables(tmp_path, job_history=canonical_rows), TOP_COMPANIES_SQL
    )
    assert_rows(queries.merged_top_companies(spark, data_dir), expected)


@pytest.mark.parametrize(
    "one, other, linked",
    [
        ("Abcdefgh", "Abcdefgx Ltd", True),
        ("Abcdefgh", "Xabcdefgh", True),
        ("Abcdefgh", "Abcdefg", False),
        ("Abcdefgh", "Abcdefhg", False),
        ("Abcdefgh", "Bcdefghx", False),
        ("𝐀bcdefgh", "𝐁bcdefgh", True),
        ("Pontidac", "Ponti", False),
        ("xy" * 200, "xy" * 100 + "z" + "xy" * 100, True),
    ],
    ids=[
        "replaced",
        "inserted",
        "short",
        "swapped",
        "shifted",
        "astral",
        "no suffix",
        "long",
    ],
)
def test_employer_name_fuzzy_matching(spark, one, other, linked):
    jobs_df = make_jobs_df(spark, {"company": one}, {"company": other})
    clusters_df = employers.cluster_employer_names(jobs_df)
    assert (
        collect_sorted_rows(clusters_df, "cluster_listings")
        == [(2 if linked else 1,)] * 2
    )
