"""Surrogate keys under repartitioning, approximate aggregates against exact
answers, and identity grouping against a brute-force union-find."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from souqstar.operators.components import connected_components
from souqstar.operators.keys import with_dense_key
from souqstar.plans import approximate
from souqstar.plans.sales import sales_lines
from souqstar.functions.money import line_revenue
from souqstar.operators.versions import current_lines
from souqstar.sources.tables import SourceTables


def test_dense_keys_independent_of_partitioning(spark):
    ids = [f"X{n:05d}" for n in random.Random(7).sample(range(100000), 2000)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    expected = {k: n + 1 for n, k in enumerate(sorted(ids))}
    for parts in (1, 3, 17):
        keyed = with_dense_key(df.repartition(parts), "id", "k", num_partitions=parts + 2)
        assert {r.id: r.k for r in keyed.collect()} == expected


def test_dense_keys_empty(spark):
    df = spark.createDataFrame([], "id string")
    assert with_dense_key(df, "id", "k").count() == 0


def test_monthly_buyers_within_five_percent(spark, sf_mid):
    t = SourceTables(spark, sf_mid)
    approx = {r.month: r.buyers for r in approximate.approx_monthly_buyers(t.order_headers, t.order_items).collect()}
    lines = sales_lines(t.order_headers, t.order_items, ("customer_id", "order_date"))
    exact = {
        r.month: r.n
        for r in lines.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_order_value_quantiles_rank_error(spark, sf_mid):
    t = SourceTables(spark, sf_mid)
    got = {r.channel: r for r in approximate.approx_order_value_quantiles(t.order_headers, t.order_items).collect()}
    per_order = (
        sales_lines(t.order_headers, t.order_items, ("channel",))
        .groupBy("order_id", "channel")
        .agg(F.sum(line_revenue()).alias("v"))
        .collect()
    )
    by_channel = {}
    for r in per_order:
        by_channel.setdefault(r.channel, []).append(r.v)
    for channel, values in by_channel.items():
        values.sort()
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = getattr(got[channel], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (channel, name)


def test_top_products_cover_heavy_hitters(spark, sf_mid):
    # At most 100 products can each hold more than 1% of the lines, so a list
    # of 100 must contain every one of them.
    t = SourceTables(spark, sf_mid)
    assert approximate.approx_top_products(t.order_items).count() == 20
    top = {r.product_id: r.lines_estimate for r in approximate.approx_top_products(t.order_items, 100).collect()}
    counts = current_lines(t.order_items).groupBy("product_id").count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] > 0.01 * total:
            assert r.product_id in top
            assert abs(top[r.product_id] - r["count"]) <= 0.001 * total


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"C{i:04d}" for i in range(300)]
    links = []
    # A long chain, a hot link shared by a third of the nodes, and random pairs.
    for i in range(0, 60):
        links += [(nodes[i], f"chain{i}"), (nodes[i + 1], f"chain{i}")]
    links += [(n, "hot") for n in nodes[100:200]]
    for k in range(40):
        a, b = rng.sample(nodes, 2)
        links += [(a, f"r{k}"), (b, f"r{k}")]
    ents = spark.createDataFrame([(n,) for n in nodes], "id string")
    lk = spark.createDataFrame(links, "id string, link string")
    got = {r.id: r.component for r in connected_components(ents, lk, "id", "link").collect()}
    by_link = {}
    for n, link in links:
        by_link.setdefault(link, []).append(n)
    edges = [(ns[0], x) for ns in by_link.values() for x in ns[1:]]
    assert got == _union_find(edges, nodes)


def test_identity_groups_normalise_contacts(spark, tmp_path):
    # Made-up customers: C2 shares C1's email in other case with a blank,
    # C3 shares C2's phone written in international form.
    rows = [
        ("C1", "a@example.com", "01000000001"),
        ("C2", " A@Example.com", "01000000002"),
        ("C3", "c@example.com", "+20 100 000 0002"),
        ("C4", "d@example.com", "01000000004"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in approximate.customer_identity_groups(df).collect()}
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1)}
