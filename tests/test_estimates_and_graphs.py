"""Queries without a single reference answer, checked against brute force or their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopflow.plans import accounts, catalog_reports, learning, review_patterns, review_reports
from shopflow.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_reviewers_per_product_within_bounds(spark, folder):
    staged = read_table(spark, folder, "staged_review")
    est = {r.product_id: r.est_reviewers for r in review_reports.approx_reviewers_per_product(staged).collect()}
    exact = {r.product_id: r.n for r in staged.groupBy("product_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - n) / n for p, n in exact.items() if n]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(est[p] == 1 for p, n in exact.items() if n == 1)


def test_heavy_reviewers_meet_both_shares(spark, folder):
    staged = read_table(spark, folder, "staged_review")
    users = [r.user_id for r in staged.select("user_id").collect()]
    n = len(users)
    counts = Counter(users)
    got = {r.user_id: r.est_rows for r in review_patterns.approx_heavy_reviewers(staged).collect()}
    for u, c in counts.items():
        if c >= 0.002 * n:
            assert u in got
        if c < 0.0015 * n:
            assert u not in got
    for u, e in got.items():
        assert abs(e - counts[u]) <= 0.0005 * n


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _shingles(text):
    words = [w for w in text.lower().split() if w]
    return words, {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_against_brute_force(spark, folder):
    staged = read_table(spark, folder, "staged_review")
    latest = {}
    for r in staged.select("review_id", "created_at", "review_content").collect():
        key = (r.created_at is not None, r.created_at, r.review_content)
        if r.review_id not in latest or key > latest[r.review_id][0]:
            latest[r.review_id] = (key, r.review_content)
    docs = {}
    for rid, (_, text) in latest.items():
        words, sh = _shingles(text)
        if len(words) >= 30:
            docs[rid] = sh
    ids = sorted(docs)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            s = _jaccard(docs[a], docs[b])
            if s >= 0.7:
                truth[(a, b)] = s
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in review_patterns.near_duplicate_reviews(staged).collect()}
    for pair, s in got.items():
        assert pair[0] < pair[1]
        assert pair in truth and abs(truth[pair] - s) <= 0.1
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def _components(edges, nodes):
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
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}, groups


def test_co_review_components_against_union_find(spark, folder):
    staged = read_table(spark, folder, "staged_review")
    rows = staged.select("product_id", "user_id").where("product_id is not null and user_id is not null").collect()
    edges = [("0" + r.product_id, "1" + r.user_id) for r in rows]
    nodes = {x for e in edges for x in e}
    label, groups = _components(edges, nodes)
    got = {r.product_id: r for r in review_patterns.co_review_components(staged).collect()}
    products = {n[1:] for n in nodes if n.startswith("0")}
    assert set(got) == products
    for p, r in got.items():
        members = groups[_root_of(label, "0" + p, groups)]
        assert r.component == label["0" + p][1:]
        assert r.n_products == sum(m.startswith("0") for m in members)
        assert r.n_users == sum(m.startswith("1") for m in members)


def _root_of(label, node, groups):
    target = label[node]
    for root, members in groups.items():
        if target in members:
            return root
    raise KeyError(node)


def test_identity_clusters_against_union_find(spark, folder):
    import re
    import unicodedata

    users = read_table(spark, folder, "site_user")
    rows = users.select("user_id", "email", "phone").collect()

    def norm(e):
        if e is None:
            return None
        d = unicodedata.normalize("NFD", e.strip(" ").lower())
        return "".join(ch for ch in d if not unicodedata.combining(ch))

    def digits(p):
        if p is None:
            return None
        d = re.sub(r"[^0-9]", "", p)
        return d if len(d) >= 7 else None

    edges = []
    for key in [lambda r: norm(r.email), lambda r: digits(r.phone)]:
        by = defaultdict(list)
        for r in rows:
            k = key(r)
            if k is not None:
                by[k].append(r.user_id)
        for ids in by.values():
            edges += [(ids[0], x) for x in ids[1:]]
    label, groups = _components(edges, {r.user_id for r in rows})
    size = {n: len(g) for g in groups.values() for n in g}
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in accounts.user_identity_clusters(users).collect()}
    assert got == {n: (label[n], size[n]) for n in label}


def test_subtree_counts_against_brute_force(spark, folder):
    cats = read_table(spark, folder, "product_category")
    products = read_table(spark, folder, "product")
    parent = {}
    for r in cats.collect():
        parent.setdefault(r.category_id, r.parent_category_id)
        if r.parent_category_id is not None and (parent[r.category_id] is None or r.parent_category_id < parent[r.category_id]):
            parent[r.category_id] = r.parent_category_id
    direct = Counter(r.category_id for r in products.collect() if r.category_id in parent)
    subtree = Counter()
    for node, n in direct.items():
        seen, cur = set(), node
        while cur is not None and cur in parent and cur not in seen:
            seen.add(cur)
            subtree[cur] += n
            cur = parent[cur]
    got = {r.category_id: (r.n_direct, r.n_subtree) for r in catalog_reports.category_subtree_counts(cats, products).collect()}
    assert got == {c: (direct.get(c, 0), subtree.get(c, 0)) for c in parent}


def test_price_quartiles_rank_error(spark, folder):
    items = read_table(spark, folder, "product_item")
    products = read_table(spark, folder, "product")
    cat = {}
    for r in products.collect():
        cat.setdefault(r.product_id, r.category_id)
    prices = defaultdict(list)
    for r in items.collect():
        c = cat.get(r.product_id)
        if c is not None and r.unit_price is not None:
            prices[c].append(r.unit_price)
    got = {r.category_id: r for r in catalog_reports.approx_price_quartiles(items, products).collect()}
    assert set(got) == set(prices)
    for c, vals in prices.items():
        vals.sort()
        n = len(vals)
        row = got[c]
        assert row.n_items == n
        for p, q in [(0.25, row.q1), (0.5, row.q2), (0.75, row.q3)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_classifier_held_out_accuracy(spark, folder):
    products = read_table(spark, folder, "product")
    cats = read_table(spark, folder, "product_category")
    pred = learning.category_classifier(products, cats)
    labeled = learning.labeled_products(products, cats).where(F.col("department").isNotNull())
    n_train = labeled.where(F.col("product_id") % 5 != 0).count()
    held = pred.join(labeled.where(F.col("product_id") % 5 == 0), "product_id")
    acc = held.agg(F.avg((F.col("predicted_department") == F.col("department")).cast("double"))).first()[0]
    assert acc >= (0.85 if n_train >= 1000 else 0.6)
    assert pred.count() == products.count()
    assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0


def test_recommendations_are_unreviewed_products(spark, data_root):
    staged = read_table(spark, f"{data_root}/sf0.01", "staged_review")
    recs = learning.review_recommendations(staged, k=5)
    seen = staged.select("user_id", "product_id").distinct()
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    per_user = {r.user_id: r["count"] for r in recs.groupBy("user_id").count().collect()}
    n_products = staged.select("product_id").distinct().count()
    reviewed = {r.user_id: r.n for r in seen.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    # every reviewer gets k unreviewed products whenever the catalog has that many
    assert all(per_user.get(u, 0) == min(5, n_products - n) for u, n in reviewed.items())
    ranks = recs.groupBy("user_id").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")).collect()
    assert all(r.lo == 1 and r.hi == per_user[r.user_id] for r in ranks)


def test_heavy_reviewers_with_one_reviewer_holding_a_third(spark):
    # made-up reviewer ids: one writes a third of all rows, the rest are spread thin
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("U"), (F.col("id") % 997).cast("string")))
        .alias("user_id")
    ).repartition(7)
    got = {r.user_id: r.est_rows for r in review_patterns.approx_heavy_reviewers(rows).collect()}
    exact = {r.user_id: r["count"] for r in rows.groupBy("user_id").count().collect()}
    n = 30000
    assert abs(got["HOT"] - exact["HOT"]) <= 0.0005 * n
    for u, c in exact.items():
        if c >= 0.002 * n:
            assert u in got
        if c < 0.0015 * n:
            assert u not in got
