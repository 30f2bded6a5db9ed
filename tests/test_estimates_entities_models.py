"""Checks for queries without an exact SQL statement: tolerance, brute force, held-out accuracy."""

import collections

import pytest
from pyspark.sql import functions as F

from homescope import jobs
from homescope.functions.keys import address_key, zip5
from homescope.plans import models as M
from homescope.plans.entities import listing_entity_resolution
from homescope.sources.tables import Tables

FOLDERS = ["sf_mid", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_listing_estimates_within_five_percent(spark, request, folder):
    src = request.getfixturevalue(folder)
    est = {r.zipcode: r.listings for r in jobs.approx_distinct_listings_per_zip(spark, src).collect()}
    lst = Tables(spark, src)["listing"]
    exact = {r.z: r.n for r in lst.select(zip5("zipcode").alias("z"), "listing_id")
             .where("z IS NOT NULL").groupBy("z").agg(F.count_distinct("listing_id").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    for z, n in exact.items():
        assert abs(est[z] - n) <= 0.05 * n, (z, est[z], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quartiles_within_rank_tolerance(spark, request, folder):
    src = request.getfixturevalue(folder)
    t = Tables(spark, src)
    got = {r.cbsa: (r.q25, r.q50, r.q75) for r in jobs.approx_metro_price_quantiles(spark, src).collect()}
    metros = t["census_final"].select("zipcode", "cbsa").distinct()
    prices = collections.defaultdict(list)
    for r in t["zipcode_level_listing_detail"].join(metros, "zipcode").where("price IS NOT NULL").collect():
        prices[r.cbsa].append(r.price)
    assert got.keys() == prices.keys()
    for cbsa, vals in prices.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.25, 0.5, 0.75), got[cbsa]):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cbsa, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_counts_match_exact_top_twenty(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = {r.category: r.mentions for r in jobs.approx_category_counts(spark, src).collect()}
    biz = Tables(spark, src)["yelp_zc"].distinct().collect()
    counts = collections.Counter()
    for b in biz:
        if b.term is None or b.term.strip().lower() not in ("food", "fun") or b.categories is None:
            continue
        counts.update({c.strip() for c in b.categories.split(",") if c.strip()})
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[len(got) - 1]
    for name, n in got.items():
        assert abs(n - counts[name]) <= 0.001 * total
    for name, n in counts.items():
        if name not in got:
            assert n <= twentieth + 0.002 * total


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for lid, key in rows:
        parent.setdefault(lid, lid)
        if key is None:
            continue
        if key in by_key:
            a, b = find(lid), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = lid
    groups = collections.defaultdict(list)
    for lid in parent:
        groups[find(lid)].append(lid)
    return {lid: (min(g), len(g)) for g in groups.values() for lid in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_resolution_matches_union_find(spark, request, folder):
    src = request.getfixturevalue(folder)
    lst = Tables(spark, src)["listing"]
    rows = lst.select("listing_id", address_key("streetAddress", "zipcode")).collect()
    want = _union_find_groups([(r[0], r[1]) for r in rows])
    got = {r.listing_id: (r.entity_id, r.group_size)
           for r in jobs.listing_entity_resolution(spark, src).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_entity_resolution_long_chain(spark):
    # Made-up chain 1-2-3-...-40 linked pairwise through shared addresses.
    rows = []
    for i in range(1, 41):
        rows.append((i, f"{i} Chain Rd", "00001"))
        rows.append((i, f"{i + 1} Chain Rd", "00001"))
    rows.append((99, None, "00001"))
    df = spark.createDataFrame(rows, "listing_id long, streetAddress string, zipcode string")
    got = {r.listing_id: (r.entity_id, r.group_size) for r in listing_entity_resolution(df).collect()}
    assert got[40] == (1, 40) and got[1] == (1, 40)
    assert got[99] == (99, 1)


def test_price_model_held_out_error(spark, sf_mid):
    t = Tables(spark, sf_mid)
    detail = t["zipcode_level_listing_detail"].withColumn("_h", F.xxhash64(*M.DETAIL_COLUMNS) % 5)
    train = detail.where("_h <> 0").drop("_h")
    test = detail.where("_h = 0").drop("_h")
    model = M.fit_price_model(train, t["census_final"])
    scored = model.transform(M._with_metro(test, t["census_final"]))
    assert scored.where("predicted_price IS NULL OR predicted_price <= 0").count() == 0
    assert M.median_relative_error(scored) <= 0.25


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_model_covers_every_row(spark, request, folder):
    src = request.getfixturevalue(folder)
    out = jobs.listing_price_model(spark, src)
    n = Tables(spark, src)["zipcode_level_listing_detail"].count()
    assert out.count() == n
    assert out.where("predicted_price IS NULL OR predicted_price <= 0").count() == 0
    assert M.median_relative_error(out) <= 0.25


def test_grid_model_matches_metro_majority_on_held_out_rows(spark, sf_mid):
    grid = Tables(spark, sf_mid)["predictions"].where("pred IS NOT NULL")
    grid = grid.withColumn("_h", F.xxhash64(*grid.columns) % 5)
    train, test = grid.where("_h <> 0").drop("_h"), grid.where("_h = 0").drop("_h")
    model = M.fit_grid_model(train)
    scored = model.transform(test)
    acc = scored.select(F.avg((F.col("predicted_zip") == F.col("pred")).cast("double"))).first()[0]
    majority = (train.groupBy("cbsa", "pred").count()
                .groupBy("cbsa").agg(F.max_by("pred", "count").alias("top")))
    base = (test.join(majority, "cbsa", "left")
            .select(F.avg((F.col("top") == F.col("pred")).cast("double"))).first()[0])
    assert acc >= base - 0.01
    # A predicted ZIP is always one the key's own metro recommends somewhere in its grid.
    pairs = train.select("cbsa", F.col("pred").alias("predicted_zip")).distinct()
    assert scored.join(pairs, ["cbsa", "predicted_zip"], "left_anti").count() == 0


def test_grid_model_finds_a_rule_on_two_codes(spark):
    # A made-up grid whose ZIP depends on the price and bedroom codes alone.
    codes = {c: F.pmod(F.xxhash64("id", F.lit(c)), F.lit(4)).cast("int") for c in M.GRID_CODE_COLUMNS}
    grid = spark.range(3000).select((F.col("id") % 2).cast("int").alias("cbsa"),
                                    *[v.alias(c) for c, v in codes.items()])
    grid = grid.withColumn("pred", F.format_string("%05d", F.greatest(
        F.col("price_dummy") * 10, F.lit(10)) + F.col("bedroom_bucket_dummy")))
    model = M.fit_grid_model(grid)
    assert set(model.fields) == {"price_dummy", "bedroom_bucket_dummy"}
    scored = model.transform(grid)
    assert scored.where("predicted_zip != pred or confidence != 1").count() == 0
    # An unknown second code backs off to the first.
    unknown = grid.limit(1).withColumn(model.fields[1], F.lit(99))
    assert model.transform(unknown).first()["basis"] == model.fields[0]


def test_grid_fill_only_for_missing_keys(spark, sf_mid):
    out = jobs.prediction_grid_model(spark, sf_mid)
    grid = Tables(spark, sf_mid)["predictions"].where("pred IS NOT NULL")
    keys = ["cbsa", *M.GRID_CODE_COLUMNS]
    assert out.join(grid.select(*keys).distinct(), keys).count() == 0
    assert out.where("zipcode IS NULL").count() == 0
    assert out.count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_band_boundaries_split_listings_evenly(spark, request, folder):
    src = request.getfixturevalue(folder)
    t = Tables(spark, src)
    got = {r.cbsa: r for r in jobs.listing_price_bands(spark, src).collect()}
    metros = t["census_final"].select("zipcode", "cbsa").distinct()
    prices = collections.defaultdict(list)
    for r in t["zipcode_level_listing_detail"].join(metros, "zipcode").where("price IS NOT NULL").collect():
        prices[r.cbsa].append(r.price)
    labels = collections.defaultdict(list)
    for r in t["mapping_metro"].where("kind = 'price'").distinct().orderBy("dummy", "bucket").collect():
        labels[r.cbsa].append(r.bucket)
    assert set(got) == set(labels)
    for cbsa, row in got.items():
        assert row.labels == labels[cbsa] and row.bands == len(labels[cbsa])
        assert row.listings == len(prices[cbsa])
        vals = sorted(prices[cbsa])
        n = len(vals)
        for i, b in enumerate(row.boundaries or [], start=1):
            below = sum(1 for x in vals if x < b)
            at_most = sum(1 for x in vals if x <= b)
            target = n * round(i * 100 / row.bands) / 100
            assert below - 0.01 * n <= target <= at_most + 0.01 * n, (cbsa, i, b)
