"""Where current homes are: what lies close to them, and misspelt addresses.

Homes get the geocoder's first answer for their full address. Places within a
distance are counted within the cubes of a grid over the sphere, by small groups
of neighbours, and addresses with a typing error are found by what is left of
them without the misspelt word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.constants import BUSINESS_TERMS
from homescope.functions.keys import norm_term
from homescope.functions.text import full_address
from homescope.plans.places import LISTING_UPSERT_SQL

EARTH_KM = 6371.0
NEAR_KM = 1.0
# Side of a cube of the grid, as a multiple of the distance asked for.
CUBE_SIDE = 4
# A task compares at most about this many homes and places of a cube at a time.
PART_ROWS = 100_000
# Homes, and places, that are judged together by the ball around them.
BALL_ROWS = 64
LEAST_LETTERS = 5
# Homes of a like size: a band's upper end is e ** SIZE_BAND times its lower end.
SIZE_BAND = 0.25
BLOCK_ROWS = 50_000


def first_hits(geocodes: DataFrame) -> DataFrame:
    """(address, lat, lon) of each address's first hit; addresses whose hit is latitude 0 are left out."""
    first = geocodes.groupBy("address").agg(F.min(F.struct("hit_rank", "lat", "lon")).alias("hit"))
    return first.select("address", "hit.lat", "hit.lon").where("lat != 0")


def located_homes(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """(listing_id, address, lat, lon) of each current home; null without a usable hit."""
    homes = current.select("listing_id", full_address("streetAddress", "city", "state", "zipcode").alias("address"))
    return homes.join(first_hits(geocodes), "address", "left").select("listing_id", "address", "lat", "lon")


def _cube(lat: str, lon: str, size_km: float, shift_km: float = 0.0) -> list[Column]:
    """Number of the cube that holds a point, in three directions from the centre of the earth.

    ``shift_km`` moves the point in all three, for the first and last cube that it reaches.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor((a * EARTH_KM + shift_km) / size_km) for a in axes]


def _on_earth(points: pd.DataFrame) -> np.ndarray:
    """The points' positions from the centre of the earth, in km."""
    lat, lon = np.radians(points["lat"].to_numpy()), np.radians(points["lon"].to_numpy())
    return EARTH_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _neighbours(points: np.ndarray) -> np.ndarray:
    """Row numbers in groups of up to ``BALL_ROWS`` near points, all of one length.

    Halves are split along their widest side. Numbers from ``len(points)`` on
    only fill up groups; modulo that length they are rows again.
    """
    splits = int(np.ceil(np.log2(max(len(points) / BALL_ROWS, 1))))
    groups = np.arange(-(-len(points) >> splits) << splits).reshape(1, -1)
    for _ in range(splits):
        held = points[groups % len(points)]
        widest = np.ptp(held, axis=1).argmax(axis=1)[:, None, None]
        half = groups.shape[1] // 2
        order = np.argpartition(np.take_along_axis(held, widest, axis=2)[..., 0], half, axis=1)
        groups = np.take_along_axis(groups, order, axis=1).reshape(-1, half)
    return groups


def _balls(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and radius of a ball around each group of points."""
    centres = (groups.min(axis=1) + groups.max(axis=1)) / 2
    return centres, np.sqrt(((groups - centres[:, None]) ** 2).sum(axis=2).max(axis=1))


def _sums_within(asked: np.ndarray, points: np.ndarray, weights: np.ndarray, reach: float) -> np.ndarray:
    """For each asked point the summed weights of the points at most ``reach`` away in a straight line.

    Groups of points that lie wholly within reach of a group of asked points are
    added as one, those wholly beyond are left out, and only the points of
    groups on the edge are compared one by one.
    """
    homes, places = _neighbours(asked), _neighbours(points)
    weights = np.where((places < len(points))[..., None], weights[places % len(points)], 0.0)
    totals = weights.sum(axis=1)
    homes %= len(asked)
    asked, points = asked[homes], points[places % len(points)]
    centres, radii = _balls(points)
    # |a - p|^2 <= reach^2 as one product: a * -2p + |p|^2 <= reach^2 - |a|^2.
    limits = reach ** 2 - (asked ** 2).sum(axis=2, keepdims=True)
    factors = np.concatenate([-2 * points, (points ** 2).sum(axis=2, keepdims=True)], axis=2)
    sums = np.empty((homes.max() + 1, weights.shape[2]))
    for rows, group, limit, centre, radius in zip(homes, asked, limits, *_balls(asked)):
        apart = np.sqrt(((centres - centre) ** 2).sum(axis=1))
        spread = radii + radius + 1e-9  # the margin covers rounding
        inside = apart + spread <= reach
        edge = np.flatnonzero(~inside & (apart - spread <= reach))
        near = np.insert(group, 3, 1, axis=1) @ factors[edge].reshape(-1, 4).T <= limit
        sums[rows] = inside.astype(float) @ totals + near.astype(float) @ weights[edge].reshape(-1, weights.shape[2])
    return sums


def _near_counts(homes: pd.DataFrame, places: pd.DataFrame, km: float) -> pd.DataFrame:
    """Places of each term at most ``km`` from each home of a block, among those of the home's own ``part``."""
    asked, points, weights = _on_earth(homes), _on_earth(places), places[BUSINESS_TERMS].to_numpy(float)
    straight = 2 * EARTH_KM * np.sin(min(km / (2 * EARTH_KM), np.pi / 2))
    sums, held = np.zeros((len(homes), len(BUSINESS_TERMS)), np.int64), places.groupby("part").indices
    for part, rows in homes.groupby("part").indices.items():
        if part in held:
            # Positions from one of the homes keep more digits than those from the centre of the earth.
            near, origin = held[part], asked[rows[0]]
            sums[rows] = _sums_within(asked[rows] - origin, points[near] - origin, weights[near], straight)
    found = homes[["lat", "lon"]].assign(**dict(zip(BUSINESS_TERMS, sums.T)))
    return found[sums.any(axis=1)]


def businesses_near_homes(current: DataFrame, geocodes: DataFrame, yelp: DataFrame,
                          km: float = NEAR_KM) -> DataFrame:
    """Food and fun places at most ``km`` from each current home, across ZIP borders.

    Places that share a point are counted first, and homes that share one are
    looked up once, so a crowded building is compared as a single point. Each
    place goes to all cubes within its reach. Crowded cubes are dealt out in
    parts, and every part of the homes meets every part of the places. Pairs of
    home and place are never written out. Homes without coordinates have null
    counts.
    """
    homes = located_homes(current, geocodes)
    cube, real = ["x", "y", "z"], ~F.isnan(F.cos("lat") + F.cos("lon"))
    places = (yelp.select(norm_term("term").alias("term"), "name", F.col("latitude").alias("lat"),
                          F.col("longitude").alias("lon"))
              .where(F.col("term").isin(BUSINESS_TERMS) & (F.col("lat") != 0) & real).distinct()
              .groupBy("lat", "lon").agg(*[F.count_if(F.col("term") == t).alias(t) for t in BUSINESS_TERMS]))
    size, margin = CUBE_SIDE * km, 1.001 * km
    for axis, first, last in zip(cube, _cube("lat", "lon", size, -margin), _cube("lat", "lon", size, margin)):
        places = places.withColumn(axis, F.explode(F.sequence(first, last)))
    points = (homes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & real).select("lat", "lon").distinct()
              .withColumns(dict(zip(cube, _cube("lat", "lon", size)))))

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(cube).agg(F.ceil(F.count("*") / PART_ROWS).alias(name))

    shared = parts(points, "home_parts").join(parts(places, "place_parts"), cube)
    blocks = max(int(yelp.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 (yelp.count() + geocodes.count()) // BLOCK_ROWS)

    def dealt(df: DataFrame, own: str, other: str, *columns: str):
        part = F.concat_ws(" ", *cube, "home_parts", "place_parts")
        return (df.join(shared, cube).withColumn(own, F.pmod(F.xxhash64("lat", "lon"), own) + 1)
                .withColumn(other, F.explode(F.sequence(F.lit(1), other)))
                .select("lat", "lon", *columns, part.alias("part"))
                .withColumn("block", F.pmod(F.xxhash64("part"), F.lit(blocks))).groupBy("block"))

    counts = (dealt(points, "home_parts", "place_parts")
              .cogroup(dealt(places, "place_parts", "home_parts", *BUSINESS_TERMS))
              .applyInPandas(lambda a, b: _near_counts(a, b, km),
                             ", ".join(["lat double, lon double", *[f"{t} long" for t in BUSINESS_TERMS]]))
              .groupBy("lat", "lon").agg(*[F.sum(t).alias(t) for t in BUSINESS_TERMS]))
    found = [F.when(F.col("lat").isNotNull(), F.coalesce(t, F.lit(0).cast("long"))).alias(t) for t in BUSINESS_TERMS]
    return homes.join(counts, ["lat", "lon"], "left").select("listing_id", "lat", "lon", *found)


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether a character added, missing or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & swapped)


def misspelt_addresses(current: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Known addresses that differ from a home's unknown one only by a typing error.

    One row per distinct address without coordinates, with the number of its
    ``homes``. Words are compared in lower case. ``errors`` is 0 if they are all
    equal, and 1 if one word of five letters or more, without digits, has a single
    typing error. Only addresses that agree in all other words are compared.
    Without a match the last four columns are null.
    """
    unknown = (located_homes(current, geocodes).where("lat is null").groupBy("address")
               .agg(F.count("*").alias("homes")))

    def with_words(df: DataFrame) -> DataFrame:
        return df.withColumn("words", F.filter(F.split(F.lower("address"), r"\s+"), lambda w: w != ""))

    def without_a_word(df: DataFrame) -> DataFrame:
        plain = ~F.col("word").rlike("[0-9]") & (
            F.length(F.regexp_replace("word", r"[^\p{L}]", "")) >= LEAST_LETTERS)
        rest = F.filter("words", lambda w, i: i != F.col("place"))
        return df.select("*", F.posexplode("words").alias("place", "word")).where(plain).withColumn("rest", rest)

    known = with_words(first_hits(geocodes)).select(F.struct(F.col("address").alias("matched_address"), "lat", "lon")
                                                    .alias("match"), "words")
    asked = with_words(unknown).select("address", "words")
    same = asked.join(known, "words").select("address", F.lit(0).alias("errors"), "match")
    near = (without_a_word(asked).select("address", "place", "rest", F.col("word").alias("written"))
            .join(without_a_word(known).select("match", "place", "rest", "word"), ["place", "rest"])
            .where(one_typing_error(F.col("written"), F.col("word")))
            .select("address", F.lit(1).alias("errors"), "match"))
    best = same.union(near).groupBy("address").agg(F.min(F.struct("errors", "match")).alias("best"))
    return unknown.join(best, "address", "left").select(
        "address", "homes", "best.match.matched_address", "best.errors", "best.match.lat", "best.match.lon")


def _first(holds, rows: int, asked: int) -> np.ndarray:
    """For each asked home the first row from which ``holds(row, home)`` is true."""
    low, high, home = np.zeros(asked, np.int64), np.full(asked, rows), np.arange(asked)
    while (low < high).any():
        middle = (low + high) // 2
        true = (low >= high) | holds(np.minimum(middle, rows - 1), home)
        low, high = np.where(true, low, middle + 1), np.where(true, np.minimum(high, middle), high)
    return low


def _ranked_value(values: np.ndarray, n: np.ndarray, start: np.ndarray, end: np.ndarray,
                  place: np.ndarray) -> np.ndarray:
    """The value at ``place`` (from 0) among the sorted values of rows ``start`` to ``end``.

    Row i counts ``n[i]`` times. The values' ranks are settled bit by bit: rows
    with a 0 go before those with a 1, and each range follows its half.
    """
    distinct, rank = np.unique(values, return_inverse=True)
    found = np.zeros(len(start), np.int64)
    for bit in reversed(range(len(distinct).bit_length())):
        one = (rank >> bit) & 1
        zeros = np.append(0, np.cumsum(1 - one))
        weight = np.append(0, np.cumsum(np.where(one, 0, n)))
        below = weight[end] - weight[start]
        up = place >= below
        place = np.where(up, place - below, place)
        start, end = (np.where(up, zeros[-1] + at - zeros[at], zeros[at]) for at in (start, end))
        found |= up.astype(np.int64) << bit
        order = np.argsort(one, kind="stable")
        rank, n = rank[order], n[order]
    return distinct[found]


def _comparable_medians(homes: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Number and median price of the comparable offers of each home of a block."""
    found = homes[["zipcode", "bedrooms", "sqft"]].assign(comparables=0, estimate=np.nan)
    if not len(offers) or not len(homes):
        return found.iloc[:0]
    group = pd.concat([homes, offers]).groupby(["zipcode", "bedrooms", "band"]).ngroup().to_numpy()
    asked, group = group[:len(homes)], group[len(homes):]
    order = np.lexsort((offers["space"], group))
    group, space, price, n = (x[order] for x in (group, *(offers[c].to_numpy() for c in ("space", "price", "n"))))
    sqft = homes["sqft"].to_numpy()

    def close(row, home):
        return np.abs(space[row] - sqft[home]) * 10 <= sqft[home]

    start = _first(lambda row, home: (group[row] > asked[home]) | (group[row] == asked[home])
                   & ((space[row] >= sqft[home]) | close(row, home)), len(space), len(sqft))
    end = _first(lambda row, home: (group[row] > asked[home]) | (group[row] == asked[home])
                 & (space[row] > sqft[home]) & ~close(row, home), len(space), len(sqft))
    end = np.maximum(start, end)
    total = np.append(0, np.cumsum(n))
    found["comparables"] = total[end] - total[start]
    some = found["comparables"].to_numpy() > 0
    found, start, end = found[some].copy(), start[some], end[some]
    last = found["comparables"].to_numpy() - 1
    found["estimate"] = (0.5 * _ranked_value(price, n, start, end, last // 2)
                         + 0.5 * _ranked_value(price, n, start, end, (last + 1) // 2))
    return found


def comparable_prices(current: DataFrame, detail: DataFrame) -> DataFrame:
    """Asking price of each current home, estimated from comparable homes in its ZIP.

    Comparable homes have as many bedrooms and at most a tenth more or less
    space; the estimate is their median price. Homes alike in all three are looked
    up once, and detail rows alike in these and in price are one row with a count.
    Homes and offers of a like size meet in blocks, where counts and medians are
    read from sorted offers, so pairs of them are never written out.
    """
    key = ["zipcode", "bedrooms", "sqft"]
    offers = (detail.where("price is not null and zipcode is not null and bedrooms_final is not null "
                           "and SqFt_final >= 0").groupBy(
        "zipcode", F.col("bedrooms_final").alias("bedrooms"), F.col("SqFt_final").alias("space"), "price")
        .agg(F.count("*").alias("n")))

    def band(size: Column) -> Column:
        return F.floor(F.log(F.greatest(size, F.lit(1e-9))) / SIZE_BAND)

    # An offer fits homes from 1/1.1 to 1/0.9 of its space; the margins cover rounding.
    bands = F.sequence(band(F.col("space") / 1.1001), band(F.col("space") / 0.8999))
    blocks = max(int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions")), detail.count() // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("zipcode", "bedrooms", "band"), F.lit(blocks)).alias("block")
    asked = current.select(*key).dropna().where("sqft >= 0").distinct().withColumn("band", band(F.col("sqft")))
    found = (asked.select(*key, "band", block).groupBy("block")
             .cogroup(offers.withColumn("band", F.explode(bands)).select(
                 "zipcode", "bedrooms", "band", "space", "price", "n", block).groupBy("block"))
             .applyInPandas(_comparable_medians, "zipcode string, bedrooms double, sqft double, "
                                                 "comparables long, estimate double"))
    return current.join(found, key, "left").select(
        "listing_id", "zipcode", F.coalesce("comparables", F.lit(0).cast("long")).alias("comparables"), "estimate")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

_LOCATED = f"""
SELECT h.listing_id, h.address, g.lat, g.lon
FROM (SELECT listing_id, concat_ws(', ', streetAddress, city, state, zipcode) AS address
      FROM ({LISTING_UPSERT_SQL})) h
LEFT JOIN (SELECT address, lat, lon FROM geocodes
           QUALIFY row_number() OVER (PARTITION BY address ORDER BY hit_rank, lat, lon) = 1) g
  ON h.address = g.address AND g.lat <> 0
"""

BUSINESSES_NEAR_HOMES_SQL = f"""
WITH h AS ({_LOCATED}),
     p AS (SELECT DISTINCT lower(trim(term)) AS term, name, latitude, longitude FROM yelp_zc
           WHERE lower(trim(term)) IN ('food', 'fun') AND latitude <> 0),
     c AS (SELECT h.lat, h.lon, count(*) FILTER (WHERE term = 'food') AS food, count(*) FILTER (WHERE term = 'fun') AS fun
           FROM (SELECT DISTINCT lat, lon FROM h) h JOIN p ON abs(h.lat - p.latitude) < 0.01
            AND 2 * {EARTH_KM} * asin(sqrt(pow(sin(radians(p.latitude - h.lat) / 2), 2) + cos(radians(h.lat))
                * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - h.lon) / 2), 2))) <= {NEAR_KM}
           GROUP BY ALL)
SELECT listing_id, h.lat, h.lon, CASE WHEN h.lat IS NOT NULL THEN coalesce(food, 0) END AS food,
       CASE WHEN h.lat IS NOT NULL THEN coalesce(fun, 0) END AS fun
FROM h LEFT JOIN c ON h.lat = c.lat AND h.lon = c.lon
"""

COMPARABLE_PRICES_SQL = f"""
WITH c AS ({LISTING_UPSERT_SQL})
SELECT c.listing_id, c.zipcode, count(d.price) AS comparables, median(d.price) AS estimate
FROM c LEFT JOIN zipcode_level_listing_detail d ON d.price IS NOT NULL AND d.zipcode = c.zipcode
 AND d.bedrooms_final = c.bedrooms AND 10 * abs(d.SqFt_final - c.sqft) <= c.sqft
GROUP BY ALL
"""
