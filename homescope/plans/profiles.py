"""Area profiles: each ZIP and each metro on eighteen measures, and the scorecard.

A ZIP profile joins five tables on ZIP: the census snapshot, a
business score, accessibility, listing details and school ratings. The two
listing tables have many rows per ZIP, so the plain join multiplies them: a
ZIP with ``d`` detail rows and ``s`` school rows yields ``d * s`` rows and
metro averages are weighted by that fan-out.

The plan never builds that product. Each listing table is first reduced to
one row per ZIP (row count, and per measure a sum and a non-null count; map
side partial aggregation keeps the hot ZIP cheap), the five per-ZIP tables
are joined, and metro averages use the weights the product would have had:

    detail measure:   sum_z(sum * s) / sum_z(count * s)
    school measure:   sum_z(sum * d) / sum_z(count * d)
    per-ZIP value x:  sum_z(x * d * s) / sum_z(d * s) over ZIPs with x not null
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.constants import BUSINESS_TERMS, SCORECARD_METRICS
from homescope.functions.keys import norm_term, zip5, zip5_sql
from homescope.functions.numeric import (
    as_decimal, r2, round_whole, safe_ratio, to_percent, weighted_mean,
)

DETAIL_MEASURES = [("bedrooms_final", "avg_bd"), ("bathrooms_final", "avg_bt"),
                   ("year_built_final", "avg_y"), ("SqFt_final", "avg_spft"),
                   ("price", "avg_price")]
SCHOOL_MEASURES = [("elemntary_rating_final", "el"), ("middle_rating_final", "md"),
                   ("high_rating_final", "hi")]
# Snapshot measures the metro profile takes from one representative ZIP.
REPRESENTATIVE = ["pct_fam", "val_age", "val_ind", "pct_unemp", "ind_com", "ind_walk"]
PROFILE_COLUMNS = ["pct_fam", "val_age", "val_ind", "pct_unemp", "ind_com", "ind_walk",
                   "ind_trf", "ind_yelp", "pct_yelp", "avg_bd", "avg_bt", "avg_y", "avg_spft",
                   "avg_price", "avg_inc", "el", "md", "hi"]


def businesses(yelp: DataFrame) -> DataFrame:
    """Distinct food and fun businesses with ZIP5 keys and normalised terms."""
    y = yelp.select(zip5("zipcode").alias("zipcode"), norm_term("term").alias("term"),
                    "name", "rating", "review_count", "categories", "latitude", "longitude")
    return y.where(F.col("zipcode").isNotNull() & F.col("term").isin(BUSINESS_TERMS)).distinct()


def listed_homes(listing: DataFrame) -> DataFrame:
    """Distinct listing ids per ZIP5 (two-phase: distinct pairs, then a count)."""
    pairs = (listing.select(zip5("zipcode").alias("zipcode"), "listing_id")
             .where(F.col("zipcode").isNotNull()).distinct())
    return pairs.groupBy("zipcode").agg(F.count(F.lit(1)).alias("homes"))


def yelp_zip_enrichment(yelp: DataFrame, listing: DataFrame) -> DataFrame:
    """Per ZIP: review-weighted business rating and businesses per listed home."""
    both = F.col("rating").isNotNull() & F.col("review_count").isNotNull()
    per_zip = businesses(yelp).groupBy("zipcode").agg(
        F.sum(F.when(both, F.col("rating") * F.col("review_count"))).alias("_wsum"),
        F.sum(F.when(both, F.col("review_count"))).alias("_wden"),
        F.count(F.lit(1)).alias("_n"))
    out = per_zip.join(listed_homes(listing), "zipcode", "left")
    return out.select("zipcode", safe_ratio("_wsum", "_wden").alias("average_score"),
                      safe_ratio("_n", "homes").alias("term_ratio"))


def business_density(yelp: DataFrame) -> DataFrame:
    """Per ZIP and term: distinct businesses, review volume and rated businesses."""
    return businesses(yelp).groupBy("zipcode", "term").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("review_count"), F.lit(0)).alias("reviews"),
        F.count("rating").alias("rated"))


def _per_zip(df: DataFrame, measures: list[tuple[str, str]], count_col: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(count_col)]
    for src, alias in measures:
        aggs += [F.sum(F.col(src).cast("double")).alias(f"{alias}__sum"),
                 F.count(src).alias(f"{alias}__cnt")]
    return df.groupBy("zipcode").agg(*aggs)


def area_facts(census_2020: DataFrame, enrichment: DataFrame, access: DataFrame,
               detail: DataFrame, schools: DataFrame) -> DataFrame:
    """One row per ZIP present in all five inputs, with the fan-out d, s, d*s.

    Carries the per-ZIP sums and counts the profiles need. Every input is
    reduced to at most one row per ZIP before the joins.
    """
    d = _per_zip(detail, DETAIL_MEASURES, "d")
    s = _per_zip(schools, SCHOOL_MEASURES, "s")
    facts = (census_2020.join(enrichment, "zipcode").join(access, "zipcode")
             .join(d, "zipcode").join(s, "zipcode"))
    return facts.withColumn("joined", F.col("d") * F.col("s"))


def zip_profile(facts: DataFrame, zipcode: str | None = None) -> DataFrame:
    """The eighteen measures per ZIP, rounded as the dashboard shows them."""
    if zipcode is not None:
        facts = facts.where(F.col("zipcode") == F.lit(zipcode))
    cols = [
        r2("percent_family_households_final").alias("pct_fam"),
        r2("median_age_final").alias("val_age"),
        F.col("majority_industry_final").alias("val_ind"),
        r2("unemployment_rate_final").alias("pct_unemp"),
        r2("mean_travel_time_to_work_minutes_final").alias("ind_com"),
        r2("nat_walk_ind").alias("ind_walk"),
        r2("traffic_dens_ind").alias("ind_trf"),
        F.col("average_score").alias("ind_yelp"),
        F.col("term_ratio").alias("pct_yelp"),
    ]
    cols += [r2(safe_ratio(f"{a}__sum", f"{a}__cnt")).alias(a) for _, a in DETAIL_MEASURES]
    cols.append(round_whole("mean_household_income_dollars_final").alias("avg_inc"))
    cols += [r2(safe_ratio(f"{a}__sum", f"{a}__cnt")).alias(a) for _, a in SCHOOL_MEASURES]
    return facts.select("zipcode", "cbsa", *cols).select("zipcode", "cbsa", *PROFILE_COLUMNS)


def _weighted_metro_measures(facts: DataFrame) -> list:
    """Aggregates reproducing averages over the rows of the plain five-way join."""
    ds = F.col("d") * F.col("s")
    out = [
        r2(weighted_mean("traffic_dens_ind", ds)).alias("ind_trf"),
        r2(weighted_mean("average_score", ds)).alias("ind_yelp"),
        r2(weighted_mean("term_ratio", ds)).alias("pct_yelp"),
    ]
    for _, a in DETAIL_MEASURES:
        out.append(r2(safe_ratio(F.sum(F.col(f"{a}__sum") * F.col("s")),
                                 F.sum(F.col(f"{a}__cnt") * F.col("s")))).alias(a))
    out.append(r2(weighted_mean("mean_household_income_dollars_final", ds)).alias("avg_inc"))
    for _, a in SCHOOL_MEASURES:
        out.append(r2(safe_ratio(F.sum(F.col(f"{a}__sum") * F.col("d")),
                                 F.sum(F.col(f"{a}__cnt") * F.col("d")))).alias(a))
    return out


def metro_profile(facts: DataFrame, cbsa: int | None = None,
                  attrs: str = "representative") -> DataFrame:
    """Metro measures: twelve fan-out weighted means, six from the smallest ZIP.

    The six snapshot values come from the metro's smallest joinable ZIP,
    one deterministic choice for values the dashboard selects without an
    aggregate. Everything is one group-by over the per-ZIP facts.
    ``attrs='mean'`` averages those values too (see ``metro_profile_mean``).
    """
    if cbsa is not None:
        facts = facts.where(F.col("cbsa") == F.lit(cbsa))
    if attrs == "mean":
        return metro_profile_mean(facts)
    if attrs != "representative":
        raise ValueError(f"attrs must be 'representative' or 'mean', not {attrs!r}")
    snap = [r2("percent_family_households_final").alias("pct_fam"),
            r2("median_age_final").alias("val_age"),
            F.col("majority_industry_final").alias("val_ind"),
            r2("unemployment_rate_final").alias("pct_unemp"),
            r2("mean_travel_time_to_work_minutes_final").alias("ind_com"),
            r2("nat_walk_ind").alias("ind_walk")]
    rep = F.min_by(F.struct(*snap), F.col("zipcode")).alias("_rep")
    out = facts.groupBy("cbsa").agg(rep, *_weighted_metro_measures(facts))
    return out.select("cbsa", *[F.col(f"_rep.{c}").alias(c) for c in REPRESENTATIVE],
                      *PROFILE_COLUMNS[len(REPRESENTATIVE):])


def metro_profile_mean(facts: DataFrame) -> DataFrame:
    """Metro measures with every number a fan-out weighted mean.

    The industry is the one held by most of the metro's joinable ZIPs
    (smallest text on a tie).
    """
    ds = F.col("d") * F.col("s")
    snap = [("percent_family_households_final", "pct_fam"), ("median_age_final", "val_age"),
            ("unemployment_rate_final", "pct_unemp"),
            ("mean_travel_time_to_work_minutes_final", "ind_com"), ("nat_walk_ind", "ind_walk")]
    weighted = facts.groupBy("cbsa").agg(
        *[r2(weighted_mean(src, ds)).alias(a) for src, a in snap],
        *_weighted_metro_measures(facts))
    votes = (facts.where(F.col("majority_industry_final").isNotNull())
             .groupBy("cbsa", "majority_industry_final").agg(F.count(F.lit(1)).alias("_z")))
    top = votes.groupBy("cbsa").agg(
        F.min_by("majority_industry_final",
                 F.struct(-F.col("_z"), F.col("majority_industry_final"))).alias("val_ind"))
    out = weighted.join(top, "cbsa", "left")
    return out.select("cbsa", *PROFILE_COLUMNS)


def zip_scorecard(zip_prof: DataFrame, metro_prof: DataFrame) -> DataFrame:
    """Each ZIP against its metro on sixteen cards: value, metro value, delta, polarity.

    The metro profile has one row per metro; deltas are taken on the
    displayed (rounded) values, in decimal, so 33.3 - 30.3 is exactly 3.
    """
    m = metro_prof.select("cbsa", *[F.col(c).alias(f"_m_{c}") for c, _ in SCORECARD_METRICS])
    joined = zip_prof.join(m, "cbsa")
    cards = []
    for metric, polarity in SCORECARD_METRICS:
        v, mv = F.col(metric), F.col(f"_m_{metric}")
        if metric == "pct_unemp":
            v, mv = r2(to_percent(as_decimal(v))), r2(to_percent(as_decimal(mv)))
        diff = as_decimal(v) - as_decimal(mv)
        delta = diff.try_cast("int").cast("double") if metric == "val_age" else r2(diff)
        cards.append(F.struct(F.lit(metric).alias("metric"), v.cast("double").alias("value"),
                              mv.cast("double").alias("metro_value"), delta.alias("delta"),
                              F.lit(polarity).alias("polarity")))
    out = joined.select("zipcode", "cbsa", F.col("val_ind").alias("industry"),
                        F.inline(F.array(*cards)))
    return out.select("zipcode", "cbsa", "metric", "value", "metro_value", "delta",
                      "polarity", "industry")


def metro_scorecard_summary(scorecard: DataFrame) -> DataFrame:
    """Per metro and card: how many ZIPs beat, trail or equal the metro, and the mean delta.

    "Better" follows the card's polarity (a higher walkability, a lower
    commute); neutral cards count no better or worse ZIPs. A map-side
    partial aggregation over at most sixteen rows per ZIP.
    """
    d, pol = F.col("delta"), F.col("polarity")
    better = ((pol == "higher") & (d > 0)) | ((pol == "lower") & (d < 0))
    worse = ((pol == "higher") & (d < 0)) | ((pol == "lower") & (d > 0))
    rows = scorecard.where(d.isNotNull())
    out = rows.groupBy("cbsa", "metric", "polarity").agg(
        F.count(F.lit(1)).alias("zips"),
        F.count_if(better).alias("_better"),
        F.count_if(worse).alias("_worse"),
        F.count_if(d == 0).alias("level"),
        F.avg(d).alias("mean_delta"))
    directed = pol != "neutral"
    return out.select("cbsa", "metric", "polarity", "zips",
                      F.when(directed, F.col("_better")).alias("better"),
                      F.when(directed, F.col("_worse")).alias("worse"),
                      "level", "mean_delta")


def recommendation_scorecard(scored: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Every scored request with its recommended ZIP's scorecard, never dropping one.

    One left join on ZIP: successful requests match their ZIP's cards; other
    requests have no ZIP and keep one row of nulls, as do successful ones
    whose ZIP has no scorecard. A hot ZIP (or the null-key partition) is
    split across tasks by adaptive skew-join handling.
    """
    cards = scorecard.select(F.col("zipcode").alias("_sz"), "metric", "value", "metro_value",
                             "delta")
    cond = (scored["zipcode"] == cards["_sz"]) & (scored["status"] == F.lit("ok"))
    return scored.join(cards, cond, "left").select(
        "request_id", "status", "zipcode", "metric", "value", "metro_value", "delta")


def school_rating_summary(schools: DataFrame) -> DataFrame:
    """Per (cbsa, zipcode): listings, mean of each rating level and missing counts."""
    aggs = [F.count(F.lit(1)).alias("listings")]
    for src, a in SCHOOL_MEASURES:
        aggs.append(F.avg(src).alias(f"{a}_mean"))
    for src, a in SCHOOL_MEASURES:
        aggs.append(F.count_if(F.col(src).isNull()).alias(f"{a}_missing"))
    return schools.groupBy("cbsa", "zipcode").agg(*aggs)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB), written as the plain five-way join.

BUSINESSES_SQL = f"""
(SELECT DISTINCT {zip5_sql('zipcode')} AS zipcode,
        lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term,
        name, rating, review_count, categories, latitude, longitude
 FROM yelp_zc)
"""

YELP_ZIP_ENRICHMENT_SQL = f"""
WITH b AS (SELECT * FROM {BUSINESSES_SQL} WHERE zipcode IS NOT NULL AND term IN ('food', 'fun')),
     h AS (SELECT z AS zipcode, count(DISTINCT listing_id) AS homes
           FROM (SELECT {zip5_sql('zipcode')} AS z, listing_id FROM listing)
           WHERE z IS NOT NULL GROUP BY z)
SELECT b.zipcode,
       CASE WHEN sum(CASE WHEN rating IS NOT NULL THEN review_count END) <> 0 THEN
         sum(rating * review_count)
         / sum(CASE WHEN rating IS NOT NULL THEN review_count END) END AS average_score,
       count(*) / any_value(h.homes) AS term_ratio
FROM b LEFT JOIN h ON b.zipcode = h.zipcode GROUP BY b.zipcode
"""

BUSINESS_DENSITY_SQL = f"""
SELECT zipcode, term, count(*) AS businesses, coalesce(sum(review_count), 0) AS reviews,
       count(rating) AS rated
FROM {BUSINESSES_SQL} WHERE zipcode IS NOT NULL AND term IN ('food', 'fun')
GROUP BY zipcode, term
"""

_JOIN = f"""
census_final_2020 cf
JOIN ({YELP_ZIP_ENRICHMENT_SQL}) yp ON cf.zipcode = yp.zipcode
JOIN accessibility_enriched ae ON yp.zipcode = ae.zipcode
JOIN zipcode_level_listing_detail zlld ON yp.zipcode = zlld.zipcode
JOIN listings_enriched_final lef ON cf.zipcode = lef.zipcode
"""


def _r2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(28,8)), 2) AS DOUBLE)"


AREA_FACTS_SQL = f"""
WITH d AS (SELECT zipcode, count(*) AS d FROM zipcode_level_listing_detail GROUP BY zipcode),
     s AS (SELECT zipcode, count(*) AS s FROM listings_enriched_final GROUP BY zipcode)
SELECT cf.zipcode, cf.cbsa, d.d, s.s, d.d * s.s AS joined
FROM census_final_2020 cf
JOIN ({YELP_ZIP_ENRICHMENT_SQL}) yp ON cf.zipcode = yp.zipcode
JOIN accessibility_enriched ae ON cf.zipcode = ae.zipcode
JOIN d ON cf.zipcode = d.zipcode JOIN s ON cf.zipcode = s.zipcode
"""

ZIP_PROFILE_SQL = f"""
SELECT cf.zipcode, any_value(cf.cbsa) AS cbsa,
  {_r2('any_value(cf.percent_family_households_final)')} AS pct_fam,
  {_r2('any_value(cf.median_age_final)')} AS val_age,
  any_value(cf.majority_industry_final) AS val_ind,
  {_r2('any_value(cf.unemployment_rate_final)')} AS pct_unemp,
  {_r2('any_value(cf.mean_travel_time_to_work_minutes_final)')} AS ind_com,
  {_r2('any_value(ae.nat_walk_ind)')} AS ind_walk,
  {_r2('any_value(ae.traffic_dens_ind)')} AS ind_trf,
  any_value(yp.average_score) AS ind_yelp, any_value(yp.term_ratio) AS pct_yelp,
  {_r2('avg(zlld.bedrooms_final)')} AS avg_bd, {_r2('avg(zlld.bathrooms_final)')} AS avg_bt,
  {_r2('avg(zlld.year_built_final)')} AS avg_y, {_r2('avg(zlld.SqFt_final)')} AS avg_spft,
  {_r2('avg(zlld.price)')} AS avg_price,
  round(any_value(cf.mean_household_income_dollars_final)) AS avg_inc,
  {_r2('avg(lef.elemntary_rating_final)')} AS el, {_r2('avg(lef.middle_rating_final)')} AS md,
  {_r2('avg(lef.high_rating_final)')} AS hi
FROM {_JOIN}
GROUP BY cf.zipcode
"""

_METRO_WEIGHTED = f"""
  {_r2('avg(ae.traffic_dens_ind)')} AS ind_trf, {_r2('avg(yp.average_score)')} AS ind_yelp,
  {_r2('avg(yp.term_ratio)')} AS pct_yelp,
  {_r2('avg(zlld.bedrooms_final)')} AS avg_bd, {_r2('avg(zlld.bathrooms_final)')} AS avg_bt,
  {_r2('avg(zlld.year_built_final)')} AS avg_y, {_r2('avg(zlld.SqFt_final)')} AS avg_spft,
  {_r2('avg(zlld.price)')} AS avg_price,
  {_r2('avg(cf.mean_household_income_dollars_final)')} AS avg_inc,
  {_r2('avg(lef.elemntary_rating_final)')} AS el, {_r2('avg(lef.middle_rating_final)')} AS md,
  {_r2('avg(lef.high_rating_final)')} AS hi
"""

METRO_PROFILE_SQL = f"""
WITH w AS (SELECT cf.cbsa, {_METRO_WEIGHTED} FROM {_JOIN} GROUP BY cf.cbsa),
     z AS ({ZIP_PROFILE_SQL}),
     rep AS (SELECT cbsa, arg_min(pct_fam, zipcode) AS pct_fam, arg_min(val_age, zipcode) AS val_age,
                    arg_min(val_ind, zipcode) AS val_ind, arg_min(pct_unemp, zipcode) AS pct_unemp,
                    arg_min(ind_com, zipcode) AS ind_com, arg_min(ind_walk, zipcode) AS ind_walk
             FROM (SELECT z.* FROM z JOIN (SELECT cbsa, min(zipcode) AS zipcode FROM z GROUP BY cbsa) m
                   ON z.zipcode = m.zipcode) GROUP BY cbsa)
SELECT w.cbsa, rep.pct_fam, rep.val_age, rep.val_ind, rep.pct_unemp, rep.ind_com, rep.ind_walk,
       w.ind_trf, w.ind_yelp, w.pct_yelp, w.avg_bd, w.avg_bt, w.avg_y, w.avg_spft, w.avg_price,
       w.avg_inc, w.el, w.md, w.hi
FROM w JOIN rep ON w.cbsa = rep.cbsa
"""

METRO_PROFILE_MEAN_SQL = f"""
WITH w AS (SELECT cf.cbsa,
             {_r2('avg(cf.percent_family_households_final)')} AS pct_fam,
             {_r2('avg(cf.median_age_final)')} AS val_age,
             {_r2('avg(cf.unemployment_rate_final)')} AS pct_unemp,
             {_r2('avg(cf.mean_travel_time_to_work_minutes_final)')} AS ind_com,
             {_r2('avg(ae.nat_walk_ind)')} AS ind_walk,
             {_METRO_WEIGHTED} FROM {_JOIN} GROUP BY cf.cbsa),
     z AS ({ZIP_PROFILE_SQL}),
     v AS (SELECT cbsa, val_ind, count(*) AS n FROM z WHERE val_ind IS NOT NULL GROUP BY ALL),
     top AS (SELECT cbsa, arg_min(val_ind, (-n, val_ind)) AS val_ind FROM v GROUP BY cbsa)
SELECT w.cbsa, w.pct_fam, w.val_age, top.val_ind, w.pct_unemp, w.ind_com, w.ind_walk,
       w.ind_trf, w.ind_yelp, w.pct_yelp, w.avg_bd, w.avg_bt, w.avg_y, w.avg_spft, w.avg_price,
       w.avg_inc, w.el, w.md, w.hi
FROM w LEFT JOIN top ON w.cbsa = top.cbsa
"""


def _card_sql(metric: str, polarity: str) -> str:
    if metric == "pct_unemp":
        v, mv = _r2(f"CAST(z.{metric} AS DECIMAL(28,8)) * 100"), \
            _r2(f"CAST(m.{metric} AS DECIMAL(28,8)) * 100")
    else:
        v, mv = f"z.{metric}", f"m.{metric}"
    diff = f"(CAST({v} AS DECIMAL(28,8)) - CAST({mv} AS DECIMAL(28,8)))"
    delta = (f"CAST(CAST(trunc({diff}) AS INT) AS DOUBLE)" if metric == "val_age"
             else _r2(diff))
    return (f"SELECT z.zipcode, z.cbsa, '{metric}' AS metric, CAST({v} AS DOUBLE) AS value, "
            f"CAST({mv} AS DOUBLE) AS metro_value, {delta} AS delta, "
            f"'{polarity}' AS polarity, z.val_ind AS industry "
            f"FROM z JOIN m ON z.cbsa = m.cbsa")


ZIP_SCORECARD_SQL = (f"WITH z AS ({ZIP_PROFILE_SQL}), m AS ({METRO_PROFILE_SQL})\n"
                     + "\nUNION ALL\n".join(_card_sql(m, p) for m, p in SCORECARD_METRICS))

SCHOOL_RATING_SUMMARY_SQL = """
SELECT cbsa, zipcode, count(*) AS listings, avg(elemntary_rating_final) AS el_mean,
       avg(middle_rating_final) AS md_mean, avg(high_rating_final) AS hi_mean,
       count(*) FILTER (WHERE elemntary_rating_final IS NULL) AS el_missing,
       count(*) FILTER (WHERE middle_rating_final IS NULL) AS md_missing,
       count(*) FILTER (WHERE high_rating_final IS NULL) AS hi_missing
FROM listings_enriched_final GROUP BY cbsa, zipcode
"""


def recommendation_scorecard_sql(scored_sql: str) -> str:
    return f"""
WITH r AS ({scored_sql}), sc AS ({ZIP_SCORECARD_SQL})
SELECT r.request_id, r.status, r.zipcode, sc.metric, sc.value, sc.metro_value, sc.delta
FROM r LEFT JOIN sc ON r.status = 'ok' AND r.zipcode = sc.zipcode
"""

METRO_SCORECARD_SUMMARY_SQL = f"""
SELECT cbsa, metric, polarity, count(*) AS zips,
       CASE WHEN polarity <> 'neutral' THEN count(*) FILTER (
         WHERE (polarity = 'higher' AND delta > 0) OR (polarity = 'lower' AND delta < 0)) END
         AS better,
       CASE WHEN polarity <> 'neutral' THEN count(*) FILTER (
         WHERE (polarity = 'higher' AND delta < 0) OR (polarity = 'lower' AND delta > 0)) END
         AS worse,
       count(*) FILTER (WHERE delta = 0) AS level, avg(delta) AS mean_delta
FROM ({ZIP_SCORECARD_SQL}) WHERE delta IS NOT NULL GROUP BY cbsa, metric, polarity
"""
