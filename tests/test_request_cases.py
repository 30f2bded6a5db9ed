"""Hand-built forms and businesses for the recommendation and top-list edge cases."""

from homescope.constants import PREFERENCE_FIELDS
from homescope.plans import places as L
from homescope.plans import recommend as R
from homescope.schemas import SCHEMAS

LABELS = {"income": "Low", "education": "School", "home_type": "Condo", "family": "No",
          "bedroom": "2", "sqft": "Small", "year_built": "Old", "school": "Low",
          "centrality": "Low", "price": "P0", "age": "A0"}
TYPES = {"income": "Income", "education": "Education", "home_type": "HomeType",
         "family": "Family", "bedroom": "Bedroom", "sqft": "Sqft", "year_built": "Yearbuilt",
         "school": "School", "centrality": "Centrality"}


def _tables(spark):
    # Made-up dictionaries for two metros, 1 ("Alpha") and 2 ("Beta"); every label codes to 0,
    # except that "P9" is a price band of metro 2 only.
    mapping = spark.createDataFrame([(t, 0, LABELS[f]) for f, t in TYPES.items()],
                                    SCHEMAS["mapping"])
    mm = spark.createDataFrame(
        [("price", c, 0, "P0") for c in (1, 2)] + [("age", c, 0, "A0") for c in (1, 2)]
        + [("price", 2, 1, "P9")], SCHEMAS["mapping_metro"])
    schools = spark.createDataFrame(
        [("10001", 1, "Alpha", 5.0, 5.0, 5.0), ("20001", 2, "Beta", 5.0, 5.0, 5.0)],
        SCHEMAS["listings_enriched_final"])
    zeros = [0] * 11
    predictions = spark.createDataFrame(
        [(1, *zeros, "30309"), (1, *zeros, "30305"), (2, *zeros, None)], SCHEMAS["predictions"])
    return schools, mapping, mm, predictions


def _request(rid, title, **changes):
    labels = dict(LABELS, **changes)
    return (rid, None, title, *[labels[f] for f in PREFERENCE_FIELDS])


def test_status_edge_cases(spark):
    schools, mapping, mm, predictions = _tables(spark)
    rows = [
        _request(1, "Alpha"),                     # duplicated grid key: smallest ZIP wins
        _request(1, "Alpha"),                     # a redelivered copy
        _request(2, "Beta"),                      # the grid row's prediction is null
        _request(3, "Gamma"),                     # metro not in the directory
        _request(4, " Alpha"),                    # titles match exactly
        _request(5, "Alpha", price="P9"),         # price band of another metro
        _request(6, "Alpha", bedroom=""),         # a blank label
        _request(7, None, bedroom=None),          # incomplete wins over unknown metro
        _request(8, "Alpha", income="low"),       # labels match with case
    ]
    requests = spark.createDataFrame(rows, SCHEMAS["requests"])
    got = {r.request_id: (r.cbsa, r.status, r.zipcode) for r in
           R.score_requests(requests, schools, mapping, mm, predictions).collect()}
    assert got == {
        1: (1, "ok", "30305"), 2: (2, "no_match", None), 3: (None, "unknown_metro", None),
        4: (None, "unknown_metro", None), 5: (1, "unknown_label", None),
        6: (None, "incomplete", None), 7: (None, "incomplete", None),
        8: (1, "unknown_label", None)}
    missing = {r.request_id: r.missing for r in R.validate_requests(requests).collect()}
    assert missing[6] == "bedroom" and missing[7] == "bedroom" and missing[1] is None


def test_top_list_ties_keep_first_names(spark):
    # Twelve made-up places with equal rating and review count, in one ZIP.
    rows = [("02134", "Food ", f"Place {c}", 4.0, 10, "Cafe", 42.0, -71.0)
            for c in "LKJIHGFEDCBA"]
    rows.append(("2134", "fun", "Park", 3.5, 2, "Parks", 0.0, -71.0))
    yelp = spark.createDataFrame(rows, SCHEMAS["yelp_zc"])
    top = L.top_businesses(yelp).collect()
    food = [r.name for r in sorted(top, key=lambda r: r.position) if r.term == "food"]
    assert food == [f"Place {c}" for c in "ABCDEFGHIJ"]
    fun = [r for r in top if r.term == "fun"]
    assert fun[0].zipcode == "02134"
    points = L.business_map_points(L.top_businesses(yelp)).collect()
    assert all(p.term == "food" for p in points) and len(points) == 10
