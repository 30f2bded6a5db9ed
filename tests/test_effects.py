"""Measured values behind each preference option."""

import pytest

from homescope import jobs
from homescope.plans import effects as E
from homescope.plans import profiles as Z
from homescope.plans import recommend as R
from homescope.schemas import GRID_CODE_COLUMNS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    sql = E.preference_effects_sql(R.COMBINE_PREDICTIONS_SQL, Z.ZIP_PROFILE_SQL)
    assert assert_same(jobs.preference_effects(spark, source), sql, source) > 0


def test_each_combination_counts(spark):
    """A ZIP counts as often as it is recommended; unknown and unmeasured ZIPs count as combinations only."""
    columns = ", ".join(f"{c} int" for c in GRID_CODE_COLUMNS)
    keys = [(1, "a"), (1, "a"), (1, "b"), (1, "gone"), (2, "c"), (2, None)]
    grid = spark.createDataFrame([(7, code, *[0] * 10, pred) for code, pred in keys],
                                 f"cbsa int, {columns}, pred string")
    measures = list(E.EFFECT_MEASURES.values())
    profile = spark.createDataFrame(
        [("a", 10.0, *[1.0] * 8), ("b", 40.0, *[None] * 8), ("c", None, *[None] * 8)],
        "zipcode string, " + ", ".join(f"{m} double" for m in measures))
    found = {(r.preference, r.code): (r.combinations, r.measured, r.mean_value)
             for r in E.preference_effects(grid, profile).collect()}
    assert found[("income", 1)] == (4, 3, 20.0)
    assert found[("income", 2)] == (1, 0, None)
    assert found[("age", 0)] == (5, 2, 1.0)
    assert len(found) == 10
