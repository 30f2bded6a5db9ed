"""Learned models: asking price from listing facts, and ZIP from preference codes.

Both are fitted on whole tables; fitting aggregates on the executors and
only model parameters (or a few validation figures) come back to Spark's driver.

* Price: a linear model of log price. Location enters as target encodings -
  the mean log price of the ZIP, shrunk toward its metro's mean - computed
  by group-by and joined back (one row per ZIP; adaptive execution measures
  and broadcasts it).
  Missing facts are imputed with the median and flagged, never dropped.
* Grid: a back-off frequency model from the metro and one validated code
  field to the recommended ZIP, falling back to the metro's most frequent
  ZIP. It fills in ZIPs for requests whose code combination the
  precomputed grid lacks. Fitting is a few partial aggregations and scoring
  is equi-joins, so nothing grows with metros x ZIPs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.plans.estimates import zip_metros
from homescope.schemas import GRID_CODE_COLUMNS

DETAIL_COLUMNS = ["zipcode", "bedrooms_final", "bathrooms_final", "year_built_final",
                  "SqFt_final", "price"]
NUMERIC = ["log_sqft", "bedrooms_final", "bathrooms_final", "year_built_final"]
# Pseudo-count pulling a ZIP's mean log price toward its metro's mean.
ZIP_SHRINKAGE = 5.0


@dataclass
class PriceModel:
    """A fitted price model: encodings plus the ML pipeline."""
    zip_codes: DataFrame
    metro_codes: DataFrame
    global_mean: float
    pipeline: PipelineModel

    def transform(self, rows: DataFrame) -> DataFrame:
        feats = _price_features(rows, self.zip_codes, self.metro_codes, self.global_mean)
        out = self.pipeline.transform(feats)
        return out.withColumn("predicted_price", F.exp("prediction"))


def _with_metro(detail: DataFrame, census: DataFrame) -> DataFrame:
    """Detail rows with their ZIP's metro (null when the census lacks the ZIP)."""
    return detail.join(zip_metros(census), "zipcode", "left")


def _base(rows: DataFrame) -> DataFrame:
    sqft = F.col("SqFt_final")
    return (rows.withColumn("log_sqft", F.when(sqft > 0, F.log(sqft)))
            .withColumn("label", F.when(F.col("price") > 0, F.log("price"))))


def _price_features(rows: DataFrame, zip_codes: DataFrame, metro_codes: DataFrame,
                    global_mean: float) -> DataFrame:
    out = _base(rows).join(metro_codes, "cbsa", "left")
    out = out.join(zip_codes, "zipcode", "left")
    metro = F.coalesce("metro_mean", F.lit(global_mean))
    zip_te = ((F.coalesce("zip_sum", F.lit(0.0)) + F.lit(ZIP_SHRINKAGE) * metro)
              / (F.coalesce("zip_n", F.lit(0)) + F.lit(ZIP_SHRINKAGE)))
    out = out.withColumn("metro_te", metro).withColumn("zip_te", zip_te)
    for c in NUMERIC:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
        out = out.withColumn(f"{c}_x", F.col(c).cast("double"))
    return out


def fit_price_model(detail: DataFrame, census: DataFrame, reg: float = 0.01) -> PriceModel:
    """Fit on the detail rows with a positive price."""
    rows = _base(_with_metro(detail, census)).where(F.col("label").isNotNull())
    zip_codes = rows.groupBy("zipcode").agg(F.sum("label").alias("zip_sum"),
                                            F.count(F.lit(1)).alias("zip_n"))
    metro_codes = (rows.where(F.col("cbsa").isNotNull()).groupBy("cbsa")
                   .agg(F.avg("label").alias("metro_mean")))
    global_mean = rows.agg(F.avg("label")).first()[0]
    train = _price_features(rows.drop("log_sqft", "label"), zip_codes, metro_codes, global_mean)
    imputed = [f"{c}_filled" for c in NUMERIC]
    stages = [
        Imputer(inputCols=[f"{c}_x" for c in NUMERIC], outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=["zip_te", "metro_te", *imputed,
                                   *[f"{c}_missing" for c in NUMERIC]],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                         elasticNetParam=0.0),
    ]
    pipeline = Pipeline(stages=stages).fit(train)
    return PriceModel(zip_codes, metro_codes, global_mean, pipeline)


def listing_price_predictions(detail: DataFrame, census: DataFrame) -> DataFrame:
    """Every detail row with a predicted asking price (always positive)."""
    model = fit_price_model(detail, census)
    scored = model.transform(_with_metro(detail, census))
    return scored.select(*DETAIL_COLUMNS, "predicted_price")


def median_relative_error(scored: DataFrame) -> float:
    """Median of |predicted - price| / price over rows with a positive price."""
    err = F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")
    return scored.where(F.col("price") > 0).agg(F.median(err)).first()[0]


# -- grid model ---------------------------------------------------------------

# Share of grid rows held out to choose the model's key fields.
GRID_HOLDOUT_PERCENT = 20


def _top_zip(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the most frequent ZIP (smallest on a tie), its count and the key's total."""
    return counts.groupBy(*keys).agg(
        F.min_by("pred", F.struct(-F.col("n"), F.col("pred"))).alias("top"),
        F.max("n").alias("top_n"), F.sum("n").alias("total"))


def _field_rows(df: DataFrame, chosen: list[str]) -> DataFrame:
    """One row per row and further code field: all columns of ``df``, ``field`` and ``code``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("code"))
                      for c in GRID_CODE_COLUMNS if c not in chosen])
    return df.select("*", F.inline(pairs))


def _top_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return _top_zip(df.groupBy(*keys, "pred").agg(F.count(F.lit(1)).alias("n")), keys)


@dataclass
class GridModel:
    """Back-off frequency model: the metro and all chosen code fields, then ever fewer of them."""
    fields: list[str]
    # The most frequent ZIP by metro, by metro and first field, by metro and first two, ...
    levels: list[DataFrame]

    def transform(self, keys: DataFrame) -> DataFrame:
        out = keys.withColumns({"predicted_zip": F.lit(None).cast("string"),
                                "confidence": F.lit(None).cast("double"), "basis": F.lit("metro")})
        for n, level in enumerate(self.levels):
            hit = F.col("top").isNotNull()
            basis = "+".join(self.fields[:n]) or "metro"
            out = out.join(level, ["cbsa", *self.fields[:n]], "left").withColumns({
                "predicted_zip": F.coalesce("top", "predicted_zip"),
                "confidence": F.coalesce(F.col("top_n") / F.col("total"), "confidence"),
                "basis": F.when(hit, basis).otherwise(F.col("basis")),
            }).drop("top", "top_n", "total")
        return out.select(*keys.columns, "predicted_zip", "confidence", "basis")


def fit_grid_model(predictions: DataFrame,
                   holdout_percent: int = GRID_HOLDOUT_PERCENT) -> GridModel:
    """Choose the code fields that best predict the grid's ZIP within a metro.

    Grid rows with a ZIP are split by a hash of the row. Starting from the
    metro's most frequent ZIP, the field that most improves the predictions of
    the held-out part joins the key, until none improves them. Each step scores
    all remaining fields in one job over an unpivoted copy of the rows; the
    final tables are refitted on every row.
    """
    rows = predictions.where(F.col("pred").isNotNull()).select("cbsa", *GRID_CODE_COLUMNS, "pred")
    held = F.pmod(F.xxhash64(*rows.columns), F.lit(100)) < holdout_percent
    train, valid = rows.where(~held), rows.where(held)
    fields: list[str] = []
    valid = (valid.join(_top_by(train, ["cbsa"]).select("cbsa", F.col("top").alias("known")),
                        "cbsa", "left"))
    right = F.avg(F.coalesce(F.col("known") == F.col("pred"), F.lit(False)).cast("double"))
    best = valid.select(right).first()[0] or 0.0
    while len(fields) < len(GRID_CODE_COLUMNS):
        keys = ["cbsa", *fields, "field", "code"]
        tops = _top_by(_field_rows(train, fields), keys).select(*keys, "top")
        scored = (_field_rows(valid, fields).join(tops, keys, "left")
                  .withColumn("known", F.coalesce("top", "known"))
                  .groupBy("field").agg(right.alias("share")).orderBy(F.desc("share"), "field").first())
        if scored is None or scored["share"] <= best:
            break
        best = scored["share"]
        fields.append(scored["field"])
        top = _top_by(train, ["cbsa", *fields]).select("cbsa", *fields, "top")
        valid = (valid.join(top, ["cbsa", *fields], "left")
                 .withColumn("known", F.coalesce("top", "known")).drop("top"))
    return GridModel(fields, [_top_by(rows, ["cbsa", *fields[:n]]) for n in range(len(fields) + 1)])


def missing_grid_keys(encoded: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct fully coded (cbsa, codes) keys that the grid has no ZIP for."""
    coded = encoded.where(F.col("cbsa").isNotNull())
    for c in GRID_CODE_COLUMNS:
        coded = coded.where(F.col(c).isNotNull())
    keys = coded.select("cbsa", *GRID_CODE_COLUMNS).distinct()
    known = predictions.where(F.col("pred").isNotNull()).select("cbsa", *GRID_CODE_COLUMNS)
    return keys.join(known, ["cbsa", *GRID_CODE_COLUMNS], "left_anti")


def fill_grid(model: GridModel, keys: DataFrame, census: DataFrame) -> DataFrame:
    """Predicted ZIP per missing key, with its confidence, basis and census coverage."""
    scored = model.transform(keys)
    with_census = census.select(F.col("zipcode").alias("_cz")).distinct()
    out = scored.join(with_census, scored["predicted_zip"] == with_census["_cz"],
                      "left")
    return out.select("cbsa", *GRID_CODE_COLUMNS, F.col("predicted_zip").alias("zipcode"),
                      "confidence", "basis", F.col("_cz").isNotNull().alias("has_census"))
