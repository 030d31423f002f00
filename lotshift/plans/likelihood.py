"""Likelihood that an office site is later converted to residential use.

The conversion reports look back: they find sites that already went from
offices to housing.  This model looks forward.  Every site that is in office
use (and not yet residential) in some year is an *example* for that year; its
features describe the site as it stood then, and its label says whether the
site had a residential row within the following ``horizon`` years.  A logistic
regression fitted on the examples whose horizon lies inside the panel scores
the office sites of the stock year.

Everything is distributed:

* one aggregation per (site, year) collapses the panel (map-side partial
  aggregation, so a site holding a large share of the rows is combined in
  many tasks);
* history features and labels are windows over a site's *years*, at most one
  row per year per site, never over its raw rows;
* Spark ML fits the model with tree aggregation over the examples, which are
  checkpointed once because the optimizer passes over them many times.

Sites are split into a training and a held-out set by a hash of the site key,
so no site is seen on both sides; :func:`fit_conversion_model` reports the
held-out area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotshift.config import OFF, RES, SCRIPT, Rules
from lotshift.functions.columns import member_of, zero_to_null
from lotshift.plans.panel import use_category
from lotshift.session import cut_lineage

# Numeric features of an example, in the order they enter the model.
FEATURES = (
    "log_bldg_area",
    "office_share",
    "res_share",
    "retail_share",
    "n_lots",
    "units_res",
    "building_age",
    "years_since_alter",
    "office_years",
    "area_change",
    "ever_vacant",
    "has_split",
    "lon",
    "lat",
)

SCORE_COLUMNS = ["site_key", "as_of_year", "bldg_area", "office_area", "n_lots", "office_share", "building_age", "score"]


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the conversion-likelihood model."""

    horizon: int = 5
    held_out_share: float = 0.2
    reg_param: float = 0.01
    max_iter: int = 100


def site_years(panel: DataFrame, rules: Rules = SCRIPT) -> DataFrame:
    """One row per (site, year) of the keyed panel with its use and size.

    Rows whose site key has a missing part are left out: they cannot be told
    apart as sites.  Areas are lenient sums (NULLs ignored); ``bldg_area`` of
    0 is unknown.
    """
    keyed = panel.where(~F.col("site_key").contains("NA")).withColumn("category", use_category(rules))
    return keyed.groupBy("site_key", "year").agg(
        F.bool_or(member_of("category", [OFF])).alias("is_office"),
        F.bool_or(member_of("category", [RES])).alias("is_res"),
        F.bool_or(member_of("class_group", ["V"])).alias("is_vacant"),
        F.bool_or(F.col("parent_key").isNotNull()).alias("is_split"),
        F.count_distinct("lot_key").alias("n_lots"),
        F.sum(zero_to_null("bldg_area")).alias("bldg_area"),
        F.sum("office_area").alias("office_area"),
        F.sum("res_area").alias("res_area"),
        F.sum("retail_area").alias("retail_area"),
        F.sum("units_res").alias("units_res"),
        F.min(zero_to_null("year_built")).alias("year_built"),
        F.max(zero_to_null("year_alter1")).alias("year_alter"),
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
    )


def examples(panel: DataFrame, rules: Rules = SCRIPT, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Office site-years with their features, label and whether the label
    can be observed (the horizon ends by the stock year)."""
    by_year = site_years(panel, rules)
    history = Window.partitionBy("site_key").orderBy("year")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = history.rangeBetween(1, settings.horizon)
    before = Window.partitionBy("site_key").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    area = F.col("bldg_area")

    def share(name: str) -> F.Column:
        return F.try_divide(F.col(name), area)

    with_history = by_year.withColumns(
        {
            "office_years": F.sum(F.col("is_office").cast("int")).over(so_far),
            "ever_vacant": F.max(F.col("is_vacant").cast("int")).over(so_far),
            "has_split": F.max(F.col("is_split").cast("int")).over(so_far),
            "was_res": F.coalesce(F.max(F.col("is_res").cast("int")).over(before), F.lit(0)),
            "prev_area": F.lag("bldg_area").over(history),
            "res_ahead": F.coalesce(F.max(F.col("is_res").cast("int")).over(ahead), F.lit(0)),
        }
    )
    office = with_history.where(F.col("is_office") & ~F.col("is_res") & (F.col("was_res") == 0))
    return office.select(
        "site_key",
        F.col("year").alias("as_of_year"),
        "bldg_area",
        "office_area",
        F.log1p(area).alias("log_bldg_area"),
        share("office_area").alias("office_share"),
        share("res_area").alias("res_share"),
        share("retail_area").alias("retail_share"),
        F.col("n_lots").cast("double").alias("n_lots"),
        F.col("units_res").cast("double").alias("units_res"),
        (F.col("year") - F.col("year_built")).cast("double").alias("building_age"),
        (F.col("year") - F.col("year_alter")).cast("double").alias("years_since_alter"),
        F.col("office_years").cast("double").alias("office_years"),
        F.try_divide(area - F.col("prev_area"), F.col("prev_area")).alias("area_change"),
        F.col("ever_vacant").cast("double").alias("ever_vacant"),
        F.col("has_split").cast("double").alias("has_split"),
        "lon",
        "lat",
        F.col("res_ahead").cast("double").alias("label"),
        (F.col("year") + settings.horizon <= rules.stock_year).alias("observable"),
        (F.pmod(F.xxhash64("site_key"), F.lit(1000)) < int(round(settings.held_out_share * 1000))).alias("held_out"),
    )


@dataclass(frozen=True)
class ConversionModel:
    """A fitted model with the values that fill missing features before it."""

    pipeline: PipelineModel
    fills: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(_filled(df, self.fills))


def _pipeline(settings: ModelSettings) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                weightCol="weight",
                regParam=settings.reg_param,
                maxIter=settings.max_iter,
            ),
        ]
    )


def _finite(c: F.Column) -> F.Column:
    """``c`` with NaN and infinite values read as missing."""
    return F.when(~(F.isnan(c) | (F.abs(c) == float("inf"))), c)


def _fill_values(train: DataFrame) -> dict[str, float]:
    """Approximate median of each feature over the training rows (one
    aggregation); 0 for a feature that is missing everywhere."""
    row = train.agg(*[F.percentile_approx(_finite(F.col(n)), 0.5).alias(n) for n in FEATURES]).first()
    return {n: float(row[n]) if row[n] is not None else 0.0 for n in FEATURES}


def _filled(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    return df.withColumns({n: F.coalesce(_finite(F.col(n)), F.lit(fills[n])) for n in FEATURES})


def _balanced(train: DataFrame, pos: int, neg: int) -> DataFrame:
    """Training rows weighted so both labels carry the same total weight."""
    ratio = float(neg) / pos if pos else 1.0
    return train.withColumn("weight", F.when(F.col("label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))


def fit_conversion_model(
    examples_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> tuple[ConversionModel, dict[str, float]]:
    """Fit the model on the observable training examples; returns it with
    held-out metrics (``auc``, example and positive counts per side)."""
    labeled = cut_lineage(examples_df.where(F.col("observable")))
    sizes = labeled.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("pos")
    ).collect()
    by_side = {row["held_out"]: (row["n"], row["pos"]) for row in sizes}
    n_test, pos_test = by_side.get(True, (0, 0))
    n_train, pos_train = by_side.get(False, (0, 0))
    train = labeled.where(~F.col("held_out"))
    fills = _fill_values(train)
    fitted = _pipeline(settings).fit(_balanced(_filled(train, fills), pos_train, n_train - pos_train))
    model = ConversionModel(fitted, fills)
    auc = float("nan")
    if 0 < pos_test < n_test:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            model.transform(labeled.where(F.col("held_out")))
        )
    metrics = {
        "auc": auc,
        "n_train": float(n_train),
        "pos_train": float(pos_train),
        "n_test": float(n_test),
        "pos_test": float(pos_test),
    }
    return model, metrics


def score_sites(model: ConversionModel, examples_df: DataFrame, year: int) -> DataFrame:
    """Conversion likelihood (``score``, 0 to 1) of every office site of ``year``."""
    current = examples_df.where(F.col("as_of_year") == year)
    shown = [c for c in SCORE_COLUMNS if c in FEATURES]
    scored = model.transform(current.withColumns({f"__shown_{c}": F.col(c) for c in shown}))
    return scored.select(
        *[F.col(f"__shown_{c}").alias(c) if c in shown else F.col(c) for c in SCORE_COLUMNS[:-1]],
        vector_to_array("probability")[1].alias("score"),
    )


def conversion_likelihood(
    panel: DataFrame, rules: Rules = SCRIPT, settings: ModelSettings = ModelSettings()
) -> tuple[DataFrame, dict[str, float]]:
    """Scores of the stock year's office sites and the held-out metrics of
    the model that produced them."""
    features = cut_lineage(examples(panel, rules, settings))
    model, metrics = fit_conversion_model(features, settings)
    return score_sites(model, features, rules.stock_year), metrics


__all__ = [
    "FEATURES",
    "ConversionModel",
    "ModelSettings",
    "conversion_likelihood",
    "examples",
    "fit_conversion_model",
    "score_sites",
    "site_years",
]
