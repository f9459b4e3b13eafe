"""Learned views of the funnel with Spark MLlib: purchase propensity, per-segment uplift of each
treatment over control, and engagement clusters of cohort users. Training and scoring are
distributed (MLlib optimisers aggregate gradients across executors); only model coefficients
and the handful of category labels live on the Spark driver."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.spec import ExperimentConfig

SEGMENTS = ["tier", "age_segment", "tenure"]


def _categorical(columns: list[str]) -> list:
    indexed = [f"{c}_idx" for c in columns]
    return [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep"),
    ]


def _probability_of_one(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


def purchase_propensity(funnel: DataFrame) -> DataFrame:
    """Probability that a cohort row ends in a purchase, from its segment and exposure features,
    by logistic regression trained on rows whose unit_id mod 5 is not 0 (the rest are held out
    for evaluation) and applied to every row."""
    categorical = ["variant", *SEGMENTS]
    numeric = ["view_flag", "confirm_flag", "adjusted_confirm", "contact_any_flag"]
    rows = funnel.select(
        "unit_id", *categorical, "purchase_flag",
        F.col("view_flag").cast("double").alias("view_flag"),
        F.col("confirm_flag").cast("double").alias("confirm_flag"),
        F.col("adjusted_confirm_flag").cast("double").alias("adjusted_confirm"),
        F.col("contact_any_flag").cast("double").alias("contact_any_flag"),
        F.col("purchase_flag").cast("double").alias("label"),
    )
    pipeline = Pipeline(
        stages=[
            *_categorical(categorical),
            VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
        ]
    )
    model = pipeline.fit(rows.where(F.pmod(F.col("unit_id"), F.lit(5)) != 0))
    scored = model.transform(rows)
    return scored.select(
        "unit_id", "variant", *SEGMENTS, "purchase_flag", _probability_of_one(scored).alias("probability")
    )


def uplift_by_segment(funnel: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Learned purchase probability of each segment under each treatment and under control, and
    their difference (uplift). One logistic model with variant, segment and variant-by-segment
    features is trained on all cohort rows and scored on every observed segment under every
    variant, so a sparse cell borrows strength from its row and column."""
    crossed = [f"variant_x_{d}" for d in SEGMENTS]
    categorical = ["variant", *SEGMENTS, *crossed]

    def features(df: DataFrame) -> DataFrame:
        return df.select(
            "*", *[F.concat_ws("|", F.col("variant"), F.col(d)).alias(f"variant_x_{d}") for d in SEGMENTS]
        )

    rows = features(funnel.select("variant", *SEGMENTS, F.col("purchase_flag").cast("double").alias("label")))
    pipeline = Pipeline(
        stages=[
            *_categorical(categorical),
            VectorAssembler(inputCols=[f"{c}_vec" for c in categorical], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(rows)
    cells = funnel.groupBy(*SEGMENTS, "variant").agg(F.count(F.lit(1)).alias("n_rows"))
    segments = funnel.select(*SEGMENTS).distinct()
    names = F.array(*[F.lit(v.name) for v in cfg.variants])
    grid = features(segments.select(*SEGMENTS, F.explode(names).alias("variant")))
    scored = model.transform(grid)
    probs = scored.select(*SEGMENTS, "variant", _probability_of_one(scored).alias("p"))
    control = probs.where(F.col("variant") == F.lit(cfg.control.name)).select(
        *SEGMENTS, F.col("p").alias("control_probability")
    )
    treated = probs.where(F.col("variant") != F.lit(cfg.control.name))
    return (
        treated.join(control, SEGMENTS, "inner")
        .join(cells, [*SEGMENTS, "variant"], "left")
        .select(
            "variant",
            *SEGMENTS,
            F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
            "control_probability",
            F.col("p").alias("treatment_probability"),
            (F.col("p") - F.col("control_probability")).alias("uplift"),
        )
    )


def engagement_clusters(features: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means clusters of cohort users from log-scaled, standardised click, session, offer-page
    and revenue features. `features` has unit_id, variant, clicks, sessions, offer_events,
    revenue."""
    raw = ["clicks", "sessions", "offer_events", "revenue"]
    logged = features.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in raw]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in raw], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("unit_id", "variant", F.col("cluster").cast("int").alias("cluster"), *raw)
