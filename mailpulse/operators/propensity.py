"""Open propensity: how likely a contact is to open an email.

A logistic regression over the contact's agency, destination, activation
stage and address domain, trained on whether its opens counter is above
zero. The categorical values are hashed into a fixed-width sparse vector
(``FeatureHasher``), so no vocabulary of agencies or domains is ever
gathered on the driver, however many distinct values the table holds.
Training runs as Spark ML's distributed optimisation over the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.reports import rank_by
from mailpulse.sources.schema import DEFAULT_COLUMNS, ContactColumns

FEATURES = ["f_agency", "f_destination", "f_condition", "f_domain"]


def propensity_frame(classified: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Feature columns (missing values as their own category) and the label."""

    def cat(c):
        return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("(missing)"))

    return classified.select(
        "*",
        cat(cols.agency).alias("f_agency"),
        cat(cols.destination).alias("f_destination"),
        cat(cols.condition).alias("f_condition"),
        F.coalesce(F.col("domain"), F.lit("(no valid address)")).alias("f_domain"),
        (F.col("opens_value") > 0).cast("double").alias("label"),
    )


def train_propensity(frame: DataFrame, num_features: int = 1 << 18, reg_param: float = 0.01) -> PipelineModel:
    """Fit the hashed-feature logistic regression on a propensity frame."""
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features,
                          categoricalCols=FEATURES),
            # Without standardisation the L2 penalty weighs every indicator
            # alike; standardising would inflate rare values (a domain seen
            # once) and let them overfit.
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=50, family="binomial", standardization=False),
        ]
    )
    return pipeline.fit(frame)


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """The frame with ``open_probability`` added."""
    scored = model.transform(frame)
    return scored.withColumn("open_probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def engagement_propensity(
    classified: DataFrame, cols: ContactColumns = DEFAULT_COLUMNS, holdout_share: float = 0.2
) -> DataFrame:
    """Score every contact row; train on a deterministic share of the rows.

    Rows are assigned to training or held-out by a hash of their content,
    so reruns split the same way. Output: the address as typed, the
    booking locator, the three dimensions, domain, label, open_probability and ``held_out``.
    """
    frame = propensity_frame(classified, cols).withColumn(
        "held_out",
        (F.abs(F.xxhash64(*[F.col(f"`{c}`") for c in classified.columns])) % 1000)
        < F.lit(int(holdout_share * 1000)),
    )
    model = train_propensity(frame.where(~F.col("held_out")))
    return score(model, frame).select(
        F.col(f"`{cols.email}`").alias("Email"),
        F.col(f"`{cols.locator}`").alias("Localizador"),
        F.col(f"`{cols.agency}`").alias("agency"),
        F.col(f"`{cols.destination}`").alias("Destination"),
        F.col(f"`{cols.condition}`").alias("condactivacion"),
        "domain",
        "label",
        "open_probability",
        "held_out",
    )


def engagement_lift(
    classified: DataFrame, first_scored_day: dt.date, tie: str, cols: ContactColumns = DEFAULT_COLUMNS, parts: int = 10
) -> DataFrame:
    """Whether scores put the right contacts first: openers in each tenth of the later contacts.

    Contacts created before ``first_scored_day`` train the score, the others
    are ranked by it and cut into ``parts`` equal parts, the highest scores
    first and the larger parts first. Equal scores are ordered by a hash of
    the unique column ``tie``. Columns: tenth, contacts, openers and lift
    (share of openers over that of all scored contacts, NULL without any).
    Without earlier contacts all scores are equal.
    """
    frame = propensity_frame(classified.where("metric_date IS NOT NULL"), cols).select(tie, "metric_date", "label", *FEATURES)
    earlier, later = (frame.where(c) for c in (F.col("metric_date") < first_scored_day, F.col("metric_date") >= first_scored_day))
    scored = later.withColumn("open_probability", F.lit(0.5)) if earlier.isEmpty() else score(train_propensity(earlier), later)
    order = [F.desc("open_probability"), F.xxhash64(tie).asc(), F.col(tie).asc()]
    ranked = rank_by(scored.select(tie, "label", "open_probability"), order)
    everyone = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share"))
    # The first n mod parts parts have one contact more than the others.
    place, small, more = F.col("rank") - 1, F.floor(F.col("n") / parts), F.col("n") % parts
    in_large = more * (small + 1)
    tenth = F.when(place < in_large, F.floor(place / (small + 1))).otherwise(more + F.floor((place - in_large) / small)) + 1
    # One row with the totals.
    return ranked.join(F.broadcast(everyone)).groupBy(tenth.cast("int").alias("tenth"), "share").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum("label").cast("long").alias("openers")
    ).select("tenth", "contacts", "openers", F.when(F.col("share") > 0, F.col("openers") / F.col("contacts") / F.col("share")).alias("lift"))
