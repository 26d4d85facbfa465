"""Delinquency mix projection from observed roll rates (a Markov chain)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstar.operators import servicing

MONTH = "monthly_reporting_period"

PROJECTION_SCHEMA = "step int, bucket string, projected_loans double"


def _project(steps: int):
    def project(rows: pd.DataFrame) -> pd.DataFrame:
        start = rows[rows.kind == "start"]
        shares = rows[rows.kind == "share"]
        buckets = sorted(set(start.from_bucket) | set(shares.from_bucket) | set(shares.to_bucket))
        index = {b: i for i, b in enumerate(buckets)}
        vector = np.zeros(len(buckets))
        for bucket, loans in zip(start.from_bucket, start.value):
            vector[index[bucket]] = loans
        matrix = np.zeros((len(buckets), len(buckets)))
        for source, target, share in zip(shares.from_bucket, shares.to_bucket, shares.value):
            matrix[index[source], index[target]] = share
        for bucket, i in index.items():
            if not matrix[i].any():
                matrix[i, i] = 1.0
        out = []
        for step in range(1, steps + 1):
            vector = vector @ matrix
            out.extend((step, bucket, float(vector[i])) for bucket, i in index.items())
        return pd.DataFrame(out, columns=["step", "bucket", "projected_loans"])

    return project


def delinquency_state_forecast(merged: DataFrame, steps: int = 12) -> DataFrame:
    """Project the delinquency mix `steps` months ahead.

    The start vector is the bucket mix of the latest reporting month; each
    step multiplies it by the roll-rate matrix. A bucket with no observed
    outgoing transitions keeps its loans. Spark computes both inputs from
    the merged history; they have one row per bucket or bucket pair, at most
    7 and 49 rows whatever the data size, so the repeated multiplication of
    that small matrix runs in one grouped pandas task. The projected loans of
    each step sum to the start total.
    """
    distribution = servicing.delinquency_distribution_by_month(merged)
    latest = distribution.agg(F.max(MONTH).alias(MONTH))
    start = distribution.join(latest, MONTH).select(
        F.lit("start").alias("kind"),
        F.col("bucket").alias("from_bucket"),
        F.lit(None).cast("string").alias("to_bucket"),
        F.col("loans").cast("double").alias("value"),
    )
    shares = servicing.roll_rate_matrix(merged).select(
        F.lit("share").alias("kind"), "from_bucket", "to_bucket", F.col("share").alias("value")
    )
    return (
        start.unionByName(shares)
        .groupBy(F.lit(1).alias("chain"))
        .applyInPandas(_project(steps), PROJECTION_SCHEMA)
        .orderBy("step", "bucket")
    )
