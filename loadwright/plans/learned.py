"""Jobs that learn from past loads: unusual prices, and how likely a line is to be corrected later.

Both learn with group-bys over the whole history and score with joins against
small per-value tables, so training and scoring stay distributed; nothing is
collected to the driver but a few scalars.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.keys import folded
from loadwright.operators.sizing import join_checked
from loadwright.plans.report import LINE_ID, all_weeks_report
from loadwright.session import materialize
from loadwright.sources.exports import file_facts
from loadwright.sources.tables import read_table, table_scan

# ----------------------------------------------------------------------------- unusual prices

# Robust z-score above which a price counts as far from the usual one (about 5 standard deviations).
Z_LIMIT = 5.0
MIN_OBSERVATIONS = 5


def usual_amounts(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per brand item: observations, median unit price and cost, and their median absolute deviations."""
    med = (rows.groupBy("Product")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("UnitPrice", 0.5, accuracy).alias("usual_price"),
                F.percentile_approx("UnitCost", 0.5, accuracy).alias("usual_cost")))
    dev = (rows.join(med, "Product")
           .groupBy("Product")
           .agg(F.percentile_approx(F.abs(F.col("UnitPrice") - F.col("usual_price")), 0.5, accuracy).alias("price_mad"),
                F.percentile_approx(F.abs(F.col("UnitCost") - F.col("usual_cost")), 0.5, accuracy).alias("cost_mad")))
    return med.join(dev, "Product")


def _robust_z(value: Column, usual: Column, mad: Column) -> Column:
    floor = F.greatest(mad, F.abs(usual) * F.lit(0.05), F.lit(0.01))
    return (F.lit(0.6745) * F.abs(value - usual) / floor).cast("double")


def unit_price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines whose unit price or cost lies far from the brand item's usual value.

    The usual value is the median over stored rows and every loaded line of
    the item; distance is a robust z-score (0.6745 x deviation / median
    absolute deviation, with a floor of 5% of the median, so that ordinary
    price changes are not flagged; a price 37% or more away from the usual one is).
    """
    stored = table_scan(spark, folder).select("Product", "UnitPrice", "UnitCost")
    # Read for the medians, for the deviations from them and for the scores: cleaned once for all three.
    report = materialize(all_weeks_report(spark, folder).select(*LINE_ID, "Record", "Product", "UnitPrice", "UnitCost"))
    seen = stored.unionByName(report.select("Product", "UnitPrice", "UnitCost")).where(F.col("Product").isNotNull())
    usual = usual_amounts(seen).where(F.col("n") >= MIN_OBSERVATIONS)
    scored = (report.join(usual, "Product")
              .withColumn("price_z", _robust_z(F.col("UnitPrice"), F.col("usual_price"), F.col("price_mad")))
              .withColumn("cost_z", _robust_z(F.col("UnitCost"), F.col("usual_cost"), F.col("cost_mad"))))
    far = (F.coalesce(F.col("price_z") > Z_LIMIT, F.lit(False)) | F.coalesce(F.col("cost_z") > Z_LIMIT, F.lit(False)))
    return scored.where(far).select(*LINE_ID, "Record", "Product", "UnitPrice", "usual_price", F.round("price_z", 2).alias("price_z"),
                                    "UnitCost", "usual_cost", F.round("cost_z", 2).alias("cost_z"))


# ----------------------------------------------------------------------------- correction likelihood

# Line traits whose correction rates differ: the kind of shipped quantity (credits are rarely
# corrected, missing quantities often) and whether the line shipped less than ordered. Per-item and
# per-store rates were tried and made held-out predictions worse: too few lines per value.
FEATURES = ("shipped_kind", "short_shipped")
SMOOTHING = 50.0


def _features(df: DataFrame) -> DataFrame:
    kind = (F.when(F.col("Shipped").isNull(), "missing").when(F.col("Shipped") < 0, "credit")
            .when(F.col("Shipped") == 0, "zero").otherwise("shipped"))
    short = F.when(F.col("Ordered").isNull() | F.col("Shipped").isNull(), "unknown") \
        .when(F.col("Shipped") < F.col("Ordered"), "short").otherwise("full")
    return df.withColumn("shipped_kind", kind).withColumn("short_shipped", short)


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded lines with `corrected`: a later file reports their key with another Shipped.

    The last report of each folded key is found with one aggregation
    (partial per map task, so a hot key costs one row per task), then joined
    back to the lines. These are cleaned once for both, and only the columns
    that predictions need are kept.
    """
    files = file_facts(read_table(spark, folder, "export_files")).select("file_id", "received_at")
    lines = materialize(all_weeks_report(spark, folder, with_week=True).join(files, "file_id")
                        .select(*LINE_ID, "Record", "Ordered", "Shipped", "week", "received_at")).withColumn("key", folded("Record"))
    arrival = F.struct("received_at", "file_id", "line_no")
    last = lines.groupBy("key").agg(F.max_by(F.struct(F.col("file_id").alias("last_file"),
                                                      F.col("Shipped").alias("last_shipped")), arrival).alias("last"))
    out = lines.join(last, "key")
    corrected = (F.col("last.last_file") != F.col("file_id")) & ~F.col("last.last_shipped").eqNullSafe(F.col("Shipped"))
    return _features(out.withColumn("corrected", corrected.cast("int")).drop("last"))


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def fit_correction_model(train: DataFrame) -> tuple[float, DataFrame]:
    """Base rate and, per (feature, value), the smoothed log-odds shift from the base rate."""
    base = train.agg(F.avg("corrected")).first()[0] or 0.0
    base = min(max(base, 1e-6), 1 - 1e-6)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                                for f in FEATURES]))
    counts = (train.select("corrected", pairs.alias("fv")).groupBy("fv.feature", "fv.value")
              .agg(F.sum("corrected").alias("hits"), F.count(F.lit(1)).alias("n")))
    rate = (F.col("hits") + F.lit(SMOOTHING * base)) / (F.col("n") + F.lit(SMOOTHING))
    shift = F.log(rate / (1 - rate)) - F.lit(_logit(base))
    return base, counts.select("feature", "value", shift.alias("shift"))


def score_lines(lines: DataFrame, base: float, model: DataFrame) -> DataFrame:
    """Add `likelihood`: the base log-odds plus the shift of each feature value, through a sigmoid.

    Each feature's table has one row per value seen in training (stores,
    items): joined with a size check, broadcast when small.
    """
    out = lines.withColumn("_logit", F.lit(_logit(base)))
    for f in FEATURES:
        table = model.where(F.col("feature") == f).select(F.col("value").alias(f"_{f}"), F.col("shift").alias(f"_s_{f}"))
        out = join_checked(out.withColumn(f"_{f}", F.col(f).cast("string")), table, f"_{f}", "left")
        out = out.withColumn("_logit", F.col("_logit") + F.coalesce(F.col(f"_s_{f}"), F.lit(0.0))).drop(f"_{f}", f"_s_{f}")
    return out.withColumn("likelihood", (1 / (1 + F.exp(-F.col("_logit")))).cast("double")).drop("_logit")


def correction_likelihood(spark: SparkSession, folder: str, horizon_weeks: int = 4) -> DataFrame:
    """For lines of the newest weeks, the chance a later export corrects their shipped quantity.

    Learned from older weeks, whose corrections have had time to arrive; the
    newest `horizon_weeks` weeks are scored.
    """
    # Read for the newest week, the base rate, the model and the scores: labelled once for all of them.
    lines = materialize(labelled_lines(spark, folder).select(*LINE_ID, "Record", "week", "corrected", *FEATURES))
    newest = lines.agg(F.max("week")).first()[0]
    if newest is None:
        return lines.select(*LINE_ID, "Record", "week").withColumn("likelihood", F.lit(None).cast("double"))
    cutoff = newest - dt.timedelta(weeks=horizon_weeks)
    base, model = fit_correction_model(lines.where(F.col("week") <= F.lit(cutoff)))
    recent = lines.where(F.col("week") > F.lit(cutoff))
    return score_lines(recent, base, model).select(*LINE_ID, "Record", "week", "likelihood")
