"""Reviews of stored health sessions and their scores: outliers, gaps in the pipeline, how far models agree, and drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.dedup import latest_by_key
from telemetra.operators.tables import SESSION_NATURAL_KEY
from telemetra.operators.window_anomalies import finite
from telemetra.plans_support import materialize
from telemetra.sensors import HEALTH_SENSORS

SESSION_FEATURES = ("duration_ms", "peak_payload_bytes", "mean_payload_bytes", "std_payload_bytes",
                    "impulse_payload_bytes", "count", "contact_ratio", "loading_rate")


def health_session_features(sessions: DataFrame) -> DataFrame:
    """The newest stored row of each health session with its features as doubles; those with one not finite are left out."""
    health = sessions.where(F.col("sensor_type").isin(*HEALTH_SENSORS)).select(
        *SESSION_NATURAL_KEY, "inserted_at", "event_id", *[F.col(c).cast("double") for c in SESSION_FEATURES])
    newest = latest_by_key(health, list(SESSION_NATURAL_KEY), ["inserted_at", "event_id"])
    return newest.where(finite(*SESSION_FEATURES)).drop("inserted_at", "event_id")


def session_outliers(sessions: DataFrame) -> DataFrame:
    """How far each health session stands from the others of its sensor, over eight standardised features.

    The moments that standardise are merged from partial ones, so large values lose no precision.
    A feature that hardly varies within a sensor counts as 0.
    """
    rows = health_session_features(sessions)
    moments = rows.groupBy("sensor_type").agg(*[F.struct(
        F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation"), F.max(F.abs(c)).alias("largest")).alias(f"of_{c}")
        for c in SESSION_FEATURES])

    def standardised(feature: str) -> Column:
        of = F.col(f"of_{feature}")
        return F.when(of["deviation"] <= of["largest"] / 1e6, 0.0).otherwise(
            (F.col(feature) - of["mean"]) / of["deviation"])

    # One row for each health sensor.
    scores = rows.join(F.broadcast(moments), "sensor_type").select(
        *SESSION_NATURAL_KEY, F.array(*map(standardised, SESSION_FEATURES)).alias("z"))
    sizes = F.transform("z", F.abs)
    names = F.array(*map(F.lit, SESSION_FEATURES))
    squares = F.aggregate("z", F.lit(0.0), lambda total, z: total + z * z)
    return scores.select(*SESSION_NATURAL_KEY, F.sqrt(squares / len(SESSION_FEATURES)).alias("outlier_score"),
                         F.element_at(names, F.array_position(sizes, F.array_max(sizes)).cast("int")).alias("top_feature"))


def _scored_key(rows: DataFrame) -> DataFrame:
    """Rows about health sessions with the sensor type as sessions have it, in capitals."""
    return rows.withColumn("sensor_type", F.upper("sensor_type")).where(F.col("sensor_type").isin(*HEALTH_SENSORS))


def pipeline_gaps(sessions: DataFrame, results: DataFrame, alerts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Health sessions without a result, and those with a score from ``threshold`` on that never raised an alert.

    Results and alerts are brought down to one row for each session before they are joined.
    """
    key = list(SESSION_NATURAL_KEY)
    known = sessions.where(F.col("sensor_type").isin(*HEALTH_SENSORS)).select(*key).distinct()
    scored = _scored_key(results).groupBy(*key).agg(
        F.max(F.when(~F.isnan("score"), F.col("score"))).alias("max_score"), F.lit(True).alias("scored"))
    alerted = _scored_key(alerts).select(*key).distinct().withColumn("alerted", F.lit(True))
    gap = F.when(F.col("scored").isNull(), "unscored").when(
        (F.col("max_score") >= threshold) & F.col("alerted").isNull(), "alert_missing")
    return known.join(scored, key, "left").join(alerted, key, "left").select(
        *key, gap.alias("gap"), "max_score").where("gap IS NOT NULL")


def model_agreement(results: DataFrame) -> DataFrame:
    """Labels and scores that each two model versions gave to the same sessions.

    The newest result of each version counts.  Versions are paired within each session, which has one row for each.
    """
    key = ["device_id", "session_id", "start_ts_ms", "sensor"]
    rows = results.select(*key[:3], F.lower("sensor_type").alias("sensor"), "model_version", "created_at", "event_id",
                          "label", "score")
    newest = latest_by_key(rows, [*key, "model_version"], ["created_at", "event_id", "label"])
    given = newest.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("model_version", "label", "score"))).alias("given")).where(F.size("given") > 1)
    pairs = given.select(F.posexplode("given").alias("i", "a"), "given").select(
        "a", F.explode(F.slice("given", F.col("i") + 2, F.size("given"))).alias("b"))
    return pairs.groupBy(F.col("a.model_version").alias("model_a"), F.col("b.model_version").alias("model_b"),
                         F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b")).agg(
        F.count("*").alias("sessions"), F.avg(F.col("b.score") - F.col("a.score")).alias("mean_score_gap"))


def feature_drift(sessions: DataFrame, since: datetime) -> DataFrame:
    """How far the distribution of each health session feature moved at ``since``, by the two-sample Kolmogorov-Smirnov test.

    Equal values are counted before they are sorted.  The sorted values lie in ranges, each task sums its own, and
    a range starts from the sums of those before it, so three sensors with eight features keep all tasks busy.
    """
    rows = health_session_features(sessions)
    features = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in SESSION_FEATURES]))
    new = F.col("start_ts_ms") >= int(since.timestamp() * 1000)
    counts = rows.select("sensor_type", features.alias("f"), new.alias("new")).groupBy(
        "sensor_type", "f.feature", "f.x").agg(F.count_if(~F.col("new")).alias("old"), F.count_if("new").alias("new"))
    group, sides = ["sensor_type", "feature"], ("old", "new")
    partitions = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(partitions, *group, "x").withColumn("range", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*group, "range").agg(*[F.sum(c).alias(c) for c in sides]).select(
        *group, "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sides],
        *[F.sum(c).over(whole).alias(f"{c}_sessions") for c in sides])
    here = Window.partitionBy(*group, "range").orderBy("x")
    # One row for each range and group.
    shares = ranged.select("*", *[F.sum(c).over(here).alias(f"{c}_here") for c in sides]).join(
        F.broadcast(sums), [*group, "range"]).where("old_sessions > 0 AND new_sessions > 0")
    share = {c: (F.col(f"{c}_before") + F.col(f"{c}_here")) / F.col(f"{c}_sessions") for c in sides}
    n, m = F.col("old_sessions"), F.col("new_sessions")
    return shares.groupBy(*group, "old_sessions", "new_sessions").agg(
        F.max(F.abs(share["old"] - share["new"])).alias("distance")).withColumn(
        "drifted", F.col("distance") > 1.358 * F.sqrt((n + m) / (n * m)))
