"""Predictive jobs: length of stay, readmission risk, census forecast, and patient record linkage.

All training and scoring runs as Spark jobs over the whole tables; no table is
collected to the driver. Model quality is measured on later admissions held
out from training and reported both in the log and by the ``*_quality``
queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import date_literal
from ward_analytics.operators.ordering import DEFAULT_HOT_KEY_ROWS, hot_keys, lead_in_order
from ward_analytics.plans.admissions import distinct_admissions, stay_days
from ward_analytics.plans.stays import daily_midnight_census
from ward_analytics.schema import EXTRACT_DAY
from ward_analytics.sources.tables import HospitalTables

LOS_CUTOFF = dt.date(2024, 7, 1)
LOS_SCORE_END = dt.date(2024, 9, 30)

# Feature groups of the length-of-stay model, most specific first. A prediction
# uses the first group with at least ``min_support`` training admissions.
LOS_GROUPS: tuple[tuple[str, ...], ...] = (
    ("diagnosis", "unit_id", "service_id"),
    ("diagnosis", "unit_id"),
    ("diagnosis",),
    ("unit_id", "service_id"),
    ("unit_id",),
    (),
)


def admission_features(t: HospitalTables) -> DataFrame:
    """One row per admission with the values known at admission, plus its stay days."""
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    return (
        stay_days(distinct_admissions(t.admissions))
        .join(rooms, "admission_room_id", "left")
        .select(
            "admission_id",
            "patient_id",
            "admit_day",
            "discharge_day",
            "los_days",
            "insurer_id",
            "service_id",
            "physician_id",
            "unit_id",
            F.upper(F.trim("current_icd10")).alias("diagnosis"),
            F.dayofweek("admit_day").alias("weekday"),
            F.month("admit_day").alias("month"),
        )
    )


class GroupMedianModel:
    """Predicts the training median of the most specific feature group with enough support.

    Fitting is one distributed ``percentile_approx`` aggregation per feature
    group; the fitted model is a set of small group → median tables (their size
    is bounded by the number of distinct codes, not by admissions). Medians
    minimise absolute error, the measure the model is judged by.
    """

    def __init__(self, label: str, groups=LOS_GROUPS, min_support: int = 30):
        self.label = label
        self.groups = groups
        self.min_support = min_support
        self.tables: list[tuple[tuple[str, ...], DataFrame]] = []

    def fit(self, train: DataFrame) -> "GroupMedianModel":
        self.tables = []
        for keys in self.groups:
            agg = train.groupBy(*keys).agg(
                F.count(F.lit(1)).alias("support"),
                F.percentile_approx(self.label, 0.5, 10000).cast("double").alias("median"),
            )
            # The overall median is the last resort, however few rows there are.
            least = self.min_support if keys else 1
            self.tables.append((keys, agg.filter(F.col("support") >= least).drop("support")))
        return self

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        out = rows
        names = []
        for i, (keys, table) in enumerate(self.tables):
            name = f"_median_{i}"
            names.append(name)
            renamed = table.withColumnRenamed("median", name)
            if keys:
                out = out.join(renamed, list(keys), "left")
            else:
                out = out.withColumn(name, renamed.select(name).scalar())
        return out.withColumn(output, F.greatest(F.coalesce(*[F.col(n) for n in names]), F.lit(0.0))).drop(*names)


def _los_split(t: HospitalTables, cutoff: dt.date, score_end: dt.date) -> tuple[DataFrame, DataFrame]:
    rows = admission_features(t).filter(F.col("los_days").isNotNull() & (F.col("los_days") >= 0))
    train = rows.filter(F.col("admit_day") < date_literal(cutoff))
    scored = rows.filter(F.col("admit_day").between(date_literal(cutoff), date_literal(score_end)))
    return train, scored


def length_of_stay_model(
    spark: SparkSession, source: str, cutoff: dt.date = LOS_CUTOFF, score_end: dt.date = LOS_SCORE_END
) -> DataFrame:
    """Predicted length of stay for admissions from ``cutoff`` to ``score_end``, trained only on
    earlier admissions and only on values known at admission."""
    train, scored = _los_split(HospitalTables(spark, source), cutoff, score_end)
    model = GroupMedianModel("los_days").fit(train)
    return model.transform(scored, "predicted_los_days").select("admission_id", "predicted_los_days")


def length_of_stay_model_quality(
    spark: SparkSession, source: str, cutoff: dt.date = LOS_CUTOFF, score_end: dt.date = LOS_SCORE_END
) -> DataFrame:
    """Mean absolute error of the length-of-stay model on the scored admissions, against
    predicting the training median for everyone."""
    train, scored = _los_split(HospitalTables(spark, source), cutoff, score_end)
    predictions = GroupMedianModel("los_days").fit(train).transform(scored)
    median = train.agg(F.percentile_approx("los_days", 0.5, 10000).cast("double")).scalar()
    quality = predictions.agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(F.abs(F.col("los_days") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("los_days") - median)).alias("baseline_mae"),
    ).withColumn("ratio", F.col("mae") / F.col("baseline_mae"))
    return quality


READMIT_CUTOFF = dt.date(2024, 7, 1)


def readmission_examples(t: HospitalTables, window_days: int = 30) -> DataFrame:
    """Discharged admissions with features and the 30-day readmission label.

    Features describe the stay and the patient's history up to it: prior
    admissions, length of stay, number of discharge summaries, diagnosis,
    service, unit and insurer.
    """
    feats = admission_features(t)
    summaries = t.summaries.groupBy("admission_id").agg(F.count(F.lit(1)).alias("summaries"))
    ordered = lead_in_order(
        feats,
        "patient_id",
        ["admit_day", "admission_id"],
        ["admit_day"],
        ["next_admit_day"],
        position="place",
        counted=t.admissions.select("patient_id"),
    )
    rows = (
        ordered.withColumn("prior_admissions", F.col("place") - 1)
        .join(summaries, "admission_id", "left")
        .filter(F.col("discharge_day").isNotNull() & (F.col("los_days") >= 0))
    )
    gap = F.datediff("next_admit_day", "discharge_day")
    return rows.select(
        "admission_id",
        "patient_id",
        "discharge_day",
        F.coalesce(gap.between(0, window_days), F.lit(False)).cast("double").alias("label"),
        F.col("los_days").cast("double").alias("los"),
        F.col("prior_admissions").cast("double").alias("prior"),
        F.coalesce("summaries", F.lit(0)).cast("double").alias("summaries"),
        F.coalesce("diagnosis", F.lit("?")).alias("diagnosis"),
        F.coalesce(F.col("service_id").cast("string"), F.lit("?")).alias("service"),
        F.coalesce(F.col("unit_id").cast("string"), F.lit("?")).alias("unit"),
        F.coalesce(F.col("insurer_id").cast("string"), F.lit("?")).alias("insurer"),
    )


def _readmission_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cats = ["diagnosis", "service", "unit", "insurer"]
    index = StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["los", "prior", "summaries"] + [c + "_v" for c in cats], outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50)
    return Pipeline(stages=[index, onehot, assemble, model])


def _readmission_fit(t: HospitalTables, cutoff: dt.date, window_days: int):
    examples = readmission_examples(t, window_days)
    # Labels need the whole window observed before the cut-off.
    train = examples.filter(F.date_add("discharge_day", window_days) < date_literal(cutoff))
    later = examples.filter(F.col("discharge_day") >= date_literal(cutoff))
    return _readmission_pipeline().fit(train), later


def readmission_risk_model(
    spark: SparkSession, source: str, cutoff: dt.date = READMIT_CUTOFF, window_days: int = 30
) -> DataFrame:
    """Readmission risk scores for admissions discharged from ``cutoff`` on, from a logistic
    model trained on earlier discharges whose 30-day window is fully observed."""
    from pyspark.ml.functions import vector_to_array

    model, later = _readmission_fit(HospitalTables(spark, source), cutoff, window_days)
    scored = model.transform(later)
    return scored.select(
        "admission_id", "patient_id", vector_to_array("probability").getItem(1).alias("risk_score")
    )


def readmission_risk_model_quality(
    spark: SparkSession, source: str, cutoff: dt.date = READMIT_CUTOFF, window_days: int = 30
) -> DataFrame:
    """Area under the ROC curve of the readmission scores on discharges whose window closes
    before the extract day, and the readmission rate."""
    from pyspark.ml.functions import vector_to_array

    model, later = _readmission_fit(HospitalTables(spark, source), cutoff, window_days)
    observed = later.filter(F.date_add("discharge_day", window_days) < date_literal(EXTRACT_DAY))
    scored = model.transform(observed).select("label", vector_to_array("probability").getItem(1).alias("score"))
    return binned_auc(scored, "score", "label").select(
        "scored", (F.col("positives") / F.col("scored")).alias("readmission_rate"), "auc"
    )


def binned_auc(scored: DataFrame, score: str, label: str, resolution: int = 10000) -> DataFrame:
    """Area under the ROC curve from scores rounded to ``1/resolution``.

    Positives and negatives are counted per score bin (a bounded table of at
    most ``resolution + 1`` rows), then each positive is credited with the
    negatives of lower bins plus half those of its own bin. Exact for scores
    that differ by more than the bin width.
    """
    bins = scored.groupBy(F.round(F.col(score) * resolution).alias("bin")).agg(
        F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg")
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    credited = bins.select(
        "pos", "neg", (F.col("pos") * (F.coalesce(F.sum("neg").over(below), F.lit(0.0)) + F.col("neg") / 2)).alias("won")
    )
    totals = credited.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("won").alias("won"))
    return totals.select(
        (F.col("positives") + F.col("negatives")).cast("long").alias("scored"),
        "positives",
        (F.col("won") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def occupancy_forecast(
    spark: SparkSession,
    source: str,
    history_from: str = "2024-07-01",
    history_to: str = "2024-12-31",
    horizon_days: int = 28,
    weeks: int = 4,
) -> DataFrame:
    """Daily bed census per unit for the ``horizon_days`` after the history.

    Each unit's forecast is its mean midnight census over the last ``weeks``
    weeks of history, or over the whole history if it is shorter; days without
    patients count as 0. Rooms without a unit are one unit of their own.
    """
    last = dt.date.fromisoformat(history_to)
    first = max(dt.date.fromisoformat(history_from), last - dt.timedelta(days=7 * weeks - 1))
    census = daily_midnight_census(spark, source, first.isoformat(), history_to)
    return census_forecast(census, first, last, horizon_days)


def census_forecast(census: DataFrame, first: dt.date, last: dt.date, horizon_days: int) -> DataFrame:
    """The mean of ``census`` from ``first`` to ``last`` for each unit and following day."""
    used = census.filter(F.col("day").between(date_literal(first), date_literal(last)))
    horizon = F.sequence(date_literal(last + dt.timedelta(days=1)), date_literal(last + dt.timedelta(days=horizon_days)))
    level = used.groupBy("unit_id").agg((F.sum("census") / ((last - first).days + 1)).alias("forecast_census"))
    return level.select("unit_id", F.explode(horizon).alias("day"), "forecast_census")


def patient_link_keys(t: HospitalTables) -> DataFrame:
    """(patient_id, key) pairs; records sharing any key belong to one person.

    A key is an identity document with its birth date, the number without dots,
    dashes and blanks. The birth date keeps apart newborns registered under a
    parent's number. Fillers (one repeated character, ``S/N``) and documents
    without a number or birth date identify nobody.
    """
    number = F.upper(F.regexp_replace("document_no", "[^0-9A-Za-z]", ""))
    return (
        t.patient_documents.select("patient_id", "document_type", number.alias("number"), F.to_date("birth_date").alias("born"))
        .filter("born is not null and number != 'SN' and not number rlike '^(.?)\\\\1*$'")
        .select("patient_id", F.concat_ws("|", "document_type", "number", "born").alias("key"))
        .distinct()
    )


def connected_records(
    keys: DataFrame, safety_rounds: int = 10000, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Connected components of records linked through shared keys, by min-label propagation with shortcuts.

    Each round takes, per key, the smallest label of its records and gives each
    record the smallest label of its keys: two hash aggregates, never a pair
    list. The record that a label names gets the smaller label too, and every
    record then takes the label of the record that its own label names, so
    rounds grow with the logarithm of the longest chain of records, not with
    its length. Rounds continue until no label changes (labels only decrease, so this
    always ends); the keys and each round's labels are checkpointed to the
    shared folder to cut lineage. ``safety_rounds`` only guards against a
    runaway job: reaching it is an error, never a partial answer.

    A key shared by more than ``hot_key_rows`` records (a common name, a
    placeholder) would send all its records to one task when its label is
    joined back. Such keys are found once; their records take their labels
    from a broadcast of the hot keys' labels, whose size is bounded by the
    number of key rows divided by ``hot_key_rows``.
    """
    keys = keys.checkpoint(eager=True)
    hot = None
    if hot_key_rows is not None:
        hot = F.broadcast(hot_keys(keys, "key", hot_key_rows).checkpoint(eager=True))
        ordinary, crowded = keys.join(hot, "key", "left_anti"), keys.join(hot, "key", "left_semi")
    labels = keys.select("patient_id").distinct().withColumn("label", F.col("patient_id"))
    for _ in range(safety_rounds):
        per_key = keys.join(labels, "patient_id").groupBy("key").agg(F.min("label").alias("key_label"))
        if hot is None:
            reached = keys.join(per_key, "key")
        else:
            hot_labels = F.broadcast(per_key.join(hot, "key", "left_semi"))
            reached = ordinary.join(per_key, "key").unionByName(crowded.join(hot_labels, "key"))
        proposed = reached.groupBy("patient_id").agg(F.min("key_label").alias("new_label"))
        joined = labels.join(proposed, "patient_id", "left").select("patient_id", "label", F.least("label", "new_label").alias("new"))
        told = F.array(F.struct("patient_id", "label", "new"), F.struct(F.col("label").alias("patient_id"), F.lit(None).cast(keys.schema["patient_id"].dataType).alias("label"), "new"))
        hooked = joined.select(F.inline(told)).groupBy("patient_id").agg(F.max("label").alias("label"), F.min("new").alias("new")).checkpoint(eager=True)
        # Records that carry their own number lead nowhere.
        onward = hooked.filter("new < patient_id").select(F.col("patient_id").alias("new"), F.col("new").alias("further"))
        merged = hooked.join(onward, "new", "left").select("patient_id", "label", F.coalesce("further", "new").alias("new")).checkpoint(eager=True)
        changed = merged.filter(F.col("new") < F.col("label")).limit(1).count()
        labels = merged.select("patient_id", F.col("new").alias("label"))
        if not changed:
            return labels
    raise RuntimeError(f"record linkage did not settle within {safety_rounds} rounds")


def patient_record_linkage(
    spark: SparkSession, source: str, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS
) -> DataFrame:
    """Groups patient records registered more than once for one person, transitively.

    One row per patient record: ``person_id`` (the smallest patient_id of its
    group) and ``records`` (the group's size). Records that match nobody form
    a group of one.
    """
    t = HospitalTables(spark, source)
    labels = connected_records(patient_link_keys(t), hot_key_rows=hot_key_rows)
    everyone = t.patients.select("patient_id").distinct()
    linked = everyone.join(labels, "patient_id", "left").select(
        "patient_id", F.coalesce("label", "patient_id").alias("person_id")
    )
    # A grouped count (pre-reduced in every task) joined back, so one very large
    # person group never has to sit in a single window task.
    sizes = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return linked.join(sizes, "person_id").select("patient_id", "person_id", "records")


def occupancy_forecast_quality(
    spark: SparkSession,
    source: str,
    history_to: tuple[str, ...] = ("2024-05-31", "2024-07-31", "2024-09-30", "2024-11-30"),
    horizon_days: int = 28,
) -> DataFrame:
    """Backtest of the census forecast from several starting days: mean absolute error against
    the census that happened, and the error of repeating the last known day."""
    ends = [dt.date.fromisoformat(day) for day in history_to]
    first, last = min(ends) - dt.timedelta(days=27), max(ends) + dt.timedelta(days=horizon_days)
    census = daily_midnight_census(spark, source, first.isoformat(), last.isoformat())
    points = None
    for end in ends:
        following = F.sequence(date_literal(end + dt.timedelta(days=1)), date_literal(end + dt.timedelta(days=horizon_days)))
        repeated = census.filter(F.col("day") == date_literal(end)).select("unit_id", F.explode(following).alias("day"), F.col("census").alias("naive"))
        actual = census.filter(F.col("day").between(date_literal(end + dt.timedelta(days=1)), date_literal(end + dt.timedelta(days=horizon_days))))
        # Grouping instead of joining keeps the rooms without a unit together.
        parts = (
            census_forecast(census, end - dt.timedelta(days=27), end, horizon_days)
            .unionByName(repeated, allowMissingColumns=True)
            .unionByName(actual.select("unit_id", "day", F.col("census").alias("actual")), allowMissingColumns=True)
        )
        found = parts.groupBy("unit_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("forecast_census", "naive", "actual")])
        points = found if points is None else points.unionByName(found)
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("actual") - F.col("forecast_census"))).alias("mae"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
    )


__all__ = [
    "GroupMedianModel",
    "connected_records",
    "length_of_stay_model",
    "length_of_stay_model_quality",
    "occupancy_forecast",
    "occupancy_forecast_quality",
    "patient_record_linkage",
    "readmission_risk_model",
    "readmission_risk_model_quality",
]
