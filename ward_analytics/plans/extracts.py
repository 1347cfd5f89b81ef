"""Tables for use outside the wards: the reporting mart, pathways, billing statements, research data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.text import clean_code, dictionary_form, rtrim_spaces
from ward_analytics.functions.timeofday import date_literal
from ward_analytics.operators.ordering import lead_in_order
from ward_analytics.operators.segments import TRANSFER_ORDER, open_date
from ward_analytics.plans.admissions import distinct_admissions, stay_days
from ward_analytics.schema import EXTRACT_DAY, parse_month
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables

log = logging.getLogger(__name__)

# The mart's dimension tables and their keys, which fact rows carry under the same name.
DIMENSIONS = {
    "patients": "patient_id",
    "insurers": "insurer_id",
    "services": "service_id",
    "physicians": "physician_id",
    "units": "unit_id",
}


def admission_facts(t: HospitalTables) -> DataFrame:
    """One row per admission, with keys that exist in the dimension tables or are NULL."""
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    facts = stay_days(distinct_admissions(t.admissions)).join(rooms, "admission_room_id", "left")
    for table, key in DIMENSIONS.items():
        known = getattr(t, table).select(F.col(key).alias("_known"))
        facts = facts.join(known, F.col(key) == F.col("_known"), "left").withColumn(key, F.col("_known")).drop("_known")
    codes = t.summaries.groupBy("admission_id").agg(
        F.array_sort(F.collect_set(clean_code("opening_icd10"))).alias("opening_codes")
    )
    entries = (
        t.transfers.distinct()
        .groupBy("admission_id")
        .agg(F.count(F.lit(1)).alias("bed_entries"), F.count_distinct("room_id").alias("rooms_used"))
    )
    zero = F.lit(0).cast("long")
    return (
        facts.join(codes, "admission_id", "left")
        .join(entries, "admission_id", "left")
        .select(
            "admission_id",
            *DIMENSIONS.values(),
            "admit_day",
            "discharge_day",
            "los_days",
            F.coalesce(F.col("discharge_date") == open_date(), F.lit(False)).alias("is_open"),
            clean_code("current_icd10").alias("diagnosis"),
            F.coalesce("opening_codes", F.array().cast("array<string>")).alias("opening_codes"),
            F.coalesce("bed_entries", zero).alias("bed_entries"),
            F.coalesce("rooms_used", zero).alias("rooms_used"),
        )
    )


def check_keys(mart: str, spark: SparkSession) -> None:
    """Fails when a stored fact row has a key that its stored dimension table lacks."""
    facts = spark.read.parquet(f"{mart}/admissions")
    for table, key in DIMENSIONS.items():
        keys = facts.select(key).filter(F.col(key).isNotNull()).distinct()
        lost = keys.join(spark.read.parquet(f"{mart}/{table}"), key, "left_anti").limit(5).collect()
        if lost:
            raise ValueError(f"{key} values without a row in {table}: {[r[0] for r in lost]}")


def admission_mart(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stores the reporting mart under ``target`` (default: a new folder in the shared work
    folder), one table per dimension and ``admissions`` as facts, and returns the facts."""
    t = HospitalTables(spark, source)
    target = target or job_dir(spark, "admission-mart")
    for table in DIMENSIONS:
        getattr(t, table).write.parquet(f"{target}/{table}")
    admission_facts(t).write.parquet(f"{target}/admissions")
    check_keys(target, spark)
    return spark.read.parquet(f"{target}/admissions")


def patient_pathways(spark: SparkSession, source: str) -> DataFrame:
    """Routes through the hospital's units, such as ``30>53>190``, with their share and mean stay.

    Only the last entry before each change of unit is gathered, so an admission
    brings as many items as its route has units, however many beds it used.
    """
    t = HospitalTables(spark, source)
    units = t.rooms.select("room_id", F.col("unit_id").cast("string").alias("unit"))
    entries = t.transfers.join(units, "room_id", "left").select(
        "admission_id", *TRANSFER_ORDER, F.coalesce("unit", F.lit("?")).alias("unit")
    )
    moves = lead_in_order(
        entries, "admission_id", list(TRANSFER_ORDER), ["unit"], ["next_unit"], counted=t.transfers
    ).filter(F.col("next_unit").isNull() | (F.col("next_unit") != F.col("unit")))
    in_order = F.sort_array(F.collect_list(F.struct(*TRANSFER_ORDER, "unit")))
    routes = moves.groupBy("admission_id").agg(F.array_join(in_order["unit"], ">").alias("pathway"))
    stays = stay_days(distinct_admissions(t.admissions)).select("admission_id", "los_days")
    found = (
        routes.join(stays, "admission_id")
        .groupBy("pathway")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.avg(F.when(F.col("los_days") >= 0, F.col("los_days"))).alias("avg_los_days"),
        )
    )
    everyone = t.transfers.join(t.admissions, "admission_id", "left_semi").agg(F.count_distinct("admission_id"))
    return found.select("pathway", "admissions", (F.col("admissions") / everyone.scalar()).alias("share"), "avg_los_days")


def payers(insurers: DataFrame) -> DataFrame:
    """``insurer_id`` → ``payer_id`` and ``payer_name``: codes whose names differ in spelling only
    are one payer, named by the smallest code. A code without a name stays on its own."""
    named = insurers.filter(F.col("insurer_name").isNotNull()).withColumn("_same", dictionary_form("insurer_name"))
    merged = named.groupBy("_same").agg(
        F.min("insurer_id").alias("payer_id"), F.min_by("insurer_name", "insurer_id").alias("payer_name")
    )
    alone = insurers.filter(F.col("insurer_name").isNull())
    return (
        named.select("insurer_id", "_same")
        .join(merged, "_same")
        .select("insurer_id", "payer_id", rtrim_spaces("payer_name").alias("payer_name"))
        .union(alone.select("insurer_id", "insurer_id", "insurer_name"))
    )


def insurer_monthly_statement(
    spark: SparkSession, source: str, first_month: str = "2023-01", last_month: str = "2024-12"
) -> DataFrame:
    """Admissions, discharges and bed days per month and payer, for billing.

    Open admissions are charged up to the day of the extract. Admissions are
    counted per payer and pair of days before they are spread over months.
    """
    t = HospitalTables(spark, source)
    still_in = F.coalesce(F.col("discharge_date") == open_date(), F.lit(False))
    stays = (
        stay_days(distinct_admissions(t.admissions))
        .withColumn("charged_to", F.when(still_in, date_literal(EXTRACT_DAY)).otherwise(F.col("discharge_day")))
        .join(payers(t.insurers), "insurer_id")
        .groupBy("payer_id", "payer_name", "admit_day", "discharge_day", "charged_to")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def figures(month, admitted, discharged, days):
        return F.struct(
            month.alias("month"),
            F.lit(admitted).alias("admissions"),
            F.lit(discharged).alias("discharges"),
            days.alias("bed_days"),
        )

    def days_in(month):
        return F.datediff(F.least(F.col("charged_to"), F.add_months(month, 1)), F.greatest(F.col("admit_day"), month))

    none = F.lit(0)
    charged = F.when(
        F.col("charged_to") > F.col("admit_day"),
        F.transform(
            F.sequence(
                F.trunc("admit_day", "month"), F.trunc(F.date_sub("charged_to", 1), "month"), F.expr("INTERVAL 1 MONTH")
            ),
            lambda month: figures(month, 0, 0, days_in(month)),
        ),
    )
    events = F.array(
        figures(F.trunc("admit_day", "month"), 1, 0, none), figures(F.trunc("discharge_day", "month"), 0, 1, none)
    )
    spread = stays.select(
        "payer_id", "payer_name", "n", F.explode(F.concat(events, F.coalesce(charged, F.slice(events, 1, 0)))).alias("f")
    )
    return (
        spread.filter(F.col("f.month").between(date_literal(parse_month(first_month)), date_literal(parse_month(last_month))))
        .groupBy(F.col("f.month").alias("month"), "payer_id", "payer_name")
        .agg(*[F.sum(F.col("n") * F.col(f"f.{c}")).alias(c) for c in ("admissions", "discharges", "bed_days")])
    )


def _shared_by(rows: DataFrame, traits: list[str], patients: int) -> DataFrame:
    """Adds ``common``: whether at least ``patients`` patients share the row's traits (NULL equals NULL)."""
    groups = (
        rows.groupBy(*traits)
        .agg(F.count_distinct("patient_id").alias("_patients"))
        .filter(F.col("_patients") >= patients)
        .select(*[F.col(c).alias(f"_{c}") for c in traits], F.lit(True).alias("_common"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits]
    return rows.join(groups, same, "left").select(*rows.columns, F.coalesce("_common", F.lit(False)).alias("common"))


def research_extract(spark: SparkSession, source: str, patients: int = 5, target: str | None = None) -> DataFrame:
    """Admissions without identities, stored under ``target`` (default: a new folder in the
    shared work folder). The number withheld is logged.

    Level 1 rows carry quarter, unit and first letter of the diagnosis, shared by
    at least ``patients`` patients. Of the others, level 2 rows carry year and
    unit, shared likewise among them. The rest is withheld.
    """
    t = HospitalTables(spark, source)
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    letter = F.substring(clean_code("current_icd10"), 1, 1)
    admissions = (
        stay_days(distinct_admissions(t.admissions))
        .join(rooms, "admission_room_id", "left")
        .select(
            "patient_id",
            F.trunc("admit_day", "quarter").alias("quarter"),
            F.trunc("admit_day", "year").alias("year"),
            "unit_id",
            F.when(letter != "", letter).alias("diagnosis"),
            "los_days",
        )
    )
    fine = _shared_by(admissions, ["quarter", "unit_id", "diagnosis"], patients)
    rest = _shared_by(fine.filter(~F.col("common")).drop("common"), ["year", "unit_id"], patients)
    withheld = Observation()
    coarse = rest.observe(withheld, F.count_if(~F.col("common")).alias("admissions")).filter("common")
    released = fine.filter("common").select(
        F.lit(1).alias("level"), F.col("quarter").alias("period_start"), "unit_id", "diagnosis", "los_days"
    ).union(coarse.select(F.lit(2), "year", "unit_id", F.lit(None).cast("string"), "los_days"))
    target = target or job_dir(spark, "research-extract")
    released.write.parquet(target)
    log.warning("research extract: %d admissions withheld", withheld.get["admissions"])
    return spark.read.parquet(target)
