"""Cleaning and enrichment of one clinic delivery, plus its derived summaries.

Order matters and is kept: first row per key (file order), then rows with
missing required values are dropped, then orphans are cascaded down the
patient -> appointment -> treatment hierarchy, and only then are overlaps,
z-scores and statistics computed on what survived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.scalar import month_label, patient_age, to_decimal
from caremart.operators.cleaning import dedup_keep_first, drop_orphans, drop_required_nulls
from caremart.operators.metrics import add_zscore, describe_values, flag_overlaps_previous
from caremart.plans.parse import (
    PARSE_RAW_APPOINTMENTS_SQL, PARSE_RAW_PATIENTS_SQL, PARSE_RAW_TREATMENTS_SQL,
    parse_raw_appointments, parse_raw_patients, parse_raw_treatments,
)
from caremart.session import scratch_dir, stage

PATIENT_REQUIRED = ("patient_name", "gender", "dob")
APPOINTMENT_REQUIRED = ("duration_minutes",)
TREATMENT_REQUIRED = ("cost", "duration_minutes")

DEFAULT_Z_THRESHOLD = 3.0
DEFAULT_VISIT_THRESHOLD = 5
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def transform_patients(patients: DataFrame) -> DataFrame:
    """First row per patient in file order, then complete rows only."""
    parsed = parse_raw_patients(patients).drop("batch_no")
    first = dedup_keep_first(parsed, "patient_id")
    return drop_required_nulls(first, PATIENT_REQUIRED).select(
        "patient_id", "patient_name", "dob", "gender")


def transform_appointments(appointments: DataFrame, clean_patients: DataFrame) -> DataFrame:
    """First row per appointment, complete durations, known patients, overlap flag."""
    parsed = parse_raw_appointments(appointments).drop("batch_no")
    first = dedup_keep_first(parsed, "appointment_id")
    complete = drop_required_nulls(first, APPOINTMENT_REQUIRED)
    known = drop_orphans(complete, "patient_id", clean_patients, "patient_id")
    flagged = flag_overlaps_previous(known, "doctor_id", "start_time", "end_time", "src_order")
    return flagged.select("appointment_id", "patient_id", "doctor_id", "start_time",
                          "end_time", "duration_minutes", "overlaps_previous")


def complete_treatments(treatments: DataFrame) -> DataFrame:
    """First row per treatment in file order, then rows with a cost and a duration only."""
    parsed = parse_raw_treatments(treatments).drop("batch_no")
    return drop_required_nulls(dedup_keep_first(parsed, "treatment_id"), TREATMENT_REQUIRED)


def transform_treatments(treatments: DataFrame, clean_appointments: DataFrame,
                         threshold: float = DEFAULT_Z_THRESHOLD) -> DataFrame:
    """First row per treatment, complete cost and duration, surviving visits, z-scores."""
    kept = drop_orphans(complete_treatments(treatments), "appointment_id", clean_appointments, "appointment_id")
    scored = add_zscore(kept, "cost", "cost_zscore", "is_cost_outlier", threshold)
    return scored.select("treatment_id", "appointment_id", "treatment_type",
                         "duration_minutes", "cost", "cost_zscore", "is_cost_outlier")


def transform_all(raw: dict[str, DataFrame], threshold: float = DEFAULT_Z_THRESHOLD) -> dict[str, DataFrame]:
    """The three cleaned tables of one delivery, keyed like the raw tables."""
    patients = transform_patients(raw["patients"])
    appointments = transform_appointments(raw["appointments"], patients)
    treatments = transform_treatments(raw["treatments"], appointments, threshold)
    return {"patients": patients, "appointments": appointments, "treatments": treatments}


def cost_per_patient(clean_appointments: DataFrame, treatments: DataFrame) -> DataFrame:
    """Total, count and mean treatment cost per patient, unrounded.

    Treatments are first summed per appointment, so an appointment that
    carries a large share of all treatments is combined map-side before any
    shuffle; the join then sees one row per appointment. It also removes
    orphans, so complete treatments need no orphan check before.
    """
    per_visit = (treatments.groupBy("appointment_id")
                 .agg(F.sum("cost").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    visits = clean_appointments.filter(F.col("patient_id").isNotNull()).select("appointment_id", "patient_id")
    return (visits.join(per_visit, "appointment_id")
            .groupBy("patient_id")
            .agg(F.sum("_sum").alias("total_cost"), F.sum("_n").alias("treatment_count"))
            .withColumn("avg_cost", F.col("total_cost") / F.col("treatment_count")))


def frequent_visitors(clean_appointments: DataFrame, threshold: int = DEFAULT_VISIT_THRESHOLD) -> DataFrame:
    """Visits per patient and whether they exceed ``threshold`` (strictly)."""
    return (clean_appointments.filter(F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(F.count(F.lit(1)).alias("visit_count"))
            .withColumn("is_frequent_visitor", F.col("visit_count") > F.lit(threshold)))


def monthly_visit_summary(clean_appointments: DataFrame) -> DataFrame:
    """Appointments per ``yyyy-MM`` month of their start, ascending; no empty months."""
    return (clean_appointments.filter(F.col("start_time").isNotNull())
            .groupBy(month_label("start_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("appointment_count"))
            .orderBy("month"))


def summary_statistics(clean_appointments: DataFrame, clean_treatments: DataFrame,
                       exact_median: bool = True) -> DataFrame:
    """Mean, median, population stddev and count of cost and both durations.

    All values go through one search as pairs of metric and value, staged once
    for the exact medians; the three result rows are a small DataFrame.
    """
    def pairs(df: DataFrame, columns: dict[str, str]) -> DataFrame:
        items = [F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("v")) for metric, c in columns.items()]
        return df.select(F.inline(F.array(*items)))

    in_treatments = {"cost": "cost", "treatment_duration_minutes": "duration_minutes"}
    in_visits = {"appointment_duration_minutes": "duration_minutes"}
    values = pairs(clean_treatments, in_treatments).unionByName(pairs(clean_appointments, in_visits))
    if exact_median:
        values = stage(values, scratch_dir(values.sparkSession, "values"))
    return describe_values(values, [*in_treatments, *in_visits], exact_median)


def cost_outlier_report(clean_appointments: DataFrame, clean_treatments: DataFrame) -> DataFrame:
    """Treatments flagged as cost outliers, with their patient, largest deviation first."""
    visits = clean_appointments.select("appointment_id", "patient_id")
    return (clean_treatments.filter(F.col("is_cost_outlier"))
            .join(visits, "appointment_id")
            .select("treatment_id", "appointment_id", "patient_id", "treatment_type", "cost", "cost_zscore")
            .orderBy(F.desc(F.abs("cost_zscore")), "treatment_id"))


def patient_ages(clean_patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in completed years of every cleaned patient on ``as_of``."""
    return clean_patients.select("patient_id", patient_age("dob", F.lit(as_of)).alias("age"))


def cost_per_patient_from_raw(clean: dict[str, DataFrame]) -> DataFrame:
    """Spend (decimal money) and treatment count per named patient, highest first.

    Costs become decimal(12,2) before summing, as the warehouse stores them.
    Treatments are pre-aggregated per appointment and appointments per
    patient before the joins, so no hot key reaches a join unreduced.
    """
    per_visit = (clean["treatments"]
                 .groupBy("appointment_id")
                 .agg(F.sum(to_decimal("cost")).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    per_patient = (clean["appointments"].select("appointment_id", "patient_id")
                   .join(per_visit, "appointment_id")
                   .groupBy("patient_id")
                   .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    return (clean["patients"].select("patient_id", "patient_name")
            .join(per_patient, "patient_id")
            .groupBy("patient_id", "patient_name")
            .agg(F.sum("_sum").cast("decimal(22,2)").alias("total_cost"),
                 F.sum("_n").cast("bigint").alias("treatment_count"))
            .orderBy(F.desc_nulls_first("total_cost"), "patient_id"))


def patient_history(patients: DataFrame) -> DataFrame:
    """Every version of a patient's record, with the delivery that began it and the one that replaced it.

    The first row of a patient in a delivery states their record, unless it is incomplete.
    """
    stated = drop_required_nulls(dedup_keep_first(parse_raw_patients(patients), ["patient_id", "batch_no"]), PATIENT_REQUIRED)
    in_order = Window.partitionBy("patient_id").orderBy("batch_no")  # at most one row per delivery
    record = F.struct("patient_name", "dob", "gender")
    begun = stated.withColumn("_before", F.lag(record).over(in_order)).filter(~record.eqNullSafe(F.col("_before")))
    return begun.select("patient_id", F.row_number().over(in_order).alias("version_no"), "patient_name", "dob", "gender",
                        F.col("batch_no").alias("from_batch"), F.lead("batch_no").over(in_order).alias("to_batch"))


def patient_overview(clean: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF,
                     threshold: int = DEFAULT_VISIT_THRESHOLD) -> DataFrame:
    """One row per cleaned patient with age, visits, doctors, treatments and spend.

    Treatments are summed per visit and type before they meet the visits, and visits per doctor before they are
    summed per patient, so no busy visit or patient reaches a join or a distinct count unreduced.
    """
    visits = (clean["appointments"].groupBy("patient_id", "doctor_id")
              .agg(F.count("*").alias("n"), F.min("start_time").alias("first"), F.max("start_time").alias("last"))
              .groupBy("patient_id").agg(F.sum("n").alias("visit_count"), F.min("first").alias("first_visit"),
                                         F.max("last").alias("last_visit"), F.count("doctor_id").alias("doctor_count")))
    sums = [F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.sum("outliers").alias("outliers")]
    per_visit = clean["treatments"].groupBy("appointment_id", "treatment_type").agg(
        F.count("*").alias("n"), F.sum("cost").alias("cost"), F.count_if("is_cost_outlier").alias("outliers"))
    treated = (per_visit.join(clean["appointments"].select("appointment_id", "patient_id"), "appointment_id")
               .groupBy("patient_id", "treatment_type").agg(*sums))
    main = F.min(F.when(F.col("treatment_type").isNotNull(), F.struct(-F.col("n"), "treatment_type")))
    spent = treated.groupBy("patient_id").agg(*sums, main["treatment_type"].alias("main_treatment_type"))
    none = F.lit(0).cast("bigint")
    return clean["patients"].join(visits, "patient_id", "left").join(spent, "patient_id", "left").select(
        "patient_id", "patient_name", patient_age("dob", F.lit(as_of)).alias("age"),
        F.coalesce("visit_count", none).alias("visit_count"), "first_visit", "last_visit",
        F.coalesce("doctor_count", none).alias("doctor_count"),
        F.coalesce(F.col("visit_count") > threshold, F.lit(False)).alias("is_frequent_visitor"),
        F.coalesce("n", none).alias("treatment_count"), F.coalesce("cost", F.lit(0.0)).alias("total_cost"),
        F.coalesce("outliers", none).alias("outlier_count"), "main_treatment_type")


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, for the cleaned tables and their summaries.
TRANSFORM_PATIENTS_SQL = f"""
SELECT patient_id, patient_name, dob, gender FROM (
  SELECT * FROM ({PARSE_RAW_PATIENTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_order) = 1)
WHERE patient_name IS NOT NULL AND gender IS NOT NULL AND dob IS NOT NULL
"""

_KEPT_APPOINTMENTS_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({PARSE_RAW_APPOINTMENTS_SQL})
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY src_order) = 1)
WHERE duration_minutes IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM ({TRANSFORM_PATIENTS_SQL}))
"""

TRANSFORM_APPOINTMENTS_SQL = f"""
SELECT appointment_id, patient_id, doctor_id, start_time, end_time, duration_minutes,
  COALESCE(start_time < lag(end_time) OVER (PARTITION BY doctor_id ORDER BY start_time, src_order),
           false) AS overlaps_previous
FROM ({_KEPT_APPOINTMENTS_SQL})
"""

TRANSFORM_TREATMENTS_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT * FROM ({PARSE_RAW_TREATMENTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY src_order) = 1)
  WHERE cost IS NOT NULL AND duration_minutes IS NOT NULL
    AND appointment_id IN (SELECT appointment_id FROM ({TRANSFORM_APPOINTMENTS_SQL}))),
stats AS (SELECT avg(cost) AS m, stddev_pop(cost) AS s FROM kept),
scored AS (
  SELECT kept.*, CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (cost - m) / s END AS cost_zscore
  FROM kept, stats)
SELECT treatment_id, appointment_id, treatment_type, duration_minutes, cost, cost_zscore,
  abs(cost_zscore) > 3.0 AS is_cost_outlier
FROM scored
"""

COST_PER_PATIENT_SQL = f"""
SELECT a.patient_id, sum(t.cost) AS total_cost, count(*) AS treatment_count, avg(t.cost) AS avg_cost
FROM ({TRANSFORM_TREATMENTS_SQL}) t JOIN ({TRANSFORM_APPOINTMENTS_SQL}) a USING (appointment_id)
WHERE a.patient_id IS NOT NULL
GROUP BY a.patient_id
"""

FREQUENT_VISITORS_SQL = f"""
SELECT patient_id, count(*) AS visit_count, count(*) > 5 AS is_frequent_visitor
FROM ({TRANSFORM_APPOINTMENTS_SQL}) WHERE patient_id IS NOT NULL GROUP BY patient_id
"""

MONTHLY_VISIT_SUMMARY_SQL = f"""
SELECT lpad(CAST(year(start_time) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(start_time) AS VARCHAR), 2, '0') AS month,
  count(*) AS appointment_count
FROM ({TRANSFORM_APPOINTMENTS_SQL}) WHERE start_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SUMMARY_STATISTICS_SQL = f"""
WITH t AS ({TRANSFORM_TREATMENTS_SQL}), a AS ({TRANSFORM_APPOINTMENTS_SQL})
SELECT 'cost' AS metric, avg(cost) AS mean, median(cost) AS median, stddev_pop(cost) AS stddev,
  count(cost) AS count FROM t
UNION ALL
SELECT 'treatment_duration_minutes', avg(duration_minutes), median(duration_minutes),
  stddev_pop(duration_minutes), count(duration_minutes) FROM t
UNION ALL
SELECT 'appointment_duration_minutes', avg(duration_minutes), median(duration_minutes),
  stddev_pop(duration_minutes), count(duration_minutes) FROM a
"""

PATIENT_AGES_SQL = f"""
SELECT patient_id,
  CAST(year(DATE '2026-07-01') - year(dob)
       - CASE WHEN month(DATE '2026-07-01') < month(dob)
                OR (month(DATE '2026-07-01') = month(dob) AND day(DATE '2026-07-01') < day(dob))
              THEN 1 ELSE 0 END AS INTEGER) AS age
FROM ({TRANSFORM_PATIENTS_SQL})
"""

COST_PER_PATIENT_FROM_RAW_SQL = f"""
SELECT p.patient_id, p.patient_name,
  CAST(sum(CAST(CAST(t.cost AS VARCHAR) AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_cost,
  count(*) AS treatment_count
FROM ({TRANSFORM_PATIENTS_SQL}) p
JOIN ({TRANSFORM_APPOINTMENTS_SQL}) a ON a.patient_id = p.patient_id
JOIN ({TRANSFORM_TREATMENTS_SQL}) t ON t.appointment_id = a.appointment_id
GROUP BY p.patient_id, p.patient_name
ORDER BY total_cost DESC NULLS FIRST, p.patient_id
"""

COST_OUTLIER_REPORT_SQL = f"""
SELECT t.treatment_id, t.appointment_id, a.patient_id, t.treatment_type, t.cost, t.cost_zscore
FROM ({TRANSFORM_TREATMENTS_SQL}) t JOIN ({TRANSFORM_APPOINTMENTS_SQL}) a USING (appointment_id)
WHERE t.is_cost_outlier
ORDER BY abs(t.cost_zscore) DESC, t.treatment_id
"""

PATIENT_HISTORY_SQL = f"""
WITH stated AS (
  SELECT * FROM (SELECT * FROM ({PARSE_RAW_PATIENTS_SQL})
                 QUALIFY row_number() OVER (PARTITION BY patient_id, batch_no ORDER BY src_order) = 1)
  WHERE patient_name IS NOT NULL AND dob IS NOT NULL AND gender IS NOT NULL),
begun AS (
  SELECT * FROM stated WINDOW w AS (PARTITION BY patient_id ORDER BY batch_no)
  QUALIFY row_number() OVER w = 1 OR patient_name <> lag(patient_name) OVER w OR dob <> lag(dob) OVER w OR gender <> lag(gender) OVER w)
SELECT patient_id, row_number() OVER w AS version_no, patient_name, dob, gender, batch_no AS from_batch,
  lead(batch_no) OVER w AS to_batch
FROM begun WINDOW w AS (PARTITION BY patient_id ORDER BY batch_no)
"""

PATIENT_OVERVIEW_SQL = f"""
WITH p AS ({TRANSFORM_PATIENTS_SQL}), a AS ({TRANSFORM_APPOINTMENTS_SQL}), t AS ({TRANSFORM_TREATMENTS_SQL}),
ages AS ({PATIENT_AGES_SQL}), treated AS (SELECT t.*, a.patient_id FROM t JOIN a USING (appointment_id))
SELECT p.patient_id, p.patient_name, ages.age,
  (SELECT count(*) FROM a WHERE a.patient_id = p.patient_id) AS visit_count,
  (SELECT min(start_time) FROM a WHERE a.patient_id = p.patient_id) AS first_visit,
  (SELECT max(start_time) FROM a WHERE a.patient_id = p.patient_id) AS last_visit,
  (SELECT count(DISTINCT doctor_id) FROM a WHERE a.patient_id = p.patient_id) AS doctor_count,
  (SELECT count(*) FROM a WHERE a.patient_id = p.patient_id) > 5 AS is_frequent_visitor,
  (SELECT count(*) FROM treated t WHERE t.patient_id = p.patient_id) AS treatment_count,
  (SELECT coalesce(sum(cost), 0) FROM treated t WHERE t.patient_id = p.patient_id) AS total_cost,
  (SELECT count(*) FILTER (WHERE is_cost_outlier) FROM treated t WHERE t.patient_id = p.patient_id) AS outlier_count,
  (SELECT treatment_type FROM treated t WHERE t.patient_id = p.patient_id AND treatment_type IS NOT NULL
   GROUP BY treatment_type ORDER BY count(*) DESC, treatment_type LIMIT 1) AS main_treatment_type
FROM p JOIN ages USING (patient_id)
"""
