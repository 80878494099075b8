"""Analytics over the stored star schema.

Every stored row counts, repeats included, exactly as the tables hold them.
Joins to the fact table are preceded by a per-appointment aggregation, so a
visit that carries a large share of all treatments is reduced map-side and
never reaches a join or a shuffle as one hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.scalar import month_start, ratio_rounded
from caremart.operators.metrics import (
    flag_overlaps_previous, overlapping_interval_pairs, running_in_sequence, top_fraction_by_rank,
)
from caremart.plans.validation import COUNTED_CHECKS

DEFAULT_VISIT_THRESHOLD = 5
DEFAULT_TOP_FRACTION = 0.01
DEFAULT_FROM_MONTH = dt.date(2025, 1, 1)
DEFAULT_TO_MONTH = dt.date(2025, 6, 1)


def _treatments_per_visit(fact: DataFrame) -> DataFrame:
    """Per stored appointment id: treatment rows, non-null treatment ids, cost sum."""
    return fact.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("treatment_id").alias("_treatments"),
        F.sum("cost").alias("_cost"))


def treatments_in_months(fact: DataFrame, from_month: dt.date = DEFAULT_FROM_MONTH,
                         to_month: dt.date = DEFAULT_TO_MONTH) -> DataFrame:
    """Stored treatment rows with from_month <= treatment_month <= to_month.

    The filter is on the partition column, so a partitioned warehouse reads
    only the asked-for month folders and a single file skips row groups.
    """
    return fact.filter((F.col("treatment_month") >= F.lit(from_month))
                       & (F.col("treatment_month") <= F.lit(to_month)))


def common_treatments(fact: DataFrame) -> DataFrame:
    """Stored treatments per exact treatment_type text, most frequent first."""
    return (fact.groupBy("treatment_type").agg(F.count(F.lit(1)).alias("treatment_count"))
            .orderBy(F.desc("treatment_count"), F.asc_nulls_first("treatment_type")))


def avg_visits_per_patient(appointments: DataFrame) -> DataFrame:
    """Mean stored appointments per patient with at least one, to 2 decimals."""
    per_patient = appointments.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.agg(
        ratio_rounded(F.sum("n"), F.count(F.lit(1)), 2).alias("avg_visits_per_patient"))


def monthly_trends(appointments: DataFrame) -> DataFrame:
    """Stored appointments per month of start (as a timestamp), ascending."""
    return (appointments.filter(F.col("start_time").isNotNull())
            .groupBy(month_start("start_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("appointment_count"))
            .orderBy("month"))


def total_cost_per_patient(patients: DataFrame, appointments: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored spend and treatment count per (patient_id, patient_name).

    Equivalent to the three-way inner join grouped by patient, computed as
    fact per appointment -> appointments per patient -> patient rows, which
    multiplies each stored patient row by its visits' totals.
    """
    per_patient = (appointments.select("appointment_id", "patient_id")
                   .join(_treatments_per_visit(fact), "appointment_id")
                   .groupBy("patient_id")
                   .agg(F.sum("_cost").alias("_cost"), F.sum("_treatments").alias("_treatments")))
    return (patients.select("patient_id", "patient_name")
            .join(per_patient, "patient_id")
            .groupBy("patient_id", "patient_name")
            .agg(F.round(F.sum("_cost"), 2).cast("decimal(22,2)").alias("total_cost"),
                 F.sum("_treatments").cast("bigint").alias("treatment_count"))
            .orderBy(F.desc_nulls_first("total_cost"), "patient_id",
                     F.asc_nulls_first("patient_name")))


def avg_duration_by_type(fact: DataFrame) -> DataFrame:
    """Exact mean stored treatment duration per type, rounded once to 2 decimals."""
    cents = (F.col("duration_minutes") * 100).cast("decimal(38,0)")
    return (fact.filter(F.col("duration_minutes").isNotNull())
            .groupBy("treatment_type")
            .agg((ratio_rounded(F.sum(cents), F.count(F.lit(1)), 0) / 100).alias("avg_duration_minutes"))
            .orderBy(F.desc("avg_duration_minutes"), F.asc_nulls_first("treatment_type")))


def overlapping_pairs(appointments: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Every overlapping pair of one doctor's stored appointments, lower id first."""
    pairs = overlapping_interval_pairs(appointments, "doctor_id", "appointment_id",
                                       "start_time", "end_time", bucket_minutes)
    return (pairs.withColumnRenamed("appointment_id_1", "appointment_1")
                 .withColumnRenamed("appointment_id_2", "appointment_2")
                 .orderBy("doctor_id", "start_1", "appointment_1", "appointment_2"))


def frequent_patients(patients: DataFrame, appointments: DataFrame,
                      threshold: int = DEFAULT_VISIT_THRESHOLD) -> DataFrame:
    """Named patients with more than ``threshold`` stored visits, most first."""
    visits = (appointments.groupBy("patient_id")
              .agg(F.count("appointment_id").alias("_visits")))
    return (patients.select("patient_id", "patient_name")
            .join(visits, "patient_id")
            .groupBy("patient_id", "patient_name")
            .agg(F.sum("_visits").cast("bigint").alias("visit_count"))
            .filter(F.col("visit_count") > F.lit(threshold))
            .orderBy(F.desc("visit_count"), "patient_id", F.asc_nulls_first("patient_name")))


def treatments_per_doctor(appointments: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored treatments per doctor through their appointments, most first."""
    return (appointments.select("appointment_id", "doctor_id")
            .join(_treatments_per_visit(fact), "appointment_id")
            .groupBy("doctor_id")
            .agg(F.sum("_treatments").cast("bigint").alias("treatment_count"))
            .orderBy(F.desc("treatment_count"), F.asc_nulls_first("doctor_id")))


def doctor_monthly_utilisation(appointments: DataFrame) -> DataFrame:
    """Booked minutes per doctor and month of start, on how many days, and minutes per such day.

    Days are summed first, so a busy doctor reaches the second grouping as one row per day.
    """
    days = (appointments.filter(F.col("start_time").isNotNull())
            .groupBy("doctor_id", F.to_date("start_time").alias("_day"))
            .agg(F.sum("duration_minutes").alias("_minutes")))
    months = (days.groupBy("doctor_id", month_start("_day").alias("month"))
              .agg(F.sum("_minutes").cast("decimal(20,2)").alias("booked_minutes"),
                   F.count(F.lit(1)).alias("working_days")))
    return months.withColumn("minutes_per_day",
                             ratio_rounded(F.col("booked_minutes") * 100, F.col("working_days") * 100, 2))


def top_percent_cost(fact: DataFrame, fraction: float = DEFAULT_TOP_FRACTION) -> DataFrame:
    """Stored treatments within the top ``fraction`` by descending percent rank of cost."""
    rows = fact.filter(F.col("cost").isNotNull()).select("treatment_id", "treatment_type", "cost")
    return top_fraction_by_rank(rows, "cost", fraction).orderBy(F.desc("cost"), "treatment_id")


def cohort_analysis(appointments: DataFrame, fact: DataFrame) -> DataFrame:
    """Cohorts by month of first stored visit: size and mean lifetime treatments."""
    treated = (appointments.select("appointment_id", "patient_id")
               .join(_treatments_per_visit(fact), "appointment_id")
               .groupBy("patient_id").agg(F.sum("_rows").alias("_treatments")))
    cohorts = (appointments.filter(F.col("start_time").isNotNull())
               .groupBy("patient_id").agg(F.min("start_time").alias("_first")))
    return (cohorts.join(treated, "patient_id", "left")
            .groupBy(month_start("_first").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("cohort_size"),
                 ratio_rounded(F.sum(F.coalesce(F.col("_treatments"), F.lit(0))),
                               F.count(F.lit(1)), 2).alias("avg_treatments_per_patient"))
            .orderBy("cohort_month"))


def doctor_daily_load(appointments: DataFrame) -> DataFrame:
    """Per doctor and day of start: stored visits, booked minutes, visits flagged as overlapping.

    Booked minutes sum the non-null stored durations (negative ones included,
    as stored); rows without a start time are left out.
    """
    return (appointments.filter(F.col("start_time").isNotNull())
            .groupBy("doctor_id", F.to_date("start_time").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("visit_count"),
                 F.sum("duration_minutes").cast("decimal(20,2)").alias("booked_minutes"),
                 F.count_if(F.col("overlaps_previous")).alias("overlapping_visits"))
            .orderBy("doctor_id", "visit_date"))


def stored_overlap_flag_check(appointments: DataFrame) -> DataFrame:
    """Stored overlap flags against a recomputation from the stored times.

    Per doctor, visits are ordered by start time, then appointment id; a
    visit overlaps when it starts before the previous visit ends. Rows without
    a start or end are not compared. One row: rows compared, rows flagged as
    stored, rows flagged by recomputation, and rows where the two disagree.
    """
    timed = appointments.filter(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    redone = flag_overlaps_previous(timed, "doctor_id", "start_time", "end_time", "appointment_id",
                                    "_recomputed")
    stored = F.coalesce(F.col("overlaps_previous"), F.lit(False))
    return redone.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.count_if(stored).alias("stored_flagged"),
        F.count_if(F.col("_recomputed")).alias("recomputed_flagged"),
        F.count_if(stored != F.col("_recomputed")).alias("mismatched"))


def doctor_busy_periods(appointments: DataFrame) -> DataFrame:
    """Unbroken stretches in which a doctor is booked, with their visits and the most at one instant.

    Every visit adds one at its start and takes one away at its end; a stretch lasts while the running total is
    above zero. Times of one visit that overlap or touch count as one. Totals run within days and are carried over
    from day to day, so a busy doctor is spread over many tasks.
    """
    visit = Window.partitionBy("doctor_id", "appointment_id").orderBy("start_time", "end_time")
    booked = appointments.filter(F.col("end_time") > F.col("start_time")).select(
        "doctor_id", "appointment_id", "start_time", "end_time").distinct()
    until = F.max("end_time").over(visit.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.sum(F.when(F.col("start_time") <= until, 0).otherwise(1)).over(visit)
    visits = (booked.withColumn("part", apart).groupBy("doctor_id", "appointment_id", "part")
              .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")))
    edges = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")))
    steps = visits.select("doctor_id", F.inline(edges)).groupBy("doctor_id", "at").agg(F.sum("step").alias("step"))
    day = F.to_date("at")
    depth = running_in_sequence(steps, ["doctor_id"], "at", day, "step", F.sum,
                                lambda own, carried: own + F.coalesce(carried, F.lit(0)), "depth")
    begun = depth.withColumn("began", F.when((F.col("depth") > 0) & (F.col("depth") == F.col("step")), F.col("at")))
    placed = running_in_sequence(begun, ["doctor_id"], "at", day, "began", F.max, F.coalesce, "busy_from")
    periods = placed.groupBy("doctor_id", "busy_from").agg(F.max("at").alias("busy_to"), F.max("depth").alias("peak_visits"))
    counts = (visits.join(placed.select("doctor_id", F.col("at").alias("start_time"), "busy_from"), ["doctor_id", "start_time"])
              .groupBy("doctor_id", "busy_from").agg(F.countDistinct("appointment_id").alias("visit_count")))
    return periods.join(counts, ["doctor_id", "busy_from"]).select(
        "doctor_id", "busy_from", "busy_to", "visit_count", "peak_visits")


def quality_trend(audit_log: DataFrame) -> DataFrame:
    """Share of invalid rows per run and counted check, beside the latest earlier share; gaps in the log included."""
    checks = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("check_name")) for t, c, _ in COUNTED_CHECKS])
    due = audit_log.select("run_started_at").distinct().select("run_started_at", F.inline(checks))
    keys = ["run_started_at", "table_name", "check_name"]
    logged = audit_log.groupBy(*keys).agg(F.max_by(F.struct("invalid_records", "rows_in"), "audit_id").alias("row"))
    share = F.when(F.col("row.rows_in") != 0, F.lit(100.0) * F.col("row.invalid_records") / F.col("row.rows_in"))
    earlier = Window.partitionBy("table_name", "check_name").orderBy("run_started_at").rowsBetween(Window.unboundedPreceding, -1)
    return due.join(logged, keys, "left").withColumn("invalid_pct", share).select(
        *keys, F.col("row").isNotNull().alias("is_logged"), F.col("row.invalid_records").alias("invalid_records"), "invalid_pct",
        F.last("invalid_pct", ignorenulls=True).over(earlier).alias("previous_pct"))


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, over the stored tables.
TREATMENTS_IN_MONTHS_SQL = """
SELECT * FROM fact_treatment
WHERE treatment_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
"""

COMMON_TREATMENTS_SQL = """
SELECT treatment_type, count(*) AS treatment_count FROM fact_treatment
GROUP BY treatment_type ORDER BY treatment_count DESC, treatment_type NULLS FIRST
"""

AVG_VISITS_PER_PATIENT_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE floor((2 * 100 * CAST(sum(n) AS HUGEINT) + count(*)) / (2 * count(*))) / 100.0 END
       AS avg_visits_per_patient
FROM (SELECT patient_id, count(*) AS n FROM dim_appointment GROUP BY patient_id)
"""

MONTHLY_TRENDS_SQL = """
SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month, count(*) AS appointment_count
FROM dim_appointment WHERE start_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOTAL_COST_PER_PATIENT_SQL = """
SELECT p.patient_id, p.patient_name, CAST(round(sum(f.cost), 2) AS DECIMAL(22,2)) AS total_cost,
  count(f.treatment_id) AS treatment_count
FROM dim_patient p JOIN dim_appointment a ON a.patient_id = p.patient_id
JOIN fact_treatment f ON f.appointment_id = a.appointment_id
GROUP BY p.patient_id, p.patient_name
ORDER BY total_cost DESC NULLS FIRST, p.patient_id, p.patient_name NULLS FIRST
"""

AVG_DURATION_BY_TYPE_SQL = """
SELECT treatment_type,
  sign(s) * floor((2 * abs(s) + n) / (2 * n)) / 100.0 AS avg_duration_minutes
FROM (SELECT treatment_type, CAST(sum(duration_minutes * 100) AS HUGEINT) AS s, count(*) AS n
      FROM fact_treatment WHERE duration_minutes IS NOT NULL GROUP BY treatment_type)
ORDER BY avg_duration_minutes DESC, treatment_type NULLS FIRST
"""

OVERLAPPING_PAIRS_SQL = """
SELECT a1.doctor_id, a1.appointment_id AS appointment_1, a2.appointment_id AS appointment_2,
  a1.start_time AS start_1, a1.end_time AS end_1, a2.start_time AS start_2, a2.end_time AS end_2
FROM dim_appointment a1 JOIN dim_appointment a2
  ON a1.doctor_id = a2.doctor_id AND a1.appointment_id < a2.appointment_id
 AND a1.start_time < a2.end_time AND a2.start_time < a1.end_time
ORDER BY a1.doctor_id, a1.start_time
"""

FREQUENT_PATIENTS_SQL = """
SELECT p.patient_id, p.patient_name, count(a.appointment_id) AS visit_count
FROM dim_patient p JOIN dim_appointment a ON a.patient_id = p.patient_id
GROUP BY p.patient_id, p.patient_name
HAVING count(a.appointment_id) > 5
ORDER BY visit_count DESC, p.patient_id, p.patient_name NULLS FIRST
"""

TREATMENTS_PER_DOCTOR_SQL = """
SELECT a.doctor_id, count(f.treatment_id) AS treatment_count
FROM dim_appointment a JOIN fact_treatment f ON f.appointment_id = a.appointment_id
GROUP BY a.doctor_id ORDER BY treatment_count DESC, a.doctor_id
"""

TOP_PERCENT_COST_SQL = """
SELECT treatment_id, treatment_type, cost FROM (
  SELECT treatment_id, treatment_type, cost,
    rank() OVER (ORDER BY cost DESC) - 1 AS higher, count(*) OVER () AS n
  FROM fact_treatment WHERE cost IS NOT NULL)
WHERE higher <= floor(0.01 * (n - 1)) ORDER BY cost DESC
"""

COHORT_ANALYSIS_SQL = """
WITH firsts AS (
  SELECT patient_id, min(start_time) AS first_start FROM dim_appointment
  WHERE start_time IS NOT NULL GROUP BY patient_id),
treated AS (
  SELECT a.patient_id, count(*) AS n FROM dim_appointment a
  JOIN fact_treatment f ON f.appointment_id = a.appointment_id GROUP BY a.patient_id)
SELECT CAST(date_trunc('month', first_start) AS TIMESTAMP) AS cohort_month,
  count(*) AS cohort_size,
  floor((2 * 100 * CAST(sum(coalesce(t.n, 0)) AS HUGEINT) + count(*)) / (2 * count(*))) / 100.0
    AS avg_treatments_per_patient
FROM firsts LEFT JOIN treated t USING (patient_id)
GROUP BY 1 ORDER BY 1
"""

DOCTOR_DAILY_LOAD_SQL = """
SELECT doctor_id, CAST(start_time AS DATE) AS visit_date, count(*) AS visit_count,
  CAST(sum(duration_minutes) AS DECIMAL(20,2)) AS booked_minutes,
  count(*) FILTER (WHERE overlaps_previous) AS overlapping_visits
FROM dim_appointment WHERE start_time IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

STORED_OVERLAP_FLAG_CHECK_SQL = """
SELECT count(*) AS rows_compared,
  count(*) FILTER (WHERE coalesce(overlaps_previous, false)) AS stored_flagged,
  count(*) FILTER (WHERE recomputed) AS recomputed_flagged,
  count(*) FILTER (WHERE coalesce(overlaps_previous, false) <> recomputed) AS mismatched
FROM (SELECT overlaps_previous,
        coalesce(start_time < lag(end_time) OVER (PARTITION BY doctor_id ORDER BY start_time, appointment_id),
                 false) AS recomputed
      FROM dim_appointment WHERE start_time IS NOT NULL AND end_time IS NOT NULL)
"""

QUALITY_TREND_SQL = f"""
WITH checks(table_name, check_name) AS (VALUES {", ".join(f"('{t}', '{c}')" for t, c, _ in COUNTED_CHECKS)}),
due AS (SELECT * FROM (SELECT DISTINCT run_started_at FROM etl_audit_log) CROSS JOIN checks),
logged AS (
  SELECT * FROM etl_audit_log
  QUALIFY row_number() OVER (PARTITION BY run_started_at, table_name, check_name ORDER BY audit_id DESC) = 1),
shares AS (
  SELECT d.*, l.audit_id IS NOT NULL AS is_logged, l.invalid_records, 100.0::DOUBLE * l.invalid_records / nullif(l.rows_in, 0) AS pct
  FROM due d LEFT JOIN logged l USING (run_started_at, table_name, check_name))
SELECT s.*, (SELECT p.pct FROM shares p WHERE p.table_name = s.table_name AND p.check_name = s.check_name AND p.pct IS NOT NULL
             AND p.run_started_at < s.run_started_at ORDER BY p.run_started_at DESC LIMIT 1) AS previous_pct
FROM shares s
"""
