"""Independent audits of the stored warehouse.

They read the stored tables back rather than reuse any cleaning output, so
they catch what earlier loads left behind. Single orphan counts aggregate the
child side per key first; the anti join then sees one row per key, so a hot
key costs nothing extra. The summary and the constraints read each table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.quality import (
    failing_rows, fails, holds, key_ledger, ledger_counts, orphan_rows, refers_to, repeated_keys, rows_of_bad_keys,
)


def _orphan_rows(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows (per key, with counts) whose key matches no parent; null keys included."""
    per_key = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return per_key.join(parents, per_key[child_key] == parents["_pk"], "left_anti")


def _orphan_count(child, child_key, parent, parent_key, out_col) -> DataFrame:
    return (_orphan_rows(child, child_key, parent, parent_key)
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias(out_col)))


def audit_orphan_treatments(fact: DataFrame, appointments: DataFrame) -> DataFrame:
    """Stored treatments whose appointment is not stored."""
    return _orphan_count(fact, "appointment_id", appointments, "appointment_id", "orphan_treatment_count")


def audit_orphan_appointments(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Stored appointments whose patient is not stored."""
    return _orphan_count(appointments, "patient_id", patients, "patient_id", "orphan_appointment_count")


def audit_orphan_doctors(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Stored appointments whose doctor is not in the doctor dimension."""
    return _orphan_count(appointments, "doctor_id", doctors, "doctor_id", "orphan_doctor_count")


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrence_count"))
            .filter(F.col("occurrence_count") > 1))


def audit_duplicate_appointments(appointments: DataFrame) -> DataFrame:
    """Appointment ids stored more than once, with how often."""
    return _duplicates(appointments, "appointment_id").orderBy("appointment_id")


def audit_duplicate_treatments(fact: DataFrame) -> DataFrame:
    """Treatment ids stored more than once across all months, with how often."""
    return _duplicates(fact, "treatment_id").orderBy("treatment_id")


def audit_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Patient ids stored more than once, with how often."""
    return _duplicates(patients, "patient_id").orderBy("patient_id")


def _negative(df: DataFrame, col: str, out_col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col) < 0).cast("bigint").alias(out_col))


def audit_negative_visit_duration(appointments: DataFrame) -> DataFrame:
    return _negative(appointments, "duration_minutes", "negative_duration_count")


def audit_negative_treatment_duration(fact: DataFrame) -> DataFrame:
    return _negative(fact, "duration_minutes", "negative_treatment_duration_count")


def audit_negative_cost(fact: DataFrame) -> DataFrame:
    return _negative(fact, "cost", "negative_cost_count")


def audit_row_reconciliation(spark: SparkSession, patients: DataFrame, appointments: DataFrame,
                             fact: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Stored row counts beside the latest logged rows_out of each source table."""
    counts = (patients.agg(F.count(F.lit(1)).alias("actual_row_count"))
              .select(F.lit("patients").alias("table_name"), "actual_row_count")
              .unionByName(appointments.agg(F.count(F.lit(1)).alias("actual_row_count"))
                           .select(F.lit("appointments").alias("table_name"), "actual_row_count"))
              .unionByName(fact.agg(F.count(F.lit(1)).alias("actual_row_count"))
                           .select(F.lit("treatments").alias("table_name"), "actual_row_count")))
    latest = (audit_log.groupBy("table_name")
              .agg(F.max_by("rows_out", F.struct("logged_at", "audit_id")).alias("last_logged_rows_out")))
    return counts.join(latest, "table_name", "left").select(
        "table_name", "actual_row_count", "last_logged_rows_out")


def audit_summary(patients: DataFrame, doctors: DataFrame, appointments: DataFrame,
                  fact: DataFrame) -> DataFrame:
    """The nine audits as (check_name, failing_row_count), worst first.

    Duplicate checks count repeated keys, not rows. Every table is read once,
    for one ledger of all keys.
    """
    ledger = key_ledger([
        (patients, [holds("patient", "patient_id")]),
        (doctors, [holds("doctor", "doctor_id")]),
        (appointments, [holds("visit", "appointment_id"), refers_to("patient", "patient_id"), refers_to("doctor", "doctor_id"),
                        fails("visit duration", F.col("duration_minutes") < 0)]),
        (fact, [holds("treatment", "treatment_id"), refers_to("visit", "appointment_id"),
                fails("treatment duration", F.col("duration_minutes") < 0), fails("cost", F.col("cost") < 0)]),
    ])
    counts = ledger_counts(ledger, {
        "orphan_treatments": orphan_rows("visit", with_nulls=True),
        "orphan_appointments_patient": orphan_rows("patient", with_nulls=True),
        "orphan_appointments_doctor": orphan_rows("doctor", with_nulls=True),
        "duplicate_appointment_ids": repeated_keys("visit"),
        "duplicate_treatment_ids": repeated_keys("treatment"),
        "duplicate_patient_ids": repeated_keys("patient"),
        "negative_appointment_durations": failing_rows("visit duration"),
        "negative_treatment_durations": failing_rows("treatment duration"),
        "negative_costs": failing_rows("cost"),
    })
    return counts.select(F.col("name").alias("check_name"), F.col("n").alias("failing_row_count")).orderBy(
        F.desc("failing_row_count"), "check_name")


# Declared constraints of the star schema, checked on stored rows.
TEXT_LIMITS = (("dim_patient", "patient_name", 255), ("dim_patient", "gender", 10),
               ("fact_treatment", "treatment_type", 50))
REQUIRED_REFERENCES = {("dim_appointment", "patient_id"): "dim_patient", ("dim_appointment", "doctor_id"): "dim_doctor",
                       ("fact_treatment", "appointment_id"): "dim_appointment"}


def constraint_violations(patients: DataFrame, doctors: DataFrame, appointments: DataFrame,
                          fact: DataFrame) -> DataFrame:
    """Stored rows breaking each declared key, not-null, reference and length rule."""
    tables = {
        "dim_patient": (patients, [holds("dim_patient.pk", "patient_id")]),
        "dim_doctor": (doctors, [holds("dim_doctor.pk", "doctor_id")]),
        "dim_appointment": (appointments, [holds("dim_appointment.pk", "appointment_id"), refers_to("dim_patient.pk", "patient_id"),
                                           refers_to("dim_doctor.pk", "doctor_id")]),
        "fact_treatment": (fact, [holds("fact_treatment.pk", "treatment_id", "treatment_month"),
                                  refers_to("dim_appointment.pk", "appointment_id")]),
    }
    rules = {f"{table}.not_null_{column}": F.col(column).isNull() for table, column in REQUIRED_REFERENCES}
    rules |= {f"{table}.len_{column}": F.char_length(column) > limit for table, column, limit in TEXT_LIMITS}
    for name, broken in rules.items():
        tables[name.split(".")[0]][1].append(fails(name, broken))
    counts = {f"{table}.pk": rows_of_bad_keys(f"{table}.pk", "key", *(["also"] if table == "fact_treatment" else []))
              for table in tables}
    counts |= {name: failing_rows(name) for name in rules}
    counts |= {f"{table}.fk_{column}": orphan_rows(f"{parent}.pk", with_nulls=False)
               for (table, column), parent in REQUIRED_REFERENCES.items()}
    return ledger_counts(key_ledger(list(tables.values())), counts).select(
        F.substring_index("name", ".", 1).alias("table_name"), F.col("name").alias("constraint_name"),
        F.col("n").alias("violation_count"))


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, over the stored tables.
AUDIT_ORPHAN_TREATMENTS_SQL = """
SELECT count(*) AS orphan_treatment_count FROM fact_treatment f
WHERE NOT EXISTS (SELECT 1 FROM dim_appointment a WHERE a.appointment_id = f.appointment_id)
"""

AUDIT_ORPHAN_APPOINTMENTS_SQL = """
SELECT count(*) AS orphan_appointment_count FROM dim_appointment a
WHERE NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.patient_id = a.patient_id)
"""

AUDIT_ORPHAN_DOCTORS_SQL = """
SELECT count(*) AS orphan_doctor_count FROM dim_appointment a
WHERE NOT EXISTS (SELECT 1 FROM dim_doctor d WHERE d.doctor_id = a.doctor_id)
"""

AUDIT_DUPLICATE_APPOINTMENTS_SQL = """
SELECT appointment_id, count(*) AS occurrence_count FROM dim_appointment
GROUP BY appointment_id HAVING count(*) > 1 ORDER BY appointment_id
"""

AUDIT_DUPLICATE_TREATMENTS_SQL = """
SELECT treatment_id, count(*) AS occurrence_count FROM fact_treatment
GROUP BY treatment_id HAVING count(*) > 1 ORDER BY treatment_id
"""

AUDIT_DUPLICATE_PATIENTS_SQL = """
SELECT patient_id, count(*) AS occurrence_count FROM dim_patient
GROUP BY patient_id HAVING count(*) > 1 ORDER BY patient_id
"""

AUDIT_NEGATIVE_VISIT_DURATION_SQL = """
SELECT count(*) FILTER (WHERE duration_minutes < 0) AS negative_duration_count FROM dim_appointment
"""

AUDIT_NEGATIVE_TREATMENT_DURATION_SQL = """
SELECT count(*) FILTER (WHERE duration_minutes < 0) AS negative_treatment_duration_count FROM fact_treatment
"""

AUDIT_NEGATIVE_COST_SQL = """
SELECT count(*) FILTER (WHERE cost < 0) AS negative_cost_count FROM fact_treatment
"""

AUDIT_ROW_RECONCILIATION_SQL = """
WITH counts AS (
  SELECT 'patients' AS table_name, count(*) AS actual_row_count FROM dim_patient
  UNION ALL SELECT 'appointments', count(*) FROM dim_appointment
  UNION ALL SELECT 'treatments', count(*) FROM fact_treatment),
latest AS (
  SELECT table_name, rows_out FROM etl_audit_log
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY logged_at DESC, audit_id DESC) = 1)
SELECT c.table_name, c.actual_row_count, l.rows_out AS last_logged_rows_out
FROM counts c LEFT JOIN latest l USING (table_name)
"""

AUDIT_SUMMARY_SQL = """
SELECT * FROM (
  SELECT 'orphan_treatments' AS check_name, count(*) AS failing_row_count FROM fact_treatment f
    WHERE NOT EXISTS (SELECT 1 FROM dim_appointment a WHERE a.appointment_id = f.appointment_id)
  UNION ALL SELECT 'orphan_appointments_patient', count(*) FROM dim_appointment a
    WHERE NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.patient_id = a.patient_id)
  UNION ALL SELECT 'orphan_appointments_doctor', count(*) FROM dim_appointment a
    WHERE NOT EXISTS (SELECT 1 FROM dim_doctor d WHERE d.doctor_id = a.doctor_id)
  UNION ALL SELECT 'duplicate_appointment_ids', count(*) FROM
    (SELECT appointment_id FROM dim_appointment GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_treatment_ids', count(*) FROM
    (SELECT treatment_id FROM fact_treatment GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_patient_ids', count(*) FROM
    (SELECT patient_id FROM dim_patient GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'negative_appointment_durations', count(*) FILTER (WHERE duration_minutes < 0) FROM dim_appointment
  UNION ALL SELECT 'negative_treatment_durations', count(*) FILTER (WHERE duration_minutes < 0) FROM fact_treatment
  UNION ALL SELECT 'negative_costs', count(*) FILTER (WHERE cost < 0) FROM fact_treatment)
ORDER BY failing_row_count DESC, check_name
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'dim_patient' AS table_name, 'dim_patient.pk' AS constraint_name, count(*) AS violation_count
  FROM (SELECT patient_id, count(*) OVER (PARTITION BY patient_id) AS n FROM dim_patient)
  WHERE patient_id IS NULL OR n > 1
UNION ALL SELECT 'dim_doctor', 'dim_doctor.pk', count(*)
  FROM (SELECT doctor_id, count(*) OVER (PARTITION BY doctor_id) AS n FROM dim_doctor)
  WHERE doctor_id IS NULL OR n > 1
UNION ALL SELECT 'dim_appointment', 'dim_appointment.pk', count(*)
  FROM (SELECT appointment_id, count(*) OVER (PARTITION BY appointment_id) AS n FROM dim_appointment)
  WHERE appointment_id IS NULL OR n > 1
UNION ALL SELECT 'fact_treatment', 'fact_treatment.pk', count(*)
  FROM (SELECT treatment_id, treatment_month,
               count(*) OVER (PARTITION BY treatment_id, treatment_month) AS n FROM fact_treatment)
  WHERE treatment_id IS NULL OR treatment_month IS NULL OR n > 1
UNION ALL SELECT 'dim_appointment', 'dim_appointment.not_null_patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM dim_appointment
UNION ALL SELECT 'dim_appointment', 'dim_appointment.not_null_doctor_id', count(*) FILTER (WHERE doctor_id IS NULL) FROM dim_appointment
UNION ALL SELECT 'fact_treatment', 'fact_treatment.not_null_appointment_id', count(*) FILTER (WHERE appointment_id IS NULL) FROM fact_treatment
UNION ALL SELECT 'dim_appointment', 'dim_appointment.fk_patient_id', count(*) FROM dim_appointment a
  WHERE a.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_patient p WHERE p.patient_id = a.patient_id)
UNION ALL SELECT 'dim_appointment', 'dim_appointment.fk_doctor_id', count(*) FROM dim_appointment a
  WHERE a.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_doctor d WHERE d.doctor_id = a.doctor_id)
UNION ALL SELECT 'fact_treatment', 'fact_treatment.fk_appointment_id', count(*) FROM fact_treatment f
  WHERE f.appointment_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_appointment a WHERE a.appointment_id = f.appointment_id)
UNION ALL SELECT 'dim_patient', 'dim_patient.len_patient_name', count(*) FILTER (WHERE length(patient_name) > 255) FROM dim_patient
UNION ALL SELECT 'dim_patient', 'dim_patient.len_gender', count(*) FILTER (WHERE length(gender) > 10) FROM dim_patient
UNION ALL SELECT 'fact_treatment', 'fact_treatment.len_treatment_type', count(*) FILTER (WHERE length(treatment_type) > 50) FROM fact_treatment
"""
