"""Typed views of the raw clinic deliveries, one output row per input row.

Missing-value tokens become null, names are tidied, and dates, times and
float-written ids are parsed tolerantly; nothing is deduplicated here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caremart.functions.scalar import (
    duration_minutes, nan_to_null, normalize_name, null_if_missing, nullable_id,
    parse_date, parse_timestamp,
)


def parse_raw_patients(patients: DataFrame) -> DataFrame:
    """src_order, batch_no, patient_id, tidied patient_name, parsed dob, gender."""
    return patients.select(
        "src_order", "batch_no", "patient_id",
        normalize_name(null_if_missing("patient_name")).alias("patient_name"),
        parse_date(null_if_missing("dob")).alias("dob"),
        null_if_missing("gender").alias("gender"),
    )


def parse_raw_appointments(appointments: DataFrame) -> DataFrame:
    """Appointments with integer patient ids, naive times and signed duration."""
    start = parse_timestamp(null_if_missing("start_time"))
    end = parse_timestamp(null_if_missing("end_time"))
    return (appointments.select(
        "src_order", "batch_no", "appointment_id",
        nullable_id(null_if_missing("patient_id")).alias("patient_id"),
        "doctor_id",
        start.alias("start_time"),
        end.alias("end_time"))
        .withColumn("duration_minutes", duration_minutes("start_time", "end_time")))


def parse_raw_treatments(treatments: DataFrame) -> DataFrame:
    """Treatments with not-a-number values and missing-value tokens as null."""
    return treatments.select(
        "src_order", "batch_no", "treatment_id", "appointment_id",
        null_if_missing("treatment_type").alias("treatment_type"),
        nan_to_null("duration_minutes").alias("duration_minutes"),
        nan_to_null("cost").alias("cost"),
    )


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, for the three typed views, over the raw tables.
MISSING_TOKENS_SQL = ("('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', "
                      "'-NaN', '-nan', '<NA>', '#NA', '#N/A')")

PARSE_RAW_PATIENTS_SQL = f"""
SELECT src_order, batch_no, patient_id,
  array_to_string(list_transform(
      regexp_extract_all(regexp_replace(nm, '^[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g'),
                         '(\\p{{L}}+|\\P{{L}}+)', 1),
      lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2))
                ELSE r END), '') AS patient_name,
  CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(d AS DATE)
       WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(TRY_CAST(d AS TIMESTAMP) AS DATE)
       WHEN regexp_full_match(d, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN TRY_CAST(substr(d, 7, 4) || '-' || substr(d, 1, 2) || '-' || substr(d, 4, 2) AS DATE)
  END AS dob,
  g AS gender
FROM (SELECT src_order, batch_no, patient_id,
        CASE WHEN patient_name IN {MISSING_TOKENS_SQL} THEN NULL ELSE patient_name END AS nm,
        CASE WHEN dob IN {MISSING_TOKENS_SQL} THEN NULL ELSE dob END AS d,
        CASE WHEN gender IN {MISSING_TOKENS_SQL} THEN NULL ELSE gender END AS g
      FROM patients)
"""

_TS_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
            THEN TRY_CAST({c} AS TIMESTAMP)
       WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(substr({c}, 7, 4) || '-' || substr({c}, 1, 2) || '-' || substr({c}, 4, 2)
                          || ' ' || substr({c}, 12, 5) || ':00' AS TIMESTAMP)
  END"""

PARSE_RAW_APPOINTMENTS_SQL = f"""
SELECT src_order, batch_no, appointment_id, patient_id, doctor_id, start_time, end_time,
  date_diff('microsecond', start_time, end_time) / 60000000.0 AS duration_minutes
FROM (
  SELECT src_order, batch_no, appointment_id,
    CASE WHEN regexp_full_match(p, '[+-]?[0-9]+([.]0*)?')
         THEN TRY_CAST(regexp_extract(p, '^[+-]?[0-9]+') AS BIGINT) END AS patient_id,
    doctor_id,
    {_TS_SQL.format(c='s')} AS start_time,
    {_TS_SQL.format(c='e')} AS end_time
  FROM (SELECT src_order, batch_no, appointment_id, doctor_id,
          CASE WHEN patient_id IN {MISSING_TOKENS_SQL} THEN NULL ELSE patient_id END AS p,
          CASE WHEN start_time IN {MISSING_TOKENS_SQL} THEN NULL ELSE start_time END AS s,
          CASE WHEN end_time IN {MISSING_TOKENS_SQL} THEN NULL ELSE end_time END AS e
        FROM appointments))
"""

PARSE_RAW_TREATMENTS_SQL = f"""
SELECT src_order, batch_no, treatment_id, appointment_id,
  CASE WHEN treatment_type IN {MISSING_TOKENS_SQL} THEN NULL ELSE treatment_type END AS treatment_type,
  CASE WHEN isnan(duration_minutes) THEN NULL ELSE duration_minutes END AS duration_minutes,
  CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost
FROM treatments
"""
