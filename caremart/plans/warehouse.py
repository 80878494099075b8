"""The stored star schema: a folder of Parquet tables and the loads into it.

Layout: ``<root>/<table>/version=<number>-<kind>/`` per write. Nothing that is
stored is ever overwritten: every write makes a new version, which counts from
the moment its ``_SUCCESS`` marker exists. A write that fails leaves no marker,
so readers keep seeing the table as it was, and the load can simply run again.
A version replaces the whole table (``all``), the months it holds (``months``,
for the fact, which is partitioned by ``treatment_month``), or adds rows
(``rows``, for the audit log). Each table commits on its own, and every load is
idempotent.

Older versions stay readable for running queries. Their age says nothing about
their use: months that no load touches, and log rows, live in old versions for
good. ``Warehouse.clean_up`` finds the folders that no table uses any more.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.scalar import month_start_date, naive_timestamp, to_decimal
from caremart.operators.merge import insert_if_absent, upsert
from caremart.plans.audits import AUDIT_SUMMARY_SQL
from caremart.plans.transform import (
    TRANSFORM_APPOINTMENTS_SQL, TRANSFORM_PATIENTS_SQL, TRANSFORM_TREATMENTS_SQL,
)
from caremart.plans.validation import COUNTED_CHECKS, INVALID_RECORD_METRICS_SQL, SOURCE_ROW_COUNTS_SQL
from caremart.session import list_folder, remove_staging
from caremart.sources.tables import WAREHOUSE_SCHEMAS, read_table

DEFAULT_RUN_CLOCK = dt.datetime(2026, 7, 1, 3, 0, 0)
DEFAULT_RUN_FINISHED = dt.datetime(2026, 7, 1, 3, 30, 0)
DEFAULT_LOGGED_AT = dt.datetime(2026, 7, 1, 3, 30, 5)
LOAD_ORDER = ("dim_patient", "dim_doctor", "dim_appointment", "fact_treatment")
PARTITION_COLUMNS = {"fact_treatment": "treatment_month"}


class ConstraintViolation(RuntimeError):
    """Rows about to be published break a declared warehouse rule."""


class LoadStopped(RuntimeError):
    """A load was asked to stop after a given table had committed."""


class Warehouse:
    """Versioned Parquet tables of the star schema under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def _list(self, path: str) -> list[str]:
        return list_folder(self.spark, path)

    def _current(self, name: str) -> list[str]:
        """The folders that make up a table now.

        From the newest version back to the last one that holds the whole table, so a read does not look at
        everything that was ever written.
        """
        folders: dict[str, str] = {}
        for version in reversed(self._list(f"{self.root}/{name}")):
            folder = f"{self.root}/{name}/{version}"
            held = self._list(folder)
            if "_SUCCESS" not in held:
                continue  # unfinished or failed
            if name in PARTITION_COLUMNS:
                folders = {month: f"{folder}/{month}" for month in held if "=" in month} | folders
            else:
                folders[version] = folder
            if version.endswith("-all"):
                break
        return list(folders.values())

    def unused(self) -> list[str]:
        """Folders that no table uses any more: replaced versions and months, and writes that failed.

        The last version that holds a whole table stays even when all its months were replaced, as it marks
        where reading ends.
        """
        found = []
        for name in self._list(self.root):
            current, started = set(self._current(name)), False
            for version in reversed([one for one in self._list(f"{self.root}/{name}") if one.startswith("version=")]):
                folder = f"{self.root}/{name}/{version}"
                held = self._list(folder)
                parts = [f"{folder}/{part}" for part in held if "=" in part] if name in PARTITION_COLUMNS else [folder]
                last_whole = not started and "_SUCCESS" in held and version.endswith("-all")
                if current.isdisjoint(parts) and not last_whole:
                    found.append(folder)
                else:
                    found += [part for part in parts if part not in current and part != folder]
                started = started or last_whole
        return found

    def clean_up(self) -> list[str]:
        """Delete the unused folders that this object wrote itself; returns the other unused ones.

        Run it when no query reads an older version and no other run writes. What earlier runs wrote is left to
        the owner of the storage: every folder returned can be deleted without losing a stored row.
        """
        left = []
        for folder in self.unused():
            if any(f"{folder}/".startswith(f"{own}/") for own in self._written):
                remove_staging(self.spark, folder)
            else:
                left.append(folder)
        return left

    def read(self, name: str) -> DataFrame:
        schema, folders = WAREHOUSE_SCHEMAS[name], self._current(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*folders).select(*schema.fieldNames())

    def _write(self, name: str, rows: DataFrame, kind: str) -> None:
        last = max([0, *(int(version[8:20]) for version in self._list(f"{self.root}/{name}"))])
        writer = rows.write
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(PARTITION_COLUMNS[name])
        folder = f"{self.root}/{name}/version={last + 1:012}-{kind}"
        self._written.append(folder)
        writer.parquet(folder, compression="zstd")

    def reset(self, names=tuple(WAREHOUSE_SCHEMAS)) -> None:
        """Create or empty tables with their declared columns and types."""
        for name in names:
            self._write(name, self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]), "all")

    def seed_from(self, source_dir: str, names=tuple(WAREHOUSE_SCHEMAS)) -> None:
        """Copy stored tables kept as ``<name>.parquet`` in ``source_dir`` into this warehouse."""
        for name in names:
            self._write(name, read_table(self.spark, source_dir, name), "all")

    def publish(self, name: str, merged: DataFrame, months_only: bool = False) -> None:
        """Make ``merged`` the new content of a table, or only of the months that it holds."""
        self._write(name, merged, "months" if months_only else "all")

    def append(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, "rows")


def _check(violations: DataFrame, table: str) -> dict:
    """Raise ConstraintViolation when a rule of the one-row ``violations`` is broken.

    Columns starting with ``_`` are facts about the rows, not rules; they are
    returned.
    """
    row = violations.first().asDict()
    broken = {k: v for k, v in row.items() if v and not k.startswith("_")}
    if broken:
        raise ConstraintViolation(f"{table}: {broken}")
    return {k: v for k, v in row.items() if k.startswith("_")}


def _key_rule(df: DataFrame, keys: list[str]) -> DataFrame:
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key.cast("int")).alias("_null"))
            .agg(F.count_if((F.col("_n") > 1) | (F.col("_null") == 1)).alias("bad_keys")))


def _reference_rule(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = df.select(column).filter(F.col(column).isNotNull()).distinct()
    parents = parent.select(F.col(parent_column).alias(column)).distinct()
    return keys.join(parents, column, "left_anti").agg(F.count(F.lit(1)).alias(f"missing_{column}"))


def check_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> dict:
    """Check rows about to be written: key, not-null, reference and length rules.

    References are checked only against the ``parents`` given. One job;
    returns ``_rows`` (the row count) and, for the fact, ``_months`` (the
    distinct months, a short list).
    """
    parents = parents or {}
    rows_count = F.count(F.lit(1)).alias("_rows")
    if table == "dim_patient":
        rules = rows.agg(rows_count, F.count_if(F.char_length("patient_name") > 255).alias("long_patient_name"),
                         F.count_if(F.char_length("gender") > 10).alias("long_gender"))
        keys = ["patient_id"]
    elif table == "dim_doctor":
        rules = rows.agg(rows_count, F.count_if(F.col("doctor_id").isNull()).alias("null_doctor_id"))
        keys = ["doctor_id"]
    elif table == "dim_appointment":
        rules = rows.agg(rows_count, F.count_if(F.col("patient_id").isNull()).alias("null_patient_id"),
                         F.count_if(F.col("doctor_id").isNull()).alias("null_doctor_id"))
        keys = ["appointment_id"]
    else:
        rules = rows.agg(rows_count, F.collect_set("treatment_month").alias("_months"),
                         F.count_if(F.col("appointment_id").isNull()).alias("null_appointment_id"),
                         F.count_if(F.char_length("treatment_type") > 50).alias("long_treatment_type"))
        keys = ["treatment_id", "treatment_month"]
    checks = rules.crossJoin(_key_rule(rows, keys))
    if table == "dim_appointment" and parents:
        checks = (checks.crossJoin(_reference_rule(rows, "patient_id", parents["dim_patient"], "patient_id"))
                        .crossJoin(_reference_rule(rows, "doctor_id", parents["dim_doctor"], "doctor_id")))
    if table == "fact_treatment" and parents:
        checks = checks.crossJoin(_reference_rule(rows, "appointment_id", parents["dim_appointment"],
                                                  "appointment_id"))
    return _check(checks, table)


# Incoming rows of each table, in warehouse types, from the cleaned delivery.

def incoming_dim_patient(clean_patients: DataFrame) -> DataFrame:
    return clean_patients.select("patient_id", "patient_name", "dob", "gender")


def incoming_dim_doctor(clean_appointments: DataFrame) -> DataFrame:
    return clean_appointments.select("doctor_id").filter(F.col("doctor_id").isNotNull()).distinct()


def incoming_dim_appointment(clean_appointments: DataFrame) -> DataFrame:
    """Visits in warehouse types; those that were not compared come without the overlap flag."""
    flag = ["overlaps_previous"] if "overlaps_previous" in clean_appointments.columns else []
    return clean_appointments.select(
        "appointment_id", "patient_id", "doctor_id", "start_time", "end_time",
        to_decimal("duration_minutes", 10, 2).alias("duration_minutes"), *flag)


def incoming_fact_treatment(clean_treatments: DataFrame, clean_appointments: DataFrame) -> DataFrame:
    """Treatments with the month of their visit's start; money and scores as decimals.

    Treatments that were not scored come without the outlier columns.
    """
    months = clean_appointments.select("appointment_id", month_start_date("start_time").alias("treatment_month"))
    scores = ["is_cost_outlier", to_decimal("cost_zscore", 10, 4).alias("cost_zscore")]
    return clean_treatments.join(months, "appointment_id").select(
        "treatment_id", "appointment_id", "treatment_type",
        to_decimal("duration_minutes", 10, 2).alias("duration_minutes"),
        to_decimal("cost", 12, 2).alias("cost"),
        *(scores if "cost_zscore" in clean_treatments.columns else []),
        "treatment_month")


# Merges (pure DataFrame functions) of one table.

def merge_dim_patient(stored: DataFrame, incoming: DataFrame, run_clock: dt.datetime) -> DataFrame:
    return upsert(stored, incoming, ["patient_id"], ["patient_name", "dob", "gender"],
                  {"loaded_at": naive_timestamp(run_clock)})


def merge_dim_doctor(stored: DataFrame, incoming: DataFrame, run_clock: dt.datetime) -> DataFrame:
    return insert_if_absent(stored, incoming, ["doctor_id"], {"loaded_at": naive_timestamp(run_clock)})


def _merge_given_columns(stored: DataFrame, incoming: DataFrame, keys: list[str], flag: str,
                         run_clock: dt.datetime) -> DataFrame:
    """Stored rows keep the columns that the input lacks; new rows take their declared defaults."""
    return upsert(stored, incoming, keys, [c for c in incoming.columns if c not in keys],
                  {"loaded_at": naive_timestamp(run_clock)} | ({} if flag in incoming.columns else {flag: F.lit(False)}))


def merge_dim_appointment(stored: DataFrame, incoming: DataFrame, run_clock: dt.datetime) -> DataFrame:
    return _merge_given_columns(stored, incoming, ["appointment_id"], "overlaps_previous", run_clock)


def merge_fact_treatment(stored: DataFrame, incoming: DataFrame, run_clock: dt.datetime) -> DataFrame:
    return _merge_given_columns(stored, incoming, ["treatment_id", "treatment_month"], "is_cost_outlier", run_clock)


# Loads: merge, check, publish. Each returns the number of rows submitted.

def load_dim_patient(wh: Warehouse, clean_patients: DataFrame, run_clock: dt.datetime) -> int:
    incoming = incoming_dim_patient(clean_patients)
    facts = check_rows(incoming, "dim_patient")
    wh.publish("dim_patient", merge_dim_patient(wh.read("dim_patient"), incoming, run_clock))
    return facts["_rows"]


def load_dim_doctor(wh: Warehouse, clean_appointments: DataFrame, run_clock: dt.datetime) -> int:
    incoming = incoming_dim_doctor(clean_appointments)
    facts = check_rows(incoming, "dim_doctor")
    wh.publish("dim_doctor", merge_dim_doctor(wh.read("dim_doctor"), incoming, run_clock))
    return facts["_rows"]


def load_dim_appointment(wh: Warehouse, clean_appointments: DataFrame, run_clock: dt.datetime,
                         check_references: bool = True) -> int:
    """Upsert appointments; with ``check_references`` their patients and doctors must be stored."""
    incoming = incoming_dim_appointment(clean_appointments)
    parents = {"dim_patient": wh.read("dim_patient"), "dim_doctor": wh.read("dim_doctor")}
    facts = check_rows(incoming, "dim_appointment", parents if check_references else None)
    wh.publish("dim_appointment", merge_dim_appointment(wh.read("dim_appointment"), incoming, run_clock))
    return facts["_rows"]


def load_fact_treatment(wh: Warehouse, clean_treatments: DataFrame, clean_appointments: DataFrame,
                        run_clock: dt.datetime, check_references: bool = True) -> int:
    """Upsert into the month-partitioned fact, rewriting only touched months.

    The touched months (a short list) decide which partitions are read and
    replaced; the stored rows of other months are never read.
    """
    incoming = incoming_fact_treatment(clean_treatments, clean_appointments)
    parents = {"dim_appointment": wh.read("dim_appointment")}
    facts = check_rows(incoming, "fact_treatment", parents if check_references else None)
    months = facts["_months"]
    if not months:
        return 0
    stored = wh.read("fact_treatment").filter(F.col("treatment_month").isin(months))
    wh.publish("fact_treatment", merge_fact_treatment(stored, incoming, run_clock), months_only=True)
    return facts["_rows"]


def load_star_schema(wh: Warehouse, clean: dict[str, DataFrame], run_clock: dt.datetime,
                     stop_after: str | None = None) -> DataFrame:
    """Load patient, doctor, appointment and fact tables in that order.

    Returns (table_name, rows_upserted). ``stop_after`` names a table after
    whose commit the load raises LoadStopped, as a crash would.
    """
    steps = (
        ("dim_patient", lambda: load_dim_patient(wh, clean["patients"], run_clock)),
        ("dim_doctor", lambda: load_dim_doctor(wh, clean["appointments"], run_clock)),
        ("dim_appointment", lambda: load_dim_appointment(wh, clean["appointments"], run_clock)),
        ("fact_treatment", lambda: load_fact_treatment(wh, clean["treatments"], clean["appointments"],
                                                       run_clock)),
    )
    counts = []
    for name, step in steps:
        counts.append((name, step()))
        if stop_after == name:
            raise LoadStopped(name)
    return wh.spark.createDataFrame(counts, "table_name string, rows_upserted bigint")


def audit_rows(metrics: DataFrame, invalid: DataFrame, stored_log: DataFrame, started_at: dt.datetime,
               finished_at: dt.datetime, logged_at: dt.datetime) -> DataFrame:
    """The audit-log rows of one run: one per counted check, in logging order.

    ``metrics`` holds (table_name, rows_in, rows_out); ``invalid`` holds
    (table_name, check_name, invalid_records). audit_id continues from the
    largest stored id.
    """
    order = F.create_map(*[x for i, (t, c, _) in enumerate(COUNTED_CHECKS)
                           for x in (F.lit(f"{t}/{c}"), F.lit(i + 1))])
    last_id = stored_log.agg(F.coalesce(F.max("audit_id"), F.lit(0)).cast("bigint").alias("_last"))
    return (invalid.join(metrics, "table_name")
            .crossJoin(last_id)
            .select(
                (F.col("_last") + order[F.concat_ws("/", "table_name", "check_name")]).cast("bigint")
                .alias("audit_id"),
                naive_timestamp(started_at).alias("run_started_at"),
                naive_timestamp(finished_at).alias("run_finished_at"),
                "table_name", F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
                F.col("invalid_records").cast("bigint"), "check_name",
                naive_timestamp(logged_at).alias("logged_at")))


def append_audit_log(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append a run's audit rows to etl_audit_log; returns them in logging order."""
    last = wh.read("etl_audit_log").agg(F.max("audit_id")).first()[0] or 0
    wh.append("etl_audit_log", rows)
    return wh.read("etl_audit_log").where(F.col("audit_id") > last).orderBy("audit_id")


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs,: the stored tables after one load of the cleaned
# delivery at the default run clock, over the stored and raw tables.
_T = "TIMESTAMP '2026-07-01 03:00:00'"


def _money_sql(c: str, p: int, s: int) -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS DECIMAL({p},{s}))"


LOAD_DIM_PATIENT_SQL = f"""
WITH inc AS ({TRANSFORM_PATIENTS_SQL})
SELECT coalesce(s.patient_id, i.patient_id) AS patient_id,
  CASE WHEN i.patient_id IS NOT NULL THEN i.patient_name ELSE s.patient_name END AS patient_name,
  CASE WHEN i.patient_id IS NOT NULL THEN i.dob ELSE s.dob END AS dob,
  CASE WHEN i.patient_id IS NOT NULL THEN i.gender ELSE s.gender END AS gender,
  CASE WHEN s.patient_id IS NOT NULL THEN s.loaded_at ELSE {_T} END AS loaded_at
FROM dim_patient s FULL JOIN inc i ON s.patient_id = i.patient_id
"""

LOAD_DIM_DOCTOR_SQL = f"""
SELECT doctor_id, loaded_at FROM dim_doctor
UNION ALL
SELECT DISTINCT doctor_id, {_T} FROM ({TRANSFORM_APPOINTMENTS_SQL})
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctor)
"""

LOAD_DIM_APPOINTMENT_SQL = f"""
WITH inc AS (
  SELECT appointment_id, patient_id, doctor_id, start_time, end_time,
    {_money_sql("duration_minutes", 10, 2)} AS duration_minutes, overlaps_previous
  FROM ({TRANSFORM_APPOINTMENTS_SQL}))
SELECT coalesce(s.appointment_id, i.appointment_id) AS appointment_id,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.patient_id ELSE s.patient_id END AS patient_id,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.doctor_id ELSE s.doctor_id END AS doctor_id,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.start_time ELSE s.start_time END AS start_time,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.end_time ELSE s.end_time END AS end_time,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.duration_minutes ELSE s.duration_minutes END AS duration_minutes,
  CASE WHEN i.appointment_id IS NOT NULL THEN i.overlaps_previous ELSE s.overlaps_previous END AS overlaps_previous,
  CASE WHEN s.appointment_id IS NOT NULL THEN s.loaded_at ELSE {_T} END AS loaded_at
FROM dim_appointment s FULL JOIN inc i ON s.appointment_id = i.appointment_id
"""

_INCOMING_FACT_SQL = f"""
SELECT t.treatment_id, t.appointment_id, t.treatment_type,
  {_money_sql("t.duration_minutes", 10, 2)} AS duration_minutes, {_money_sql("t.cost", 12, 2)} AS cost,
  t.is_cost_outlier, {_money_sql("t.cost_zscore", 10, 4)} AS cost_zscore,
  CAST(date_trunc('month', a.start_time) AS DATE) AS treatment_month
FROM ({TRANSFORM_TREATMENTS_SQL}) t JOIN ({TRANSFORM_APPOINTMENTS_SQL}) a USING (appointment_id)
"""

LOAD_FACT_TREATMENT_SQL = f"""
WITH inc AS ({_INCOMING_FACT_SQL})
SELECT coalesce(s.treatment_id, i.treatment_id) AS treatment_id,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.appointment_id ELSE s.appointment_id END AS appointment_id,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.treatment_type ELSE s.treatment_type END AS treatment_type,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.duration_minutes ELSE s.duration_minutes END AS duration_minutes,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.cost ELSE s.cost END AS cost,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.is_cost_outlier ELSE s.is_cost_outlier END AS is_cost_outlier,
  CASE WHEN i.treatment_id IS NOT NULL THEN i.cost_zscore ELSE s.cost_zscore END AS cost_zscore,
  coalesce(s.treatment_month, i.treatment_month) AS treatment_month,
  CASE WHEN s.treatment_id IS NOT NULL THEN s.loaded_at ELSE {_T} END AS loaded_at
FROM fact_treatment s FULL JOIN inc i
  ON s.treatment_id = i.treatment_id AND s.treatment_month = i.treatment_month
"""

LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_patient' AS table_name, (SELECT count(*) FROM ({TRANSFORM_PATIENTS_SQL})) AS rows_upserted
UNION ALL SELECT 'dim_doctor', (SELECT count(DISTINCT doctor_id) FROM ({TRANSFORM_APPOINTMENTS_SQL}))
UNION ALL SELECT 'dim_appointment', (SELECT count(*) FROM ({TRANSFORM_APPOINTMENTS_SQL}))
UNION ALL SELECT 'fact_treatment', (SELECT count(*) FROM ({_INCOMING_FACT_SQL}))
"""

_AFTER_LOAD_CTES = (f"new_dim_patient AS ({LOAD_DIM_PATIENT_SQL}), new_dim_doctor AS ({LOAD_DIM_DOCTOR_SQL}), "
                    f"new_dim_appointment AS ({LOAD_DIM_APPOINTMENT_SQL}), "
                    f"new_fact_treatment AS ({LOAD_FACT_TREATMENT_SQL})")

RESUME_AFTER_STOP_SQL = f"""
WITH {_AFTER_LOAD_CTES}
SELECT 'dim_patient' AS table_name, (SELECT count(*) FROM new_dim_patient) AS row_count
UNION ALL SELECT 'dim_doctor', (SELECT count(*) FROM new_dim_doctor)
UNION ALL SELECT 'dim_appointment', (SELECT count(*) FROM new_dim_appointment)
UNION ALL SELECT 'fact_treatment', (SELECT count(*) FROM new_fact_treatment)
"""

POST_LOAD_AUDIT_SQL = f"""
WITH {_AFTER_LOAD_CTES}
SELECT * FROM ({re.sub(r"\b(dim_patient|dim_doctor|dim_appointment|fact_treatment)\b", r"new_\1",
                      AUDIT_SUMMARY_SQL)})
ORDER BY failing_row_count DESC, check_name
"""

RUN_METRICS_SQL = f"""
SELECT r.table_name, r.rows_in, p.rows_out FROM ({SOURCE_ROW_COUNTS_SQL}) r JOIN (
  SELECT 'patients' AS table_name, count(*) AS rows_out FROM ({TRANSFORM_PATIENTS_SQL})
  UNION ALL SELECT 'appointments', count(*) FROM ({TRANSFORM_APPOINTMENTS_SQL})
  UNION ALL SELECT 'treatments', count(*) FROM ({TRANSFORM_TREATMENTS_SQL})) p USING (table_name)
"""

_LOG_ORDER_SQL = " ".join(f"WHEN table_name = '{t}' AND check_name = '{c}' THEN {i + 1}"
                          for i, (t, c, _) in enumerate(COUNTED_CHECKS))

APPEND_AUDIT_LOG_SQL = f"""
SELECT (SELECT coalesce(max(audit_id), 0) FROM etl_audit_log) + CASE {_LOG_ORDER_SQL} END AS audit_id,
  TIMESTAMP '2026-07-01 03:00:00' AS run_started_at, TIMESTAMP '2026-07-01 03:30:00' AS run_finished_at,
  table_name, m.rows_in, m.rows_out, i.invalid_records, check_name,
  TIMESTAMP '2026-07-01 03:30:05' AS logged_at
FROM ({INVALID_RECORD_METRICS_SQL}) i JOIN ({RUN_METRICS_SQL}) m USING (table_name)
"""
