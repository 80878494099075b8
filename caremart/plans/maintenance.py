"""Care of the stored warehouse: preview a load, repair repeated keys and orphans, bring derived columns up to date,
delete expired patients, and take a delivery back out."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.plans.warehouse import (
    LOAD_ORDER, Warehouse, incoming_dim_appointment, incoming_dim_doctor, incoming_dim_patient, incoming_fact_treatment,
    merge_dim_doctor,
)
from caremart.functions.scalar import naive_timestamp, to_decimal
from caremart.operators.metrics import add_zscore, flag_overlaps_previous
from caremart.session import scratch_dir, stage

KEYS = {
    "dim_patient": ["patient_id"],
    "dim_doctor": ["doctor_id"],
    "dim_appointment": ["appointment_id"],
    "fact_treatment": ["treatment_id", "treatment_month"],
}


def _compare(name: str, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Counts of the rows that an upsert of ``incoming`` would add, change, or leave alone."""
    keys = KEYS[name]
    values = [c for c in incoming.columns if c not in keys]
    new = incoming.select(*keys, *(F.col(c).cast(stored.schema[c].dataType).alias(f"_new_{c}") for c in values),
                          F.lit(True).alias("_arrives"))
    rows = stored.withColumn("_stored", F.lit(True)).join(new, keys, "full")
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    is_stored, arrives = F.col("_stored").isNotNull(), F.col("_arrives").isNotNull()
    return rows.agg(F.count_if(~is_stored).alias("new_rows"), F.count_if(is_stored & arrives & changed).alias("changed_rows"),
                    F.count_if(is_stored & arrives & ~changed).alias("same_rows"),
                    F.count_if(~arrives).alias("absent_rows")).select(F.lit(name).alias("table_name"), "*")


def incoming_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that a cleaned delivery brings for each stored table."""
    return {
        "dim_patient": incoming_dim_patient(clean["patients"]),
        "dim_doctor": incoming_dim_doctor(clean["appointments"]),
        "dim_appointment": incoming_dim_appointment(clean["appointments"]),
        "fact_treatment": incoming_fact_treatment(clean["treatments"], clean["appointments"]),
    }


def load_preview(stored: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Per stored table, how many rows loading the cleaned delivery would add, change or leave as they are.

    ``absent_rows`` are stored rows whose key does not arrive. Nothing is written.
    """
    incoming = incoming_tables(clean)
    parts = [_compare(name, stored[name], incoming[name]) for name in LOAD_ORDER]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), then by the other columns.

    An aggregation, so a key that many rows share is reduced before the shuffle.
    """
    others = [c for c in rows.columns if c != key and c not in order]
    latest = rows.groupBy(key).agg(F.max(F.struct(*order, *others)).alias("_latest"))
    return latest.select(*(F.col(c) if c == key else F.col(f"_latest.{c}").alias(c) for c in rows.columns))


def _repair(wh: Warehouse, name: str, key: str, order: Sequence[str], parent: str | None = None,
            parent_key: str | None = None) -> tuple:
    stored = wh.read(name)
    single = stage(latest_per_key(stored, key, order), scratch_dir(wh.spark, "repair"))
    removed = stored.exceptAll(single).withColumn("reason", F.lit("duplicate"))
    kept = single
    if parent:
        parents = wh.read(parent).select(parent_key).distinct()
        kept = single.join(parents, parent_key, "left_semi").select(*single.columns)
        orphans = single.join(parents, parent_key, "left_anti").select(*single.columns)
        removed = removed.unionByName(orphans.withColumn("reason", F.lit("orphan")))
    before, unique = stored.count(), single.count()
    removed = stage(removed, scratch_dir(wh.spark, "repair"))
    if not removed.isEmpty():
        wh.append(f"quarantine_{name}", removed)
        wh.publish(name, kept)
    after = wh.read(name).count()
    return name, before, 0, before - unique, unique - after, after


def repair_warehouse(wh: Warehouse, run_clock: dt.datetime) -> DataFrame:
    """Make the duplicate and orphan audits of a warehouse pass; returns what changed per table.

    Doctors that visits name are added. Of rows that share an id the one loaded last stays. Then visits without a
    patient and treatments without a visit go. Removed rows are appended, with a reason, to ``quarantine_<table>``
    beside the tables, before the table itself changes: a repair that stops in between loses nothing and can run
    again, but may put the same rows into quarantine twice.
    """
    doctors, visits = wh.read("dim_doctor"), wh.read("dim_appointment")
    before = doctors.count()
    wh.publish("dim_doctor", merge_dim_doctor(doctors, incoming_dim_doctor(visits), run_clock))
    after = wh.read("dim_doctor").count()
    counts = [
        _repair(wh, "dim_patient", "patient_id", ["loaded_at"]),
        ("dim_doctor", before, after - before, 0, 0, after),
        _repair(wh, "dim_appointment", "appointment_id", ["loaded_at", "start_time", "patient_id"],
                "dim_patient", "patient_id"),
        _repair(wh, "fact_treatment", "treatment_id", ["loaded_at", "treatment_month", "appointment_id"],
                "dim_appointment", "appointment_id"),
    ]
    return wh.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint, "
                                            "duplicates_removed bigint, orphans_removed bigint, rows_after bigint")


def refresh_derived_columns(wh: Warehouse, threshold: float = 3.0) -> DataFrame:
    """Recompute z-scores, outlier flags and overlap flags over all stored rows; returns the treatment fact.

    Each load scores its own rows against themselves, so stored scores come from different populations. Rows and
    other columns stay as they are, and a second run changes nothing.
    """
    fact = wh.read("fact_treatment")
    scored = add_zscore(fact.withColumn("_cost", F.col("cost").cast("double")), "_cost", "cost_zscore", "is_cost_outlier", threshold)
    wh.publish("fact_treatment", scored.withColumn("cost_zscore", to_decimal("cost_zscore", 10, 4)).select(*fact.columns))
    visits = wh.read("dim_appointment")
    started = flag_overlaps_previous(visits.filter("start_time IS NOT NULL").drop("overlaps_previous"), "doctor_id",
                                     "start_time", "end_time", ["appointment_id", "end_time"])
    others = visits.filter("start_time IS NULL").withColumn("overlaps_previous", F.lit(False))
    wh.publish("dim_appointment", started.select(*visits.columns).unionByName(others))
    return wh.read("fact_treatment")


def purge_expired_patients(wh: Warehouse, cutoff: dt.datetime) -> DataFrame:
    """Delete patients whose visits all started before ``cutoff``, with their visits and treatments, for good.

    Returns rows before, removed and after per table. Visits go last: they tell who has expired, so a run that
    stops in between can be repeated. Older versions that this run wrote are deleted as well; those of earlier runs
    still hold the removed rows until the owner of the storage deletes what ``Warehouse.unused`` lists.
    """
    patients, visits, fact = (wh.read(name) for name in ("dim_patient", "dim_appointment", "fact_treatment"))
    last = visits.groupBy("patient_id").agg(F.max("start_time").alias("last"))
    expired = stage(last.filter(F.col("last") < naive_timestamp(cutoff)).select("patient_id"), scratch_dir(wh.spark, "expired"))
    kept = visits.join(expired, "patient_id", "left_anti").select(*visits.columns)
    gone = (visits.join(expired, "patient_id", "left_semi").select("appointment_id").distinct()
            .join(kept.select("appointment_id"), "appointment_id", "left_anti"))
    rows = []
    for name, before, after in (
        ("fact_treatment", fact, fact.join(gone, "appointment_id", "left_anti").select(*fact.columns)),
        ("dim_patient", patients, patients.join(expired, "patient_id", "left_anti").select(*patients.columns)),
        ("dim_appointment", visits, kept),
    ):
        count = before.count()
        wh.publish(name, after)
        left = wh.read(name).count()
        rows.append((name, count, count - left, left))
    wh.clean_up()
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def withdraw_delivery(wh: Warehouse, clean: dict[str, DataFrame], run_clock: dt.datetime) -> DataFrame:
    """Make a warehouse hold what the other deliveries give, and list the records that this changes.

    ``clean`` is the cleaned source without the faulty delivery. Later rows of an id take the place of withdrawn
    ones; records that stay keep their ``loaded_at``. Flags and scores follow the new population, but a difference in
    them alone is not listed. Returns (table_name, record_id, change).
    """
    changes = None
    for name, incoming in incoming_tables(clean).items():
        key, stored = KEYS[name][0], wh.read(name)
        since = stored.groupBy(key).agg(F.min("loaded_at").alias("loaded_at"))
        after = incoming.join(since, key, "left").withColumn("loaded_at", F.coalesce("loaded_at", naive_timestamp(run_clock)))
        after = stage(after.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema]), scratch_dir(wh.spark, "remaining"))
        compared = [c for c in stored.columns if c not in (key, "loaded_at", "overlaps_previous", "is_cost_outlier", "cost_zscore")]
        record = F.struct(F.lit(True), *compared)
        both = (stored.select(key, record.alias("_before")).join(after.select(key, record.alias("_after")), key, "full")
                .filter(~F.col("_before").eqNullSafe(F.col("_after"))))
        change = F.when(F.col("_after").isNull(), "removed").when(F.col("_before").isNull(), "added").otherwise("changed")
        found = stage(both.select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), change.alias("change")),
                      scratch_dir(wh.spark, "changes"))
        wh.publish(name, after)
        changes = found if changes is None else changes.unionByName(found)
    return changes


# The same results as SQL (DuckDB dialect), which the tests compare with the jobs, over the stored tables.
REFRESH_DERIVED_COLUMNS_SQL = """
WITH s AS (SELECT avg(cost::DOUBLE) AS m, stddev_pop(cost::DOUBLE) AS s FROM fact_treatment),
scored AS (SELECT f.*, CASE WHEN s.s IS NULL OR s.s = 0 THEN 0 ELSE (f.cost::DOUBLE - s.m) / s.s END AS z FROM fact_treatment f, s)
SELECT treatment_id, appointment_id, treatment_type, duration_minutes, cost, coalesce(abs(z) > 3.0, false) AS is_cost_outlier,
  z::DECIMAL(10,4) AS cost_zscore, treatment_month, loaded_at
FROM scored
"""

PURGE_EXPIRED_PATIENTS_SQL = """
WITH expired AS (SELECT patient_id FROM dim_appointment GROUP BY patient_id HAVING max(start_time) < TIMESTAMP '2025-01-01'),
kept AS (SELECT * FROM dim_appointment WHERE patient_id NOT IN (SELECT patient_id FROM expired)),
gone AS (SELECT appointment_id FROM dim_appointment EXCEPT SELECT appointment_id FROM kept),
counts AS (
  SELECT 'dim_patient' AS table_name, count(*) AS rows_before,
    count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM expired)) AS rows_removed FROM dim_patient
  UNION ALL SELECT 'dim_appointment', (SELECT count(*) FROM dim_appointment),
    (SELECT count(*) FROM dim_appointment) - (SELECT count(*) FROM kept)
  UNION ALL SELECT 'fact_treatment', count(*), count(*) FILTER (WHERE appointment_id IN (SELECT appointment_id FROM gone))
    FROM fact_treatment)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
"""
