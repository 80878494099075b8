"""What a source should know about its deliveries: which rows were rejected and why, and which visits came late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.functions.scalar import month_start_date
from caremart.operators.cleaning import dedup_keep_first
from caremart.plans.parse import parse_raw_appointments, parse_raw_patients, parse_raw_treatments
from caremart.plans.transform import APPOINTMENT_REQUIRED, PATIENT_REQUIRED, TREATMENT_REQUIRED
from caremart.session import scratch_dir, stage


def _judge(parsed: DataFrame, key: str, required: tuple[str, ...], parent_key: str | None = None,
           parents: DataFrame | None = None) -> DataFrame:
    """Each row's src_order and record_id with the first reason to reject it; no reason if cleaning keeps it.

    The first rows of all ids are joined back on ``src_order``, which is unique, so an id that many rows
    share stays spread over all tasks.
    """
    firsts = parsed.groupBy(key).agg(F.min("src_order").alias("src_order")).select("src_order", F.lit(True).alias("_first"))
    rows = parsed.join(firsts, "src_order", "left")
    missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in required)))
    reason = F.when(F.col("_first").isNull(), "duplicate").when(F.size(missing) > 0, "incomplete")
    if parents is not None:
        known = parents.groupBy(F.col("record_id").alias("_parent")).agg(F.max(F.col("reason").isNull()).alias("_kept"))
        rows = rows.join(known, rows[parent_key] == known["_parent"], "left")
        reason = reason.when(F.col("_kept").isNull(), "unknown_parent").when(~F.col("_kept"), "parent_removed")
    judged = rows.select("src_order", F.col(key).alias("record_id"), reason.alias("reason"), missing.alias("_missing"))
    return judged.select("src_order", "record_id", "reason",
                         F.when(F.col("reason") == "incomplete", F.col("_missing")).alias("missing_columns"))


def rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row that cleaning removes: table_name, src_order, record_id, reason and missing_columns.

    Reasons, of which the first that holds is given: ``duplicate`` (an earlier row has the id), ``incomplete``
    (``missing_columns`` names what is missing), ``unknown_parent`` (never delivered) and ``parent_removed``
    (delivered, but rejected itself).
    """
    folder = scratch_dir(raw["patients"].sparkSession, "rejected")
    patients = stage(_judge(parse_raw_patients(raw["patients"]), "patient_id", PATIENT_REQUIRED), f"{folder}/patients")
    appointments = stage(_judge(parse_raw_appointments(raw["appointments"]), "appointment_id", APPOINTMENT_REQUIRED,
                                "patient_id", patients), f"{folder}/appointments")
    treatments = _judge(parse_raw_treatments(raw["treatments"]), "treatment_id", TREATMENT_REQUIRED,
                        "appointment_id", appointments)
    judged = {"patients": patients, "appointments": appointments, "treatments": treatments}
    parts = [rows.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), "*") for name, rows in judged.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivery_lateness(appointments: DataFrame) -> DataFrame:
    """Visits per delivery, and how many of them came after the delivery that brought most visits of their month.

    A visit counts in the delivery that named it first; of equally large deliveries the earliest is the usual one.
    """
    parsed = parse_raw_appointments(appointments).select("appointment_id", "src_order", "batch_no", "start_time")
    visits = dedup_keep_first(parsed, "appointment_id").where("start_time IS NOT NULL")
    counts = visits.groupBy(month_start_date("start_time").alias("month"), "batch_no").agg(F.count("*").alias("n"))
    usual = counts.groupBy("month").agg(F.max(F.struct("n", -F.col("batch_no"))).alias("_most")).select(
        "month", (-F.col("_most")["col2"]).alias("usual"))
    late = F.when(F.col("batch_no") > F.col("usual"), F.col("n")).otherwise(0)
    per_delivery = counts.join(usual, "month").groupBy("batch_no").agg(
        F.sum("n").alias("visit_count"), F.sum(late).alias("late_count"))
    return appointments.select("batch_no").distinct().join(per_delivery, "batch_no", "left").select(
        "batch_no", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visit_count", "late_count")))
