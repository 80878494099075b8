"""Declared schemas of the raw deliveries and the warehouse, and their readers.

Raw deliveries keep text where the source writes text; every raw row carries
``src_order`` (its position in the delivered files) and ``batch_no`` (the
delivery it came in). Warehouse tables carry the declared column types of the
star schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.scalar import null_if_missing, nullable_id

RAW_PATIENTS = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("gender", T.StringType()),
])

RAW_APPOINTMENTS = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

RAW_TREATMENTS = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("treatment_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("treatment_type", T.StringType()),
    T.StructField("duration_minutes", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
])

DIM_PATIENT = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_DOCTOR = T.StructType([
    T.StructField("doctor_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_APPOINTMENT = T.StructType([
    T.StructField("appointment_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("doctor_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_minutes", T.DecimalType(10, 2)),
    T.StructField("overlaps_previous", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FACT_TREATMENT = T.StructType([
    T.StructField("treatment_id", T.LongType()),
    T.StructField("appointment_id", T.LongType()),
    T.StructField("treatment_type", T.StringType()),
    T.StructField("duration_minutes", T.DecimalType(10, 2)),
    T.StructField("cost", T.DecimalType(12, 2)),
    T.StructField("is_cost_outlier", T.BooleanType()),
    T.StructField("cost_zscore", T.DecimalType(10, 4)),
    T.StructField("treatment_month", T.DateType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ETL_AUDIT_LOG = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("run_started_at", T.TimestampNTZType()),
    T.StructField("run_finished_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("invalid_records", T.LongType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "patients": RAW_PATIENTS,
    "appointments": RAW_APPOINTMENTS,
    "treatments": RAW_TREATMENTS,
}

WAREHOUSE_SCHEMAS = {
    "dim_patient": DIM_PATIENT,
    "dim_doctor": DIM_DOCTOR,
    "dim_appointment": DIM_APPOINTMENT,
    "fact_treatment": FACT_TREATMENT,
    "etl_audit_log": ETL_AUDIT_LOG,
}

SCHEMAS = {**RAW_SCHEMAS, **WAREHOUSE_SCHEMAS}

# Key column of each raw delivery.
RAW_ID_COLUMNS = {
    "patients": "patient_id",
    "appointments": "appointment_id",
    "treatments": "treatment_id",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a known table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three raw deliveries as a dict keyed by table name."""
    return {name: read_table(spark, root, name) for name in RAW_SCHEMAS}


def read_raw_as_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table with the column types written in its files, for schema checks."""
    return spark.read.parquet(table_path(root, name))


def _as_declared(field: T.StructField, stored: T.DataType | None) -> Column:
    if stored is None:
        return F.lit(None).cast(field.dataType)
    column = F.col(field.name)
    if stored == field.dataType:
        return column
    text = column.cast("string")
    if isinstance(stored, T.FractionalType):
        whole = column.try_cast("bigint")  # an id written as 12.0, or 1.2E7 as text, is that whole number
        text = F.coalesce(F.when(column == whole, whole.cast("string")), text)
    text = null_if_missing(text)
    return (nullable_id(text) if isinstance(field.dataType, T.IntegralType) else text).try_cast(field.dataType)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns of a delivery whose stored columns may have drifted.

    Cells of another type are converted, and null where that fails. Absent columns are null, others are left out.
    """
    stored = {field.name: field.dataType for field in df.schema.fields}
    return df.select(*(_as_declared(field, stored.get(field.name)).alias(field.name) for field in schema.fields))
