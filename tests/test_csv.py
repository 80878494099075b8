import datetime as dt

import pytest
from caremart.plans import etl
from caremart.plans.warehouse import Warehouse
from caremart.sources.tables import read_raw


@pytest.fixture
def small_parts(spark):
    """Lets several tasks share even a small file."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, size in zip(names, (700, 300), strict=True):
        spark.conf.set(name, size)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_damaged_rows_go_to_quarantine_and_the_rest_is_loaded(spark, tmp_path):
    # made-up deliveries; the first cell of a damaged id has a letter, and one row has two cells too many
    for name in ("patients", "appointments", "treatments"):
        (tmp_path / "in" / name).mkdir(parents=True)
    (tmp_path / "in/patients/1.csv").write_text(
        'patient_id,patient_name,dob,gender\n1,"Ann\nLee",1990-01-01,F\n2x,"Bo, Jr",1990-01-01,M\n3,Cy,1990-01-01,M,x,"y,z"\n')
    (tmp_path / "in/patients/2.csv").write_text("gender,patient_id,patient_name,dob\nM,4,Di\nF,,Ed,1990-01-01\nF,6,Flo,1990-01-01\n")
    (tmp_path / "in/appointments/1.csv").write_text(
        "appointment_id,patient_id,doctor_id,start_time,end_time\n10,1.0,5,2026-01-01 09:00:00,2026-01-01 09:30:00\n"
        "11,6.0,5,2026-01-01 09:00:00,2026-01-01 09:30:00,\n12,1,5,,,,\n")
    (tmp_path / "in/treatments/1.csv").write_text("treatment_id,appointment_id,treatment_type,duration_minutes,cost\n7,10,Therapy,5,9.5\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    found = {(r.table_name, r.row_no): (r.reason, r.raw_text.strip())
             for r in etl.load_damaged_csv(spark, str(tmp_path / "in"), wh, str(tmp_path / "run"), dt.datetime(2026, 7, 1)).collect()}
    assert found == {
        ("patients", 2): ("unreadable_id", '2x,"Bo, Jr",1990-01-01,M'),
        ("patients", 3): ("extra_cells", '3,Cy,1990-01-01,M,x,"y,z"'),
        ("patients", 5): ("unreadable_id", "F,,Ed,1990-01-01"),
    }
    assert sorted(r.patient_id for r in wh.read("dim_patient").collect()) == [1, 6]
    assert sorted(r.appointment_id for r in wh.read("dim_appointment").collect()) == [10, 11]
    assert wh.read("fact_treatment").count() == 1
