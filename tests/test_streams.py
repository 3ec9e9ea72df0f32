"""Jobs fed by a log stream equal those that read the whole log, however it is split, replayed or late."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from edflow.operators import stays
from edflow.plans import schemas
from edflow.plans.model import StayModel
from edflow.plans.warehouse import Warehouse
from edflow.plans.workspace import new_run_folder
from edflow.streaming.patient_board import PatientBoard, patient_families
from tests.conftest import rows

AS_OF = datetime(2025, 4, 8)


def expected_board(inputs):
    model = StayModel(registry=inputs["registry"], units=inputs["units"], raw_log=inputs["raw_log"], gathers=(*stays.STAY_ATTRIBUTES, "last_location"))
    found = model.attributes.where("left_at is null")
    return rows(found.select(
        "site", "stay_id", "arrived_at", F.col("triaged_at").isNull(), F.col("physician_at").isNull(), "last_location.v", "last_location.at"
    ))


def test_a_stay_leaves_the_board_with_its_exit(spark):
    line = "20250105{}DOE@PC1 ENR 12-1 {}"
    first = [(1, line.format("1000", "DATERDV:20250105100000")), (2, line.format("1010", "EVT_LOC:B1")), (3, line.format("1020", "DHSORTIESAU:soon"))]
    registry = spark.createDataFrame([("12", "12-1", "S1", "05/01/2025", "10:00", "")], schemas.REGISTRY)
    board = PatientBoard(Warehouse(new_run_folder(spark, "t-board")), registry, spark.createDataFrame([], schemas.UNITS))
    assert board.read(spark).count() == 0
    board(spark.createDataFrame(first, schemas.RAW_LOG), 0)
    assert rows(board.read(spark)) == [(None, "S1", datetime(2025, 1, 5, 10), True, True, "B1", datetime(2025, 1, 5, 10, 10))]
    board(spark.createDataFrame([(4, line.format("1200", "DHSORTIESAU:05/01/2025 12:00"))], schemas.RAW_LOG), 1)
    assert board.read(spark).count() == 0


def test_patients_tied_by_the_registry_form_families(spark):
    data = [("1", "1-1", "A"), ("2", "1-2", "B"), ("3", "3-1", "B"), ("4", "3-9", "C"), ("5", "5-1", "D"), (None, "6-1", "D"), ("7", None, "E")]
    registry = spark.createDataFrame(data, "patient_id string, visit_key string, stay_id string")
    assert rows(patient_families(registry)) == [(f"{k:09d}", "000000001") for k in (1, 2, 3, 4)]
