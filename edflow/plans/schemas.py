"""Declared schemas of the written tables (partition columns last)."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
        "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(), "date": DateType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.strip().split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


RAW_LOG = _schema("record_id bigint, line string")
REGISTRY = _schema(
    "patient_id string, visit_key string, stay_id string, arrival_date string, arrival_time string, arrival_text string"
)
LOG_BATCHES = _schema("record_id bigint, line string, batch bigint")
LOG_EVENTS = _schema(
    "record_id bigint, log_date string, log_time string, user_id string, workstation string, action string, "
    "visit_key string, code string, detail string, state string, patient_id string, visit_id string, "
    "logged_text string, logged_at timestamp_ntz, month string"
)
REGISTRY_MONTHS = _schema(
    "patient_id string, visit_key string, stay_id string, arrival_date string, arrival_time string, "
    "arrival_text string, arrival_at timestamp_ntz, month string"
)
UNITS = _schema("unit string, site string, unit_type string")
BOXES = _schema("site string, box string, category string, opens string, closes string")
STAYS = _schema(
    "site string, stay_id string, arrived_at timestamp_ntz, triaged_at timestamp_ntz, physician_at timestamp_ntz, "
    "nurse_at timestamp_ntz, decided_at timestamp_ntz, left_at timestamp_ntz, is_finished boolean, "
    "has_diagnosis boolean, has_severity boolean, disposition_raw string, disposition string, is_admitted boolean, "
    "d_triage bigint, d_physician bigint, d_decision bigint, d_exit bigint, d_decision_exit bigint, "
    "d_decision_exit_admitted bigint, d_decision_exit_other bigint, triage_lt15 boolean, physician_lt60 boolean, "
    "ingested_at timestamp_ntz, run_id string, source_month string"
)
ARRIVALS = _schema("site string, period timestamp_ntz, n_arrivals bigint, computed_at timestamp_ntz, month string")
_DELAY_COLS = ", ".join(
    f"{d}_{s} {'bigint' if s == 'n' else 'double'}"
    for d in ("d_triage", "d_physician", "d_decision", "d_exit", "d_decision_exit", "d_decision_exit_admitted",
              "d_decision_exit_other")
    for s in ("n", "mean", "std", "median", "q25", "q75")
)
DELAYS = _schema(
    f"site string, period timestamp_ntz, {_DELAY_COLS}, share_triage_lt15 double, share_physician_lt60 double, "
    "computed_at timestamp_ntz, month string"
)
QUALITY = _schema(
    "site string, period timestamp_ntz, share_no_diagnosis double, share_no_severity double, "
    "computed_at timestamp_ntz, month string"
)
CROWDING = _schema(
    "site string, date date, hour int, n_patients bigint, capacity bigint, crowding double, "
    "computed_at timestamp_ntz, month string"
)
