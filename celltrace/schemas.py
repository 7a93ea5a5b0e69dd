"""Declared schemas of the input and result tables.

Inputs are always read with these schemas, never inferred: inference turns
``part_date`` into a date, strips the ``+`` of phone numbers read from text and
reorders partition columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()


def _struct(spec: str, not_null: tuple[str, ...] = ()) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _L if kind == "bigint" else _S, name not in not_null))
    return T.StructType(fields)


# One call record of the voice core; key call_id, filed under part_date/part_hour.
CALLS = _struct(
    "call_id bigint, start_ts bigint, response_ts bigint, ringing_ts bigint, answer_ts bigint, "
    "end_call_ts bigint, stop_method string, stop_reason string, to_phone_enc string, "
    "from_phone_enc string, call_state string, call_type string, part_date string, part_hour bigint"
)
CALL_COLUMNS = CALLS.fieldNames()
CALL_NUMERIC_COLUMNS = [f.name for f in CALLS.fields if isinstance(f.dataType, T.LongType)]

# One network event from the radio probes; no key, filed under date_hour.
EVENTS = _struct(
    "event_id string, msisdn string, imsi bigint, eci bigint, event_time bigint, date_hour string"
)
EVENT_COLUMNS = EVENTS.fieldNames()

# One line of a landed CSV file of call records.
CSV_LINES = _struct("line_id bigint, file_name string, line_no bigint, line string")

# Stored user table and its incoming changes.
USERS = _struct("user_id bigint, name string, email string, ts bigint", not_null=("user_id",))
USER_COLUMNS = USERS.fieldNames()
USER_UPDATES = _struct(
    "user_id bigint, name string, email string, ts bigint, batch_id bigint",
    not_null=("user_id",),
)

# Result of cell detection: one row per (bearer window, event).
CELL_DETECT = _struct(
    "call_id bigint, start_ts bigint, end_call_ts bigint, activate_time bigint, "
    "deactivate_time bigint, event_id string, eci bigint, msisdn string, event_time bigint, "
    "date_hour string"
)
CELL_DETECT_COLUMNS = CELL_DETECT.fieldNames()

# Bearer marker event types and the full set of known event types.
ACTIVATE = "l_bearer_activate"
DEACTIVATE = "l_bearer_deactivate"
KNOWN_EVENT_TYPES = ("l_bearer_activate", "request", "l_bearer_deactivate", "l_handover", "l_tau")


@dataclass(frozen=True)
class TableSpec:
    """How a table is stored: its name, record key, ordering field and partition columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    order_by: str | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CALL_TABLE = TableSpec("sip_invite", CALLS, key=("call_id",), partition_by=("part_date", "part_hour"))
EVENT_TABLE = TableSpec("ebs", EVENTS, partition_by=("date_hour",))
CELL_DETECT_TABLE = TableSpec("cell_detect", CELL_DETECT, key=("call_id",), partition_by=("date_hour",))
USER_TABLE = TableSpec("user_profiles", USERS, key=("user_id",), order_by="ts")
