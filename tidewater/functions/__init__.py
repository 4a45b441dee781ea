"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation; no Python runs per row.
"""

from tidewater.functions.cdc import deleted_flag, event_id_or_fallback, operation_name
from tidewater.functions.clock import clock_column, to_millis
from tidewater.functions.metadata import json_field, metadata_json, plain_number
from tidewater.functions.sizes import readable_size
from tidewater.functions.timeparse import lenient_timestamp, millis_to_timestamp

__all__ = [
    "clock_column",
    "deleted_flag",
    "event_id_or_fallback",
    "json_field",
    "lenient_timestamp",
    "metadata_json",
    "millis_to_timestamp",
    "operation_name",
    "plain_number",
    "readable_size",
    "to_millis",
]
