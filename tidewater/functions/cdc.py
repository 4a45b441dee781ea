"""Change-envelope fields: operation names, delete flags and event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single-letter capture operations and the names stored in the layers.
OPERATION_NAMES = {"c": "INSERT", "u": "UPDATE", "d": "DELETE", "r": "SNAPSHOT"}


def operation_name(op: Column) -> Column:
    """``c``/``u``/``d``/``r`` to INSERT/UPDATE/DELETE/SNAPSHOT, else UNKNOWN."""
    expr = None
    for code, name in OPERATION_NAMES.items():
        expr = (F.when(op == code, name) if expr is None else expr.when(op == code, name))
    return expr.otherwise("UNKNOWN")


def deleted_flag(deleted: Column, op: Column) -> Column:
    """1 when the delete marker is 'true' or '1' or the operation is a delete, else 0.

    The marker arrives as text from one connector and as a number from the
    other, so both spellings are accepted; a null condition gives 0.
    """
    cond = deleted.isin("true", "1") | (op == "d")
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def event_id_or_fallback(event_id: Column, document_id: Column,
                         partition: Column | None = None, offset: Column | None = None) -> Column:
    """The application event id, else the document id, else a hash of the topic position.

    The position hash is the same on every retry of a message, unlike a
    random id.
    """
    if partition is None or offset is None:
        return F.coalesce(event_id, document_id)
    position = F.when(offset.isNotNull(), F.sha2(F.concat_ws(":", partition.cast("string"), offset.cast("string")), 256))
    return F.coalesce(event_id, document_id, position)
