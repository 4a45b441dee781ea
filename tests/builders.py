"""Small message tables built by the tests.

All names, emails and ids here are made up for the tests.
"""

from __future__ import annotations

from tidewater.schemas import EVENT_MESSAGE, USER_MESSAGE

CAPTURE_MS = 1706745600000  # 2024-02-01 00:00:00 UTC


def user_msg(offset, user_id, op, name="Name", email=None, created="2024-01-15T00:00:00Z",
             source_ms=None, ts_ms=None, deleted=None, partition=0):
    source_ms = CAPTURE_MS + 1000 * offset if source_ms is None else source_ms
    ts_ms = source_ms + 500 if ts_ms is None else ts_ms
    if deleted is None:
        deleted = "true" if op == "d" else "false"
    email = email if email is not None else f"user{user_id}@example.com"
    return {
        "kafka_partition": partition, "kafka_offset": offset, "kafka_timestamp": None, "user_id": user_id,
        "full_name": name, "email": email, "created_at": created, "updated_at": created, "__op": op,
        "__ts_ms": ts_ms, "__source_ts_ms": source_ms, "__deleted": deleted,
    }


def event_msg(offset, event_id, user_id, event_type, ts_ms, op="c", deleted="false", partition=0,
              doc_id=None, cdc_ms=None, **metadata):
    row = {f.name: None for f in EVENT_MESSAGE.fields}
    row.update({
        "kafka_partition": partition, "kafka_offset": offset, "_id": doc_id or f"doc{offset:04d}",
        "event_id": event_id, "user_id": user_id, "event_type": event_type, "event_timestamp": ts_ms,
        "__op": op, "__ts_ms": cdc_ms if cdc_ms is not None else (ts_ms or 0) + 1000, "__deleted": deleted,
    })
    for k, v in metadata.items():
        row[f"metadata_{k}"] = v
    return row


def users_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in USER_MESSAGE.fields) for r in rows], USER_MESSAGE)


def events_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in EVENT_MESSAGE.fields) for r in rows], EVENT_MESSAGE)


# Seed scenario: ten users snapshotted, then updates, inserts and deletes
# (including an insert-update-delete of one user), one change per second.
SEED_NAMES = ["Alice Johnson", "Bob Smith", "Carol Williams", "David Brown", "Emma Davis", "Frank Miller",
              "Grace Wilson", "Henry Taylor", "Ivy Anderson", "Jack Thomas"]


def seed_user_messages():
    rows = []
    for i, name in enumerate(SEED_NAMES):
        first, last = name.lower().split()
        rows.append(user_msg(i, i + 1, "r", name, f"{first}.{last}@example.com",
                             created=f"2024-01-{15 + i:02d}T10:00:00Z"))
    rows.append(user_msg(10, 1, "u", "Alice Johnson", "alice.j@newdomain.com", created="2024-01-15T10:00:00Z"))
    rows.append(user_msg(11, 2, "u", "Robert Smith Jr.", "bob.smith@example.com", created="2024-01-16T10:00:00Z"))
    for off, uid in ((12, 3), (13, 4), (14, 5)):
        name = SEED_NAMES[uid - 1]
        first, last = name.lower().split()
        rows.append(user_msg(off, uid, "u", name, f"{first}.{last}@example.com",
                             created=f"2024-01-{14 + uid:02d}T10:00:00Z"))
    for off, uid in ((15, 11), (16, 12), (17, 13)):
        rows.append(user_msg(off, uid, "c", f"New User {uid}", created="2024-02-01T00:00:00Z"))
    rows.append(user_msg(18, 10, "d", "Jack Thomas", "jack.thomas@example.com", created="2024-01-24T10:00:00Z"))
    rows.append(user_msg(19, 1, "d", "Alice Johnson", "alice.j@newdomain.com", created="2024-01-15T10:00:00Z"))
    rows.append(user_msg(20, 14, "c", "Temp User", created="2024-02-01T00:00:00Z"))
    rows.append(user_msg(21, 14, "u", "Temp User Updated", created="2024-02-01T00:00:00Z"))
    rows.append(user_msg(22, 14, "d", "Temp User Updated", created="2024-02-01T00:00:00Z"))
    return rows


def _ms(day, hh, mm):
    import datetime as dt
    t = dt.datetime(2024, 1, day, hh, mm, tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


# Thirty seed events: user n acts on January 14 + n.
SEED_EVENTS = [
    (1, 15, [("login", 10, 30), ("page_view", 10, 31), ("search", 10, 32), ("click", 10, 33),
             ("add_to_cart", 10, 35), ("purchase", 10, 40)]),
    (2, 16, [("login", 14, 45), ("page_view", 14, 46), ("add_to_cart", 14, 50), ("remove_from_cart", 14, 52),
             ("purchase", 15, 0), ("logout", 15, 5)]),
    (3, 17, [("signup", 9, 15), ("page_view", 9, 16), ("search", 9, 20)]),
    (4, 18, [("login", 16, 20), ("page_view", 16, 21), ("click", 16, 22)]),
    (5, 19, [("login", 11, 0), ("page_view", 11, 1), ("add_to_cart", 11, 10), ("add_to_cart", 11, 12),
             ("purchase", 11, 20)]),
    (6, 20, [("login", 8, 30), ("page_view", 8, 31)]),
    (7, 21, [("login", 13, 45), ("search", 13, 46)]),
    (8, 22, [("login", 15, 10), ("purchase", 15, 30)]),
    (9, 23, [("signup", 10, 0)]),
]
SEED_TOTALS = {1: 87.99, 2: 32.99, 5: 119.96, 8: 249.99}


def seed_event_messages():
    rows, n = [], 0
    for user, day, events in SEED_EVENTS:
        for etype, hh, mm in events:
            n += 1
            meta = {}
            if etype == "purchase":
                meta["total"] = SEED_TOTALS[user]
            if etype == "logout":
                meta["session_duration_minutes"] = 20
            rows.append(event_msg(n, f"evt_{n:03d}", user, etype, _ms(day, hh, mm), **meta))
    return rows
