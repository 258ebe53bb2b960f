"""Column names, schemas and default thresholds shared across the library."""

EVENT_FIELDS = {
    "category": "string",
    "product": "string",
    "user_id": "string",
    "event_time": "timestamp_ntz",
    "event_type": "string",
}
EVENT_COLUMNS = tuple(EVENT_FIELDS)

SCORE_FIELDS = {"user_id": "bigint", "score_date": "date", "score": "int"}
SCORE_KEY = ("user_id", "score_date")

# A session belongs to one user in one category and is identified by its start time.
SESSION_KEY = ("category", "user_id")
SESSION = (*SESSION_KEY, "session_start")
SESSION_BOUNDS = ("session_start", "session_end")

# An inactivity gap of this length or longer ends a session.
GAP_SECONDS = 300

# The local time zone in which click timestamps are recorded.
SHOP_TIME_ZONE = "America/Los_Angeles"

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
