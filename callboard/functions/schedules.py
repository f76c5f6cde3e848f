"""Column expressions for schedule types (show or event) and validation outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schedule types, detail endpoints and published flags. Values must match upstream and the clients.
SHOW, EVENT = "SHOW", "EVENT"
SHOW_ENDPOINT = "theater-shows"
EVENT_ENDPOINT = "events"
SHOW_FLAG, EVENT_FLAG = "S", "E"

ACCEPTED = "accepted"
OUT_OF_SCOPE = "out_of_scope"


def is_event(type_col: str) -> Column:
    """Check whether ``type_col`` is exactly EVENT; any other value, including null, is a show."""
    return F.col(type_col).eqNullSafe(EVENT)


def detail_endpoint(type_col: str) -> Column:
    """Return the detail endpoint for the schedule type."""
    return F.when(is_event(type_col), EVENT_ENDPOINT).otherwise(SHOW_ENDPOINT)


def type_flag(type_col: str) -> Column:
    """Return the one-letter type flag used in published tuples."""
    return F.when(is_event(type_col), EVENT_FLAG).otherwise(SHOW_FLAG)


def validation_outcome(*, lacks_title: str, has_bad_roster: str) -> Column:
    """Return ``accepted``, ``out_of_scope`` or the first rejection reason for a decoded schedule.

    The two feed-specific checks are passed as SQL predicates. Scope is checked first, so an
    event outside the theater is out of scope even if it is malformed.
    """
    return F.expr(f"""
        CASE
            WHEN schedule_type = '{EVENT}' AND is_in_theater IS NOT TRUE THEN '{OUT_OF_SCOPE}'
            WHEN schedule_id IS NULL OR code IS NULL OR ({lacks_title}) THEN 'missing_field'
            WHEN show_date IS NULL THEN 'bad_date'
            WHEN {has_bad_roster} THEN 'bad_roster'
            ELSE '{ACCEPTED}'
        END
    """)


def is_accepted() -> Column:
    """Check whether a validated row is accepted for merging."""
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    """Check whether a validated row's ``outcome`` is a rejection reason."""
    return ~F.col("outcome").isin(ACCEPTED, OUT_OF_SCOPE)
