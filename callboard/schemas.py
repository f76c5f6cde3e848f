"""Explicit schemas and keys for the input tables. Schema inference is never used."""

LISTING_KEY = ["run_id", "listing_year", "listing_month", "schedule_type"]
ITEM_KEY = [*LISTING_KEY, "item_no"]
DETAIL_KEY = ["run_id", "endpoint", "reference_code"]

LISTING_KEY_FIELDS = (
    "run_id bigint, listing_year int, listing_month int, schedule_type string"
)
CAST = "array<struct<member_id: bigint, name: string, member_type: string>>"

LISTING_RESPONSES = f"{LISTING_KEY_FIELDS}, site_id bigint, fetched_at timestamp, status int, body string"
DETAIL_RESPONSES = (
    "run_id bigint, endpoint string, reference_code string, fetched_at timestamp, status int, "
    "body string"
)
DETAIL_RECORDS = (
    "record_id bigint, run_id bigint, fetched_at timestamp, schedule_type string, event_id bigint, "
    "theater_show_id bigint, code string, title string, date_text string, is_in_theater boolean, "
    f"members {CAST}"
)

SHOWS = (
    "schedule_id bigint, reference_code string, title string, show_date timestamp, "
    "event_type string"
)
MEMBERS = "member_id bigint, name string, member_type string"
SHOW_MEMBERS = "schedule_id bigint, member_id bigint"

PUBLISHED_FILES = "file_path string, modified_at timestamp, content string"
