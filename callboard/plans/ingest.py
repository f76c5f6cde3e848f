"""Queries that read, validate and monitor the two feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.rosters import with_ids_as_text
from callboard.operators import records
from callboard.operators.details import decode_details
from callboard.operators.items import validate_items, build_rejects
from callboard.operators.listings import parse_listings, build_work_list
from callboard.reports import feed
from callboard.schemas import DETAIL_KEY
from callboard.sources.tables import Tables
from callboard.workspace import materialize, resolve_output_folder, save


def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes to process in each run, in order."""
    return build_work_list(Tables(spark, data_dir).listings)


def detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed codes with detail responses as matched, never fetched or never listed."""
    tables = Tables(spark, data_dir)
    return feed.detail_lookup(tables.listings, tables.details)


def decode_detail_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every payload as a typed row with its cast entries, and return the scalar fields."""
    details_df = Tables(spark, data_dir).details
    payloads_df = decode_details(details_df, kept_in_full=True).filter("has_payload")
    return save(
        payloads_df.drop("has_payload"),
        resolve_output_folder(spark, output, "payloads"),
    ).select(
        *DETAIL_KEY,
        "schedule_id",
        "code",
        "title",
        "has_title",
        "show_date",
        "is_in_theater",
        "roster_state",
        "entry_count",
    )


def rejected_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every listed item or listing that fails validation, with the reason."""
    tables = Tables(spark, data_dir)
    listings_df = materialize(parse_listings(tables.listings))
    rejected_df = build_rejects(
        listings_df, validate_items(listings_df, decode_details(tables.details))
    )
    return save(rejected_df, resolve_output_folder(spark, output, "rejects"))


def accepted_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the valid, in-scope decoded records and write rejected records to ``output``."""
    rejected_records(spark, data_dir, output)
    content_cols = [
        "schedule_id",
        "code",
        "title",
        "show_date",
        "schedule_type",
        "member_ids",
    ]
    accepted_df = records.deduplicate_accepted_records(
        Tables(spark, data_dir).records, "run_id", *content_cols
    )
    column_mapping = {"code": "reference_code", "schedule_type": "event_type"}
    return with_ids_as_text(accepted_df.withColumnsRenamed(column_mapping))


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the in-scope decoded records that fail validation, with the reason."""
    rejected_df = records.get_rejected_records(Tables(spark, data_dir).records)
    return save(rejected_df, resolve_output_folder(spark, output, "record-rejects"))


def roster_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the casts of accepted records into one row per entry."""
    accepted_df = records.deduplicate_accepted_records(
        Tables(spark, data_dir).records, "schedule_id", "members"
    )
    return records.explode_cast_entries(accepted_df, "record_id", "schedule_id").select(
        "record_id",
        "entry_no",
        "schedule_id",
        "member_id",
        "name",
        "member_type",
        "is_last",
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes to refetch because their latest attempt failed."""
    tables = Tables(spark, data_dir)
    validated_df = validate_items(
        parse_listings(tables.listings), decode_details(tables.details)
    )
    return feed.refetch_queue(validated_df)


def compact_landed_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate consecutive identical responses, write them, and return them with body hashes."""
    compacted_df = feed.compact_details(Tables(spark, data_dir).details)
    saved_df = save(
        compacted_df, resolve_output_folder(spark, output, "compacted-details")
    )
    return saved_df.withColumn("body_sha256", F.sha2("body", 256)).drop("body")


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the frequency and first occurrence of each payload key and JSON type."""
    return feed.payload_key_drift(Tables(spark, data_dir).details)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile upstream date formats by fetch month."""
    return feed.date_format_profile(Tables(spark, data_dir).records)


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors, throttling, malformed bodies and duplicates per day and feed."""
    tables = Tables(spark, data_dir)
    return feed.fetch_health_daily(tables.listings, tables.details)


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a theater's poll was missed or its listing failed."""
    return feed.listing_gaps(Tables(spark, data_dir).listings)


def delisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes removed from their listing that the sync would continue to publish."""
    return feed.delisted_codes(Tables(spark, data_dir).listings)
