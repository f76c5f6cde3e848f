"""Readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from callboard import schemas
from callboard.state import State

SCHEMAS = {
    "listing_responses": schemas.LISTING_RESPONSES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "detail_records": schemas.DETAIL_RECORDS,
    "shows": schemas.SHOWS,
    "members": schemas.MEMBERS,
    "show_members": schemas.SHOW_MEMBERS,
    "schedule_files": schemas.PUBLISHED_FILES,
    "member_files": schemas.PUBLISHED_FILES,
}


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or folder, ``NAME.parquet``, per table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def listings(self) -> DataFrame:
        """Raw listing responses, each covering all schedules of one type in one month."""
        return self.read("listing_responses")

    @property
    def details(self) -> DataFrame:
        """Raw detail responses, each for one reference code."""
        return self.read("detail_responses")

    @property
    def records(self) -> DataFrame:
        """Detail records that were decoded before ingestion."""
        return self.read("detail_records")

    @property
    def shows(self) -> DataFrame:
        """The stored schedules, for jobs that don't need the rest of the state."""
        return self.read("shows")

    @property
    def state(self) -> State:
        """The stored tables before any feed is applied."""
        return State(self.shows, self.read("members"), self.read("show_members"))

    @property
    def schedule_files(self) -> DataFrame:
        """Previously published monthly files, one per row."""
        return self.read("schedule_files")

    @property
    def member_files(self) -> DataFrame:
        """Previously published member dictionaries, one per row."""
        return self.read("member_files")
