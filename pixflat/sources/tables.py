"""A folder of named Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pixflat.operators.conform import catalog_schema

RAW_EVENTS = "transfer_events"
REGISTRY = "participant_registry"
SNAPSHOTS = "member_snapshots"
CATALOG = "catalog_columns"


@dataclass
class TableFolder:
    """The job's inputs as they lie in one folder; every read is lazy."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def events(self) -> DataFrame:
        return self.read(RAW_EVENTS)

    @property
    def registry(self) -> DataFrame:
        return self.read(REGISTRY)

    @property
    def snapshots(self) -> DataFrame:
        return self.read(SNAPSHOTS)

    @property
    def catalog(self) -> DataFrame:
        return self.read(CATALOG)

    @cached_property
    def event_schema(self) -> T.StructType:
        """Declared schema of the raw events, from the catalog table."""
        return catalog_schema(self.catalog, RAW_EVENTS)
