"""The ten warehouse tables maintained by the consumer, and their storage layouts."""

import re
import threading
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from creditweir.session import configure
from creditweir.sources import schemas
from creditweir.sources.tables import Layout, LogTable, SnapshotTable, Table

TEXT_DIGEST = "sha2(payload, 256)"
# Only events without an ID are identified by their payload hash.
EVENT_DIGEST = f"if(event_id IS NULL, {TEXT_DIGEST}, NULL)"

RAW = Layout(schemas.RAW, "published_at", ("event_type", "entity_id"), EVENT_DIGEST)
QUARANTINE = Layout(
    schemas.QUARANTINE, "quarantined_at", ("error_stage", "entity_id"), TEXT_DIGEST
)
AUDIT = Layout(schemas.AUDIT, "created_at", ("status", "stage", "entity_id"))
STAGING = Layout(
    schemas.STAGING, "update_timestamp", ("issuer_id", "document", "status")
)
DETAIL = Layout(
    schemas.DETAIL, "update_timestamp", ("issuer_id", "status", "store_state")
)
DAILY = Layout(schemas.DAILY)
DAILY_BY_DAY = Layout(
    schemas.DAILY, "reference_date", ("issuer_id", "store_state", "store_city")
)
KPIS = Layout(schemas.KPIS)
FEATURES = Layout(
    schemas.FEATURES, "update_timestamp", ("issuer_id", "store_state", "status")
)
TRAINING = replace(FEATURES, inherits_order=True)
ONLINE = Layout(schemas.ONLINE, "update_timestamp", ("issuer_id", "document"))

# Temporary views are session-scoped, and multiple warehouses and threads may share a session.
_view_names_lock = threading.Lock()


class Warehouse:
    """The tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root
        self.raw = LogTable(spark, f"{root}/raw", RAW)
        self.staging = SnapshotTable(spark, f"{root}/staging", STAGING)
        self.quarantine = LogTable(spark, f"{root}/quarantine", QUARANTINE)
        self.audit = LogTable(spark, f"{root}/audit", AUDIT)
        self.detail = SnapshotTable(spark, f"{root}/detail", DETAIL)
        self.daily = SnapshotTable(spark, f"{root}/daily", DAILY)
        self.kpis = SnapshotTable(spark, f"{root}/kpis", KPIS)
        self.features = SnapshotTable(spark, f"{root}/features", FEATURES)
        self.training = SnapshotTable(spark, f"{root}/training", TRAINING)
        self.online = SnapshotTable(spark, f"{root}/online", ONLINE)

    def tables(self) -> dict[str, Table]:
        """Return all ten tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def base_tables(self) -> dict[str, Table]:
        """Return the four base tables, which cannot be derived from other tables."""
        return {
            name: getattr(self, name)
            for name in ("raw", "staging", "quarantine", "audit")
        }

    def logs(self) -> dict[str, LogTable]:
        """Return the three append-only tables."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, LogTable)
        }

    def register_views(self, names: Collection[str] | None = None) -> None:
        """Register the current snapshot of each named table (default: all) as a temporary view."""
        for name, table in self.tables().items():
            if names is None or name in names:
                table.read().createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the current contents of the tables it references."""
        with _view_names_lock:
            self.register_views(re.findall(r"\w+", query.lower()))
            return self.spark.sql(query)

    def create_missing(self) -> None:
        """Create any missing base tables, leaving existing ones unchanged."""
        for table in self.base_tables().values():
            if not table.exists():
                table.create()
