"""Streaming inference of approval probabilities from evaluation events."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.events.versions import get_latest_raw_versions
from creditweir.models import approval
from creditweir.operators.merge import merge_into
from creditweir.sources import schemas
from creditweir.sources.tables import Layout, SnapshotTable
from creditweir.streaming.current_state import (
    NEWEST_THEN_FIRST_PUBLISHED,
    TIE_BREAKER_SCHEMA,
)
from creditweir.streaming.runner import build_foreach_batch_writer, select_payloads

_SCORE_SCHEMA = schemas.struct(
    evaluation_id="string",
    update_timestamp="timestamp",
    target_approved="bigint",
    approval_probability="double",
)
_LAYOUT = Layout(
    schemas.struct(_SCORE_SCHEMA, TIE_BREAKER_SCHEMA),
    "update_timestamp",
    ("evaluation_id",),
)


class ApprovalScores:
    """Table of scores for the latest version of each evaluation, with labels where available."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._table = SnapshotTable(spark, f"{root}/approval_scores", _LAYOUT)

    def writer(self, raw: DataFrame, model: PipelineModel) -> DataStreamWriter:
        """Build a writer that scores raw events with a fixed, trained model and upserts the scores."""

        def upsert_scores(batch_df: DataFrame, _batch_id: int) -> None:
            scored_df = approval.score(
                model, get_latest_raw_versions(batch_df, approval.STAGING_COLUMNS)
            )
            updates_df = scored_df.selectExpr(*_LAYOUT.schema.names)
            merge_into(self._table, updates_df, NEWEST_THEN_FIRST_PUBLISHED)

        return build_foreach_batch_writer(
            select_payloads(raw),
            self._root,
            "approval_scores",
            upsert_scores,
            [self._table],
        )

    def read(self) -> DataFrame:
        """Return the current scores."""
        return self._table.read().drop(*TIE_BREAKER_SCHEMA.names)
