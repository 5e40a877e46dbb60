"""Explicit schemas. Readers never infer a schema, and all columns are nullable."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def struct(*base_schemas: StructType, **columns: str | StructType) -> StructType:
    """Build a schema from ``base_schemas``, followed by the columns given as ``name="type"``."""
    extra_fields = [
        StructField(
            name, _TYPES[data_type] if isinstance(data_type, str) else data_type
        )
        for name, data_type in columns.items()
    ]
    return StructType(
        [field for schema in base_schemas for field in schema] + extra_fields
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


class PayloadField(NamedTuple):
    """A staging column's JSON path within the event envelope, and its SQL type."""

    path: str
    sql_type: str = "string"


# Maps each staging column to its path in the producers' payload, in column order.
PAYLOAD_FIELDS = {
    "evaluation_id": PayloadField("payload.id"),
    "document": PayloadField("payload.document"),
    "issuer_id": PayloadField("payload.issuer_id"),
    "status": PayloadField("payload.status"),
    "creation_timestamp": PayloadField("payload.creation_timestamp", "timestamp"),
    "update_timestamp": PayloadField("payload.update_timestamp", "timestamp"),
    "borrower_cpf": PayloadField("payload.evaluation_request.borrower.cpf"),
    "borrower_id": PayloadField("payload.evaluation_request.borrower.id"),
    "store_city": PayloadField("payload.evaluation_request.store.address.city"),
    "store_state": PayloadField(
        "payload.evaluation_request.store.address.federativeUnit"
    ),
    "retailer_id": PayloadField("payload.evaluation_request.retailer.id"),
    "retailer_issuer_id": PayloadField("payload.evaluation_request.retailer.issuerId"),
    "retailer_category_id": PayloadField(
        "payload.evaluation_request.retailer.categories[0].id"
    ),
    "store_id": PayloadField("payload.evaluation_request.store.id"),
    "bvs_score": PayloadField(
        "payload.evaluation_response.decisions.bvs.data.score", "bigint"
    ),
    "bvs_status": PayloadField("payload.evaluation_response.decisions.bvs.status"),
    "bvs_reason": PayloadField("payload.evaluation_response.decisions.bvs.reason"),
    "bvs_timestamp": PayloadField(
        "payload.evaluation_response.decisions.bvs.data.timestamp", "timestamp"
    ),
    "decision_approved": PayloadField(
        "payload.evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.aprova"
    ),
    "decision_text": PayloadField(
        "payload.evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.texto"
    ),
    "decision_score_code": PayloadField(
        "payload.evaluation_response.decisions.bvs.data.acertaCompletoPositivo.decisao.score"
    ),
    "conventional_score": PayloadField(
        "payload.evaluation_response.decisions.conventionalApplication.data.score",
        "double",
    ),
    "evaluation_start_ts": PayloadField(
        "payload.evaluation_response.startTimestamp", "timestamp"
    ),
    "evaluation_end_ts": PayloadField(
        "payload.evaluation_response.endTimestamp", "timestamp"
    ),
    "source_uuid": PayloadField("payload.datastream_metadata.uuid"),
    "source_timestamp": PayloadField(
        "payload.datastream_metadata.source_timestamp", "bigint"
    ),
}

EVENT = struct(event_id="string", entity_id="string", event_type="string")
HEADERS = struct(EVENT, event_timestamp="timestamp")

OUTBOX = struct(HEADERS, payload="string", processed="boolean")
WEBHOOK_REQUEST = struct(request_id="bigint", received_at="timestamp", body="string")
TOPIC_MESSAGE = struct(message_id="string", publish_time="timestamp", body="string")
PUSH_MESSAGE = struct(data="string", message_id="string", publish_time="timestamp")
DELIVERY = struct(delivery_id="bigint", received_at="timestamp", message=PUSH_MESSAGE)

RAW = struct(HEADERS, payload="string", published_at="timestamp")
QUARANTINE = struct(
    HEADERS,
    payload="string",
    error_stage="string",
    error_message="string",
    quarantined_at="timestamp",
)
AUDIT = struct(
    struct(audit_id="string"),
    EVENT,
    status="string",
    stage="string",
    message="string",
    created_at="timestamp",
)
STAGING = struct(
    **{name: field.sql_type for name, field in PAYLOAD_FIELDS.items()},
    ingested_at="timestamp"
)

_VOLUMES = struct(
    total_evaluations="bigint", total_approved="bigint", total_denied="bigint"
)
_AVERAGES = struct(
    avg_bvs_score="double", avg_conventional_score="double", avg_duration_ms="double"
)
DETAIL = struct(STAGING, evaluation_duration_ms="bigint")
DAILY_GROUP = struct(
    struct(reference_date="date"),
    select_fields(STAGING, "issuer_id", "store_state", "store_city", "status"),
)
DAILY = struct(DAILY_GROUP, _VOLUMES, _AVERAGES)
KPIS = struct(
    struct(generated_at="timestamp"),
    _VOLUMES,
    struct(approval_rate="double"),
    _AVERAGES,
)
DAILY_SUMS = struct(
    struct(reference_date="date"),
    _VOLUMES,
    struct(
        sum_bvs_score="double",
        sum_conventional_score="double",
        sum_duration_ms="double",
    ),
    struct(
        count_bvs_score="bigint",
        count_conventional_score="bigint",
        count_duration_ms="bigint",
    ),
)
FEATURES = struct(
    evaluation_id="string",
    document="string",
    issuer_id="string",
    status="string",
    creation_timestamp="timestamp",
    update_timestamp="timestamp",
    borrower_cpf="string",
    borrower_id="string",
    store_city="string",
    store_state="string",
    retailer_id="string",
    retailer_issuer_id="string",
    retailer_category_id="string",
    store_id="string",
    bvs_score="bigint",
    conventional_score="double",
    decision_approved="string",
    target_approved="bigint",
    evaluation_duration_ms="bigint",
    event_hour="bigint",
    day_of_week="bigint",
    event_month="bigint",
    ingested_at="timestamp",
)
ONLINE = select_fields(
    FEATURES,
    "evaluation_id",
    "document",
    "issuer_id",
    "store_city",
    "store_state",
    "retailer_id",
    "retailer_category_id",
    "bvs_score",
    "conventional_score",
    "event_hour",
    "day_of_week",
    "event_month",
    "update_timestamp",
)
