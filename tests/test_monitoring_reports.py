"""Test each monitoring report on small edge-case inputs with hand-computed expected results.

The malformed payloads are synthetic test data.
"""

from datetime import date

from creditweir.monitoring import queries
from creditweir.sources.schemas import PAYLOAD_FIELDS
from tests.made_up import make_timestamp, make_delivery, make_raw_row, make_rows

DAY = date(2025, 3, 31)
NEXT_DAY = date(2025, 4, 1)
STAGES = ("raw_insert", "staging_merge", "analytics_refresh", "ml_refresh")


def raw(columns, *rows):
    return {
        "raw_events": make_rows(
            columns, *rows, payload="{}", published_at=make_timestamp()
        )
    }


def make_quarantine_input(columns, *rows):
    defaults = {"payload": "{", "error_stage": "processing", "error_message": "failed"}
    return {
        "quarantined_events": make_rows(
            columns, *rows, quarantined_at=make_timestamp(), **defaults
        )
    }


def make_audit_input(columns, *rows):
    """Build an audit log in which each row is duplicated with the same audit_id."""
    entries = make_rows(
        columns, *rows, status="SUCCESS", message="done", created_at=make_timestamp()
    )
    return {
        "audit_log": [
            entry | {"audit_id": f"{n:02d}"} for n, entry in enumerate(entries)
        ]
        * 2
    }


def test_audit_reconciliation_reports_only_events_missing_from_one_side(expect):
    tables = (
        raw("event_id", ["both"], ["both"], ["unaudited"], ["unaudited"], [None])
        | make_quarantine_input("event_id error_stage", ("both", "validation"))
        | make_audit_input(
            "event_id stage status",
            ("both", "raw_insert"),
            ("both", "validation", "ERROR"),
            ("unlogged", "processing", "ERROR"),
            ("unlogged", "ml_refresh"),
        )
    )
    expected = [
        (
            "unaudited",
            None,
            None,
            "raw_insert",
            "audit_missing",
            2,
            0,
            make_timestamp(),
        ),
        ("unlogged", None, None, "processing", "log_missing", 0, 1, make_timestamp()),
    ]
    expect(queries.audit_reconciliation, tables, expected)


def test_latency_uses_first_completions_of_consecutive_in_order_stages(expect):
    tables = make_audit_input(
        "event_id stage created_at",
        ("a", "raw_insert", make_timestamp()),
        ("a", "staging_merge", make_timestamp(microseconds=10_900)),
        ("a", "staging_merge", make_timestamp(hours=9)),
        ("a", "ml_refresh", make_timestamp(hours=1)),
        ("b", "raw_insert", make_timestamp()),
        ("b", "staging_merge", make_timestamp()),
        ("b", "analytics_refresh", make_timestamp(microseconds=-1)),
    )
    expect(
        queries.audit_stage_latency, tables, [(DAY, "staging_merge", 2, 5.0, 0, 10, 10)]
    )


def test_conflict_requires_same_version_and_different_payloads(expect):
    versions = make_rows(
        "source_timestamp status store_id",
        (1, "APPROVED", "s"),
        (1, "DENIED", None),
        (2, "DENIED", "s"),
        (2, "DENIED", "s"),
        update_timestamp=make_timestamp(),
    )
    tables = {
        "raw_events": [
            make_raw_row("1", make_timestamp(hours=n), **row)
            for n, row in enumerate(versions)
        ]
    }
    expect(
        queries.conflicting_versions,
        tables,
        [("a", make_timestamp(), 1, 2, make_timestamp(), "status,store_id")],
    )


def test_entity_trace_breaks_timestamp_ties_by_log_with_nulls_first(expect):
    later = make_timestamp(microseconds=2900)
    tables = (
        raw("entity_id event_id", ("e", "1"), ("e", None), ("E", "1"), (None, "1"))
        | make_quarantine_input("entity_id event_id quarantined_at", ("e", "2", later))
        | make_audit_input("entity_id event_id stage", ("e", "1", "raw_insert"))
    )
    expected = [
        ("e", 1, make_timestamp(), "audit", "raw_insert", "1", None),
        ("e", 2, make_timestamp(), "raw", "raw_insert", None, 0),
        ("e", 3, make_timestamp(), "raw", "raw_insert", "1", 0),
        ("e", 4, later, "quarantine", "processing", "2", 2),
        ("E", 1, make_timestamp(), "raw", "raw_insert", "1", None),
    ]
    expect(queries.entity_trace, tables, expected)


def test_late_and_superseded_checks_use_strict_comparisons(expect):
    def make_arrival(hours, update_day, **lag):
        row = make_raw_row(
            "1",
            make_timestamp(hours=hours),
            update_timestamp=make_timestamp(days=update_day),
        )
        return row | {
            "event_timestamp": (
                make_timestamp(hours=hours) - (make_timestamp(**lag) - make_timestamp())
                if lag
                else None
            )
        }

    rows = [
        make_arrival(0, 2, seconds=60.0009),
        make_arrival(0, 1, seconds=3600.001),
        make_arrival(3, 1),
    ]
    expected = [
        (DAY, "UPDATE", 2, 1, 1, 0, 3_600_001, 0),
        (NEXT_DAY, "UPDATE", 1, 0, 0, 0, None, 1),
    ]
    expect(queries.late_event_report, {"raw_events": rows}, expected)


def test_every_outbox_row_gets_one_of_four_outcomes(expect):
    outbox = make_rows(
        "event_id",
        *"1234",
        entity_id="e",
        event_timestamp=make_timestamp(microseconds=1900),
    )
    tables = (
        {"outbox_events": outbox}
        | raw("event_id", *"1229")
        | make_quarantine_input("event_id", *"13")
    )
    expected = [
        ("1", "e", "ingested", 1, 1, make_timestamp(), -1),
        ("2", "e", "duplicated", 2, 0, make_timestamp(), -1),
        ("3", "e", "quarantined", 0, 1, None, None),
        ("4", "e", "missing", 0, 0, None, None),
    ]
    expect(queries.outbox_reconciliation, tables, expected)


def test_field_profile_distinguishes_missing_null_and_unparseable_values(expect):
    unparseable_fields = {"bvs_score": 612.5, "store_id": [], "bvs_timestamp": ""}
    row = make_raw_row(
        "1", make_timestamp(), document="", status=None, **unparseable_fields
    )
    counts = dict.fromkeys(PAYLOAD_FIELDS, (2, 0, 0, 0)) | {"status": (1, 1, 0, 0)}
    counts |= dict.fromkeys(unparseable_fields, (1, 0, 1, 0))
    counts |= dict.fromkeys(["evaluation_id", "document", "issuer_id"], (1, 0, 0, 1))
    tables = raw("payload", [row["payload"]], ["not json"])
    expect(
        queries.payload_field_profile,
        tables,
        [(DAY, name, *n) for name, n in counts.items()],
    )


def test_schema_drift_counts_rows_per_path_and_type(expect):
    later = make_timestamp(hours=2)
    malformed = [["[1] x"], ['{"z": [}'], ["[" * 50_000]]
    tables = raw(
        "payload published_at",
        ['{"a": [1, 2.5, "{}"]}'],
        ('{"a": null}', later),
        *malformed,
    )
    expected = [
        ("$", "object", 2, make_timestamp(), later, False),
        ("$.a", "array", 1, make_timestamp(), make_timestamp(), False),
        ("$.a[]", "number", 1, make_timestamp(), make_timestamp(), False),
        ("$.a[]", "string", 1, make_timestamp(), make_timestamp(), False),
        ("$.a", "null", 1, later, later, True),
    ]
    expect(queries.payload_schema_drift, tables, expected)


def test_schema_drift_handles_deeply_nested_json(expect):
    def get_leaf_paths(spark, data_dir):
        return queries.payload_schema_drift(spark, data_dir).filter(
            "json_type != 'array'"
        )

    depth = 10_500
    tables = raw("payload", ["[" * depth + "true" + "]" * depth])
    expect(
        get_leaf_paths,
        tables,
        [("$" + "[]" * depth, "boolean", 1, make_timestamp(), make_timestamp(), False)],
    )


def test_outage_spans_midnight_and_ends_at_healthy_or_empty_window(expect):
    failures = [
        ("e", "processing", make_timestamp(minutes=m), "ERROR")
        for m in (119, 120, 130, 150)
    ]
    completions = [
        ("f", "ml_refresh", make_timestamp(minutes=m)) for m in (129, 130, 131)
    ]
    tables = make_audit_input(
        "entity_id stage created_at status", *failures, *completions
    )
    expected = [
        (make_timestamp(minutes=110), make_timestamp(minutes=130), 2, 1, 1),
        (make_timestamp(minutes=150), make_timestamp(minutes=160), 1, 0, 1),
    ]
    expect(queries.processing_outages, tables, expected)


def test_errors_are_grouped_with_ascii_numbers_masked(expect):
    rows = [("after 5 ms", "e"), ("after 120 ms", None), ("After ٥ ms", "e")]
    accepted = raw("published_at", [make_timestamp()], [make_timestamp(days=1)])
    tables = make_quarantine_input("error_message entity_id", *rows) | accepted
    expected = [
        (DAY, "processing", "after # ms", 2, 1, 1, make_timestamp(), 0.5),
        (DAY, "processing", "After ٥ ms", 1, 1, 1, make_timestamp(), 0.25),
    ]
    expect(queries.quarantine_daily_report, tables, expected)


def test_redelivery_is_counted_on_its_arrival_date(expect):
    arrivals = [(1, "m"), (2, "m"), (3, "n"), (4, None), (9000, "m")]
    rows = [
        make_delivery(second, "{}", message_id=message_id)
        for second, message_id in arrivals
    ]
    expected = [
        (DAY, 3, 2, 1 / 3, 2, 2000.0, 3000),
        (NEXT_DAY, 1, 0, 1.0, 1, None, None),
    ]
    expect(queries.redelivery_report, {"push_deliveries": rows}, expected)


def test_cross_column_quality_checks_skip_nulls(expect):
    valid_row = {"evaluation_id": "a", "document": "01234567890", "issuer_id": "1"}
    valid_row |= {
        "update_timestamp": make_timestamp(),
        "source_timestamp": 1,
        "evaluation_start_ts": make_timestamp(),
    }
    rows = [
        valid_row
        | {"borrower_cpf": "012.345.678-90", "creation_timestamp": make_timestamp()},
        valid_row
        | {
            "retailer_issuer_id": "1 ",
            "creation_timestamp": make_timestamp(microseconds=1),
        },
        valid_row | {"evaluation_id": "b", "document": "01234567890\n"},
        {
            "borrower_cpf": "1",
            "evaluation_start_ts": make_timestamp(),
            "evaluation_end_ts": make_timestamp(days=-1),
        },
    ]
    failure_counts = {
        "id_missing": 1,
        "id_repeated": 2,
        "version_missing": 1,
        "document_malformed": 2,
    }
    failure_counts |= {"cpf_mismatch": 1, "issuer_mismatch": 1}
    failure_counts |= {"update_before_creation": 1, "end_before_start": 1}
    expected = [(name, 4, count, count / 4) for name, count in failure_counts.items()]
    expect(queries.staging_quality_checks, {"staged_evaluations": rows}, expected)


def test_unfinished_events_excludes_invalid_and_completed_events(expect):
    tables = make_audit_input(
        "event_id stage status message",
        *(("complete", stage) for stage in STAGES),
        ("invalid", "validation", "ERROR"),
        ("stuck", "raw_insert"),
        ("stuck", "ml_refresh"),
        ("stuck", "processing", "ERROR", "under the lesser id"),
        ("stuck", "processing", "ERROR", "under the greater id"),
    )
    expected = [
        (
            "stuck",
            None,
            None,
            "staging_merge",
            2,
            2,
            "under the greater id",
            make_timestamp(),
        )
    ]
    expect(queries.unfinished_events, tables, expected)
