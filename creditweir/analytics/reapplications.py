"""Reapplications after a denial, computed as a forward as-of join of denials to applications."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from creditweir.events.versions import get_latest_staging_versions
from creditweir.functions.evaluation import DENIED, HAS_DOCUMENT
from creditweir.functions.temporal import elapsed_ms
from creditweir.operators.hot_keys import apply_by_key_size
from creditweir.operators.running import (
    RunningAggregate,
    with_running,
    with_running_unsliced,
)
from creditweir.sources.scratch import materialize

_MAX_REAPPLICATION_INTERVAL = "INTERVAL 720 HOURS"


def reapplications(staging: DataFrame, hot_above: int = 10_000) -> DataFrame:
    """Return each denial with the borrower's next application within 30 days, if there is one."""
    required_columns = ["document", "issuer_id", "status", "creation_timestamp"]
    evaluations = materialize(
        get_latest_staging_versions(staging, required_columns).filter(HAS_DOCUMENT)
    )
    timeline = evaluations.selectExpr(
        "document",
        "evaluation_id",
        "issuer_id",
        "status",
        f"""stack(2, creation_timestamp, false, if({DENIED}, update_timestamp, NULL), true)
            AS (instant, is_denial)""",
    ).filter("instant IS NOT NULL")
    denials = apply_by_key_size(
        timeline,
        "document",
        hot_above,
        partial(_get_denials_with_next_application, with_running_unsliced),
        partial(_get_denials_with_next_application, with_running),
    )
    reapplication_expr = f"if(other.instant <= instant + {_MAX_REAPPLICATION_INTERVAL}, other, NULL) AS again"
    return denials.selectExpr("*", reapplication_expr).selectExpr(
        "evaluation_id",
        "issuer_id",
        "instant AS denied_at",
        "again.evaluation_id AS next_evaluation_id",
        "again.issuer_id AS next_issuer_id",
        "again.status AS next_status",
        f"{elapsed_ms('instant', 'again.instant')} AS wait_ms",
    )


def _get_denials_with_next_application(
    scan: Callable[..., DataFrame], moments: DataFrame
) -> DataFrame:
    """Return each denial with the borrower's next application in the ``other`` column.

    An evaluation created after its own denial would match itself. To avoid that, the first scan
    adds each application's successor, and the second makes both candidates available to denials.
    """
    order_by = ["instant", "is_denial", "evaluation_id"]

    def build_next_application_agg(*extra_fields: str) -> RunningAggregate:
        fields = ", ".join(
            ["instant", "evaluation_id", "issuer_id", "status", *extra_fields]
        )
        return RunningAggregate(
            "min", f"if(is_denial, NULL, struct({fields}))", "after"
        )

    with_successor = scan(
        moments, ["document"], order_by, successor=build_next_application_agg()
    )
    with_following = scan(
        with_successor,
        ["document"],
        order_by,
        following=build_next_application_agg("successor"),
    )
    next_application_expr = (
        "if(successor.evaluation_id = evaluation_id, following.successor, successor)"
    )
    return with_following.filter("is_denial").selectExpr(
        "*", f"{next_application_expr} AS other"
    )
