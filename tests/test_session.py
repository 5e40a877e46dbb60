import threading

import pytest

from creditweir.session import run_concurrently, configure


def test_configure_forces_utc_and_preserves_user_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Manaus")
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    configure(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535"
    assert (
        session.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed, counts = threading.Event(), []

    def fail():
        failed.set()
        raise OSError("made to fail")

    def count_after_failure():
        failed.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(OSError, match="made to fail"):
        run_concurrently(spark, fail, count_after_failure)
    assert counts == [5]
