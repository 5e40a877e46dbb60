import pytest

from creditweir import Warehouse
from creditweir.cli import discover_commands, main


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_commands())


def test_job_persists_tables_and_saves_result(spark, awkward_dir, tmp_path):
    main(
        [
            "refresh_analytics",
            awkward_dir,
            f"--output-dir={tmp_path}/w",
            f"--save={tmp_path}/r",
        ]
    )
    daily_df = Warehouse(spark, f"{tmp_path}/w").daily.read()
    assert spark.read.parquet(f"{tmp_path}/r").count() == daily_df.count() > 0


@pytest.mark.usefixtures("spark")
def test_model_command_accepts_cutoff_and_prints_rows(awkward_dir, capsys):
    main(["daily_volume_forecast", awkward_dir, "--cutoff=2025-06-01"])
    assert "2025-06-0" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_query_and_maintenance_commands_run_on_existing_warehouse(
    awkward_dir, tmp_path, capsys
):
    def run_command(command, *args):
        main([command, str(tmp_path), *args])
        return capsys.readouterr().out

    main(["create_base_tables", awkward_dir, f"--output-dir={tmp_path}"])
    capsys.readouterr()
    assert "440|" in run_command("sql", "SELECT count(*) FROM staging")
    assert "not json" in run_command("read_dates", "raw", "2025-03-28", "2025-03-28")
    assert "files_after" in run_command("compact")
    assert "folder" in run_command("superseded_folders")
