import pyarrow.parquet as pq
import pytest

from metricframes.__main__ import main


def test_job_writes_output_and_result(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "output"
    result_dir = tmp_path / "result"
    main(
        [
            "point_validation",
            awkward_dir,
            "--output",
            str(output_dir),
            "--result",
            str(result_dir),
        ]
    )
    assert sorted(folder.name for folder in output_dir.iterdir()) == [
        "points",
        "quarantine",
    ]
    assert pq.read_table(result_dir).num_rows == 900


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "timer_report: All 17 fields of every timer" in capsys.readouterr().out


def test_rejects_output_option_for_result_only_job(capsys):
    with pytest.raises(SystemExit):
        main(["timer_report", "tables", "--output", "somewhere"])
    assert "use --result" in capsys.readouterr().err
