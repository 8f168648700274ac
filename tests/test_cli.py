from pathlib import Path

import pytest

from dockflow.catalog import JOBS
from dockflow.cli import main
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_weekly_run_accepts_job_table_and_numeric_options(sample, tmp_path, capsys):
    options = "--jobs station_flow --week 53 --year 2020 --fuel-price 1.3".split()
    main(
        [
            "weekly_planning_run",
            "--table",
            "trips",
            f"{sample}/trips.parquet",
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert [path.name for path in tmp_path.glob("station_flow/week_start=*")] == [
        "week_start=2020-12-28"
    ]
    assert "station_flow" in capsys.readouterr().out


def test_save_option_writes_result_as_parquet(spark, sample, tmp_path):
    main(
        [
            "forecast_daily_departures",
            "--data",
            sample,
            "--origin",
            "2021-01-18",
            "--save",
            str(tmp_path / "next"),
        ]
    )
    assert (
        str(collect_tuples(spark.read.parquet(str(tmp_path / "next")), "day")[0][0])
        == "2021-01-18"
    )


def test_missing_input_exits_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "stream_station_flow",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith(
        "stream_station_flow: input trips not found"
    )


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
