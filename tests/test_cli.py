"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from pubweave.catalog import discover_jobs
from pubweave.cli import main, parse_arguments
from pubweave.sources.layouts import WOS
from tests.builders import timestamp_at_day, make_records_table, wos
from tests.comparison import read_csv_rows


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if len(line) == 2} == set(discover_jobs())


def test_run_writes_parquet_result_and_csv_exports(spark, awkward_dir, tmp_path):
    options = parse_arguments(
        f"run prepare_wos --data {awkward_dir} --output {tmp_path}".split()
    )
    options.action(spark, options)
    exported_rows = read_csv_rows(tmp_path / "wos_matched") + read_csv_rows(
        tmp_path / "wos_unmatched"
    )
    assert (
        len(pq.read_table(tmp_path / "results/prepare_wos.parquet"))
        == len(exported_rows)
        > 0
    )


@pytest.mark.parametrize(
    "command, message",
    [
        ("load 1 --wos {}/wos_records", "1 publications listed"),
        ("follow wos_lists --feeds {}", "2 rows in wos_lists"),
    ],
)
def test_load_and_follow_ingest_new_records(spark, tmp_path, capsys, command, message):
    (tmp_path / "wos_records").mkdir()
    records = make_records_table([wos(1, "A-b"), wos(2, "A-b"), wos(3, "ab")], WOS)
    pq.write_table(records, tmp_path / "wos_records/first.parquet")
    options = parse_arguments(
        f"{command.format(tmp_path)} --output {tmp_path}/out".split()
    )
    options.action(spark, options)
    assert message in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("merge --output out", "give --wos, --dimensions or both"),
        ("run nothing --data in --output out", "unknown job 'nothing'"),
        ("run merge_report --data in --output out --set top=3", "no setting 'top'"),
        ("merge --wos in --output out --rules absent.json", "absent.json"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        parse_arguments(arguments.split())
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "job, assignment, expected",
    [
        ("forecast_ca_output", "target_year=2025", {"target_year": 2025}),
        ("incremental_merge", "cutoff=2023-01-02", {"cutoff": timestamp_at_day(1)}),
        (
            "incremental_merge",
            "cutoff=2023-01-02T00:00+12:00",
            {"cutoff": timestamp_at_day(0.5)},
        ),
    ],
)
def test_settings_are_cast_to_the_type_of_their_default(job, assignment, expected):
    options = parse_arguments(
        f"run {job} --data in --output out --set {assignment}".split()
    )
    assert options.settings == expected
