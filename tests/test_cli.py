import re

import pytest

from tideline import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def parse_reported_counts(capsys):
    return [
        int(number)
        for number in re.findall(r"\d+", capsys.readouterr().out.splitlines()[-1])
    ]


def test_generate_then_run(folder, capsys):
    cli.main(
        f"generate --output {folder}/in --events 4000 --start-ms 0 --jitter-ms 0".split()
    )
    cli.main(
        f"run {folder}/in --output {folder}/out --seq seq --agg-name count".split()
    )
    n_windows, n_late, n_untimed = parse_reported_counts(capsys)
    assert n_windows >= 4 * 8 and 0 < n_late < 200 and n_untimed == 0


def test_run_on_csv_without_sequence_column(tmp_path, folder, capsys):
    source = tmp_path / "visits.csv"
    source.write_text("page,ms,at\na,1,9000\na,2,0\na,4,1999\nb,8,\n")
    options = "--format csv --key page --value ms --time at --window-kind session"
    cli.main(f"run {source} --output {folder} {options}".split())
    assert parse_reported_counts(capsys) == [2, 0, 1]


def test_watch_resumes_with_unprocessed_files(tmp_path, folder, capsys):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = f"watch {input_dir} --output {folder} --format csv --seq seq".split()
    (input_dir / "1.csv").write_text(
        "seq,zone_key,fare,event_ms\n1,a,1.5,100\n2,a,2.5,1500\n"
    )
    cli.main(command)
    assert parse_reported_counts(capsys) == [1, 0, 0]
    (input_dir / "2.csv").write_text(
        "seq,zone_key,fare,event_ms\n3,a,1.5,900\n4,a,2.5,1100\n"
    )
    cli.main([*command, "--flush"])
    assert parse_reported_counts(capsys) == [2, 1, 0]


def test_live_reports_windows_and_late_events(folder, capsys):
    cli.main(f"live --output {folder} --duration-s 3 --late-fraction 0.3".split())
    n_windows, n_late, _ = parse_reported_counts(capsys)
    assert n_windows >= 8 and n_late > 0


def test_job_command_runs_built_in_job(spark, data_dir, folder):
    cli.main(["job", "feed_delay_percentiles", data_dir, "--output", folder])
    assert spark.read.parquet(folder).count() == 101


def test_jobs_command_lists_descriptions(capsys):
    cli.main(["jobs"])
    assert "tumbling_fare_job\n    The default run" in capsys.readouterr().out


def test_invalid_settings_cause_usage_error(folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(f"run nowhere --output {folder} --size-ms 0".split())
    assert "size_ms" in capsys.readouterr().err
