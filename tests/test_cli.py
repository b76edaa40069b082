"""Test the command-line interface."""

from pathlib import Path

import pytest

from fitloom import cli


def test_options_match_job_signature():
    options = cli.build_parser().parse_args(
        ["learning_rate_sweep", "tables", "--rates", "1", "2.5", "--steps", "3"]
    )
    assert (options.rates, options.steps, options.results_dir, options.seed) == (
        [1.0, 2.5],
        3,
        None,
        123,
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *[[job] for job in cli.JOBS]]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0 and capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in cli.JOBS if f"- `{job}`: " not in readme] == []


def test_main_runs_job_and_writes_output(spark, made_up, tmp_path):
    options = [
        "--results-dir",
        str(tmp_path),
        "--penalties",
        "0.5",
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["ridge_penalty_search", str(made_up.path), *options])
    assert spark.read.parquet(str(tmp_path / "out")).select(
        "l2", "chosen"
    ).collect() == [(0.5, True)]
    assert (tmp_path / "models").is_dir()
