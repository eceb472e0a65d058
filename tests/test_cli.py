"""Test that the CLI forwards options and reports failures through its exit code."""

import pytest

from examlake import cli
from examlake.analytics.queries import easy_items


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(command.__name__ in help_text for command in cli.COMMANDS)


def test_forwards_query_options_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "items")
    options = ["--bound", "-0.5", "--no-kept-only", "--save", output_path]
    assert cli.main(["easy_items", awkward_dir, *options]) == 0
    expected = easy_items(spark, awkward_dir, -0.5, kept_only=False)
    assert spark.read.parquet(output_path).collect() == expected.collect()


def test_sql_parameters_are_parsed_from_json(spark, awkward_dir, capsys):
    options = ["--sql", "SELECT nome FROM uf WHERE co_uf = ?", "--values", "[4]"]
    assert cli.main(["run_parameterised_sql", awkward_dir, *options]) == 0
    assert "State 4" in capsys.readouterr().out


def test_rejected_strict_load_returns_failure_exit_code(spark, awkward_dir, tmp_path):
    assert (
        cli.main(["load_release_strict", awkward_dir, "--output-dir", str(tmp_path)])
        == 1
    )


def test_missing_input_files_are_reported_on_stderr(spark, tmp_path, capsys):
    assert cli.main(["load_release", str(tmp_path)]) == 2
    assert "lacks the files: courses" in capsys.readouterr().err
