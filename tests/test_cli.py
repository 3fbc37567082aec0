"""Tests for the command-line interface."""

from datetime import date

import pytest

from evenkeel.cli import build_parser, main
from evenkeel.jobs import find_jobs


@pytest.mark.parametrize("arguments", [[], *([name] for name in find_jobs())])
def test_help(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert capsys.readouterr().out.startswith("usage: evenkeel")


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        [
            "order_upsert",
            "in",
            "--output-dir",
            "out",
            "--load-starts",
            "2024-01-02",
            "2024-02-03",
        ]
    )
    assert (options.data_dir, options.output_dir) == ("in", "out")
    assert options.load_starts == [date(2024, 1, 2), date(2024, 2, 3)]


def test_result_can_be_shown_explained_or_saved(spark, awkward_dir, tmp_path, capsys):
    command = ["hot_keys", awkward_dir, "--top-k", "3"]
    main(command)
    assert "|product_id|" in capsys.readouterr().out
    main([*command, "--explain"])
    assert "TakeOrderedAndProject" in capsys.readouterr().out
    main([*command, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
