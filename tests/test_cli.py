"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from pricepanel.cli import main
from pricepanel.jobs import JOBS
from pricepanel.sources.tables import SnapshotTable
from tests.support import collect_sorted_tuples


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_result_is_written_under_job_name(spark, inputs, output, capsys):
    input_dir = inputs(products=[("A", "4006381333931"), ("B", "4006381333932")])
    main(["barcode_validation", "--input", input_dir, "--output", output])
    result_df = SnapshotTable(spark, f"{output}/barcode_validation").read()
    assert collect_sorted_tuples(result_df, "product_id", "status") == [
        ("A", "valid"),
        ("B", "bad_check"),
    ]
    assert "bad_check" in capsys.readouterr().out
