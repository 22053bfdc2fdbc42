import inspect

import pytest

from tests.comparison import collect_sorted_rows
from tierwise import cli, plans
from tierwise.roles import ID_COL, LABEL_COL, TEXT_COL


@pytest.fixture
def csv_dir(spark, tmp_path) -> str:
    """Write synthetic input tables as CSV files with headers and return their directory."""
    contents = {
        "train.csv": f"{ID_COL},{LABEL_COL}\na,4\nb,3\nc,3\nd,0\n",
        "test.csv": f"{ID_COL}\ne\nf\n",
        "chief_complaints.csv": f"{ID_COL},{TEXT_COL}\na,cut\ne,cut\nf,new\n",
        "sample_submission.csv": f"{ID_COL},{LABEL_COL}\ne,3\nf,3\n",
    }
    for file_name, content in contents.items():
        (tmp_path / file_name).write_text(content)
    return str(tmp_path)


def test_job_runs_on_csv_input_and_writes_valid_export(spark, csv_dir, tmp_path):
    export_path = str(tmp_path / "out" / "submission")
    assert cli.main(["submit-baseline", csv_dir, str(tmp_path / "out")]) == 0
    assert collect_sorted_rows(spark.read.csv(export_path, header=True)) == [
        ("e", "4"),
        ("f", "3"),
    ]
    assert cli.main(["check-export", csv_dir, export_path, "--strict"]) == 0


def test_query_prints_and_saves_result(spark, csv_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "query",
                "cohort_profile",
                csv_dir,
                "--pattern",
                "CU",
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert "cohort_rows" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        (4, 1, 1, 1, 1.0)
    ]


def test_failed_checks_and_missing_inputs_return_nonzero_exit_code(csv_dir, caplog):
    assert cli.main(["query", "check_label_range", csv_dir]) == 0
    assert cli.main(["query", "check_label_range", csv_dir, "--strict"]) == 1
    assert "min_label=0" in caplog.text
    assert cli.main(["query", "run_summary", csv_dir]) == 1
    assert cli.main(["query", "preview", csv_dir, "--save", csv_dir]) == 1
    assert cli.main(["stream-log", f"{csv_dir}/no-log", f"{csv_dir}/out"]) == 1


@pytest.mark.parametrize(
    "options", [["--rounds", "0"], ["--conf", "no-value"], ["--tree-rows", "-1"]]
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["fit", "input", "model", *options])


def test_every_command_supplies_required_handler_arguments():
    commands = {(name,): job for name, job in cli.JOBS.items()}
    commands |= {
        ("query", name): query for name, query in plans.get_query_catalogue().items()
    }
    parser = cli.build_parser()
    for command, handler in commands.items():
        _, *parameters = inspect.signature(handler).parameters.values()
        paths = [
            parameter.name
            for parameter in parameters
            if parameter.name.endswith(("_dir", "_path"))
        ]
        options = vars(parser.parse_args([*command, *paths]))
        assert all(
            options[parameter.name]
            for parameter in parameters
            if parameter.default is parameter.empty
        )
