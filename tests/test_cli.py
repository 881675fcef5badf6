import json

import pytest

from tallymill.cli import main
from tests.support.results import list_data_files
from tests.support.samples import make_sample_orders


@pytest.fixture
def source(spark, tmp_path):
    make_sample_orders(spark).write.parquet(str(tmp_path / "orders"))
    return f"--source={tmp_path}/orders"


def test_daily_pipeline_end_to_end(source, tmp_path):
    load_args = [source, "--target=catalog:cli_enriched", f"--output={tmp_path}/daily"]
    assert main(["daily-enrichment", *load_args, "--run-date=2024-02-01"]) == 0
    assert (
        main(
            [
                "warehouse",
                "--source=catalog:cli_enriched",
                f"--output={tmp_path}/models",
            ]
        )
        == 0
    )
    assert main(["verify-load", *load_args, "--run-date=2024-02-01"]) == 0
    assert main(["verify-load", *load_args, "--run-date=2024-02-02"]) == 1
    assert list_data_files(tmp_path / "daily/2024-02-01/region=North")
    assert list_data_files(tmp_path / "models/dim_region")


def test_reports_are_printed(source, tmp_path, capsys):
    output_args = [f"--target={tmp_path}/t", f"--output={tmp_path}/r"]
    assert main(["regional-report", source, *output_args]) == 0
    assert main(["daily-summary", source, f"--output={tmp_path}/s"]) == 0
    assert capsys.readouterr().out.count("1050.00") == 2
    assert list_data_files(tmp_path / "s/2024-01-01")


def test_intake_applies_reader_options(spark, tmp_path, capsys):
    (tmp_path / "input").mkdir()
    (tmp_path / "input/branch.csv").write_bytes("city\nSévre\n".encode("latin-1"))
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("input", "target", "rejects")
    ]
    reader_args = ["--schema=city string", '--options={"encoding": "latin-1"}']
    assert main(["intake", "csv", *path_args, *reader_args]) == 0
    assert "Sévre" in capsys.readouterr().out


def test_load_exports_reports_duplicate_files(spark, tmp_path, capsys):
    archive_df = spark.range(2).selectExpr("id AS file_id", "'city\\nOak' AS content")
    archive_df.write.parquet(str(tmp_path / "archive"))
    path_args = [f"--source={tmp_path}/archive", f"--output={tmp_path}/loaded"]
    assert main(["load-exports", *path_args, "--schema=city string"]) == 0
    assert "resent" in capsys.readouterr().out


def test_sales_report_logs_failed_stage(spark, tmp_path, caplog):
    config_path = tmp_path / "report.json"
    config_path.write_text(
        json.dumps({"filepath": "absent.csv", "group_col": "a", "value_col": "b"})
    )
    assert main(["sales-report", str(config_path)]) == 1
    assert "stage 'read' failed" in caplog.text


def test_stream_processes_available_data_and_terminates(spark, tmp_path, capsys):
    (tmp_path / "input").mkdir()
    (tmp_path / "input/till.csv").write_text("1,Ash,North,21\n")
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("input", "output", "checkpoint")
    ]
    assert main(["stream", "orders", *path_args]) == 0
    assert "42.0" in capsys.readouterr().out
    assert main(["stream", "region-progress", *path_args]) == 1


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "largest_orders: The company's largest orders.\n" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, supplied_dir, tmp_path):
    path_args = [f"--data-dir={supplied_dir}", f"--output={tmp_path}"]
    assert main(["query", "largest_orders", *path_args]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 100
