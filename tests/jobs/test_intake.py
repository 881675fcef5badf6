import pytest

from tallymill.jobs.intake import run_ingestion
from tallymill.sources.tables import ParquetTable
from tests.support.plain_xlsx import make_workbook
from tests.support.results import assert_same_rows

RECORDS = '[{"city": "Sévre", "sales": 7}]'
SHEETS = {"Cover": [["Report"]], "Sales": [["sales", "city"], [7, "Sévre"]]}


@pytest.mark.parametrize(
    ("form", "suffix", "content", "options", "reason"),
    [
        (
            "csv",
            "csv",
            "Export\ncity,sales\nSévre,7\n".encode(),
            {"skip_rows": 1},
            "encoding",
        ),
        ("json", "json", RECORDS.encode(), {}, "json"),
        (
            "envelope",
            "json",
            f'{{"rows": {RECORDS}}}'.encode(),
            {"data": "rows"},
            "json",
        ),
        ("xlsx", "xlsx", make_workbook(SHEETS), {"sheet": "Sales"}, "workbook"),
    ],
    ids=["csv", "json", "envelope", "xlsx"],
)
def test_rejects_invalid_files_and_loads_valid_files(
    spark, tmp_path, form, suffix, content, options, reason
):
    input_dir = tmp_path / "inbox"
    rejects_path = str(tmp_path / "rejects")
    input_dir.mkdir()
    (input_dir / f"good.{suffix}").write_bytes(content)
    # This file is corrupted on purpose.
    (input_dir / f"bad.{suffix}").write_bytes(content[:20] + b"\xff")
    (input_dir / "notes.txt").write_text("no delivery")
    (input_dir / f"UPPER 5%.{suffix.upper()}").write_bytes(content)
    (input_dir / f"no bytes.{suffix}").touch()

    target = ParquetTable(tmp_path / "table")
    loaded = run_ingestion(
        spark,
        form,
        input_dir,
        "city string, sales int",
        target,
        rejects_path,
        **options,
    )
    expected = [
        (name, "Sévre", 7) for name in (f"good.{suffix}", f"UPPER 5%.{suffix.upper()}")
    ]
    assert_same_rows(loaded.select("file_id", "city", "sales"), expected)
    expected_rejects = {
        f"bad.{suffix}": reason,
        "notes.txt": "unexpected",
        f"no bytes.{suffix}": "empty",
    }
    assert_same_rows(spark.read.parquet(rejects_path), expected_rejects.items())


@pytest.mark.parametrize(("table", "rejects"), [("inbox", "rejects"), ("table", ".")])
def test_outputs_cannot_overwrite_input_files(spark, tmp_path, table, rejects):
    input_file = tmp_path / "inbox" / "shop.xlsx"
    input_file.parent.mkdir()
    input_file.write_bytes(make_workbook(SHEETS))
    target = ParquetTable(tmp_path / table)
    with pytest.raises(ValueError, match="rows that are read from it"):
        run_ingestion(
            spark, "xlsx", input_file.parent, "city string", target, tmp_path / rejects
        )
    assert input_file.exists()
