import pytest

from tallymill.jobs import ledgered_intake
from tallymill.jobs.ledgered_intake import LEDGER_FOLDER, IncrementalIngestion
from tallymill.sources.literal import create_literal_table
from tests.support.results import assert_same_rows

# The second file is intentionally truncated.
CSV_CONTENTS = ['city\n"Oak\nEnd"\n', 'city\n"Elm', "city\nAsh\nAsh"]
FILES = list(enumerate([*CSV_CONTENTS, CSV_CONTENTS[0]], start=1))
EXPECTED_LEDGER = [
    (1, "loaded", None, 1),
    (2, "cut_short", None, 0),
    (3, "loaded", None, 2),
    (4, "resent", 1, 0),
]


def test_ingestion_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    files = create_literal_table(spark, FILES, "file_id bigint, content string")
    ingestion = IncrementalIngestion(tmp_path, "city string")
    write_parquet = ledgered_intake.write_parquet
    ingestion.run(files.filter("file_id = 1"))

    def fail_on_ledger_write(df, folder, **options):
        if f"/{LEDGER_FOLDER}/" in folder:
            raise ConnectionError("lost on purpose")
        write_parquet(df, folder, **options)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledgered_intake, "write_parquet", fail_on_ledger_write)
        ingestion.run(files.filter("file_id <= 3"))
    assert_same_rows(ingestion.records(spark), [(1, "Oak\nEnd")])

    for _ in range(2):
        ingestion.run(files)
    assert_same_rows(
        ingestion.records(spark), [(1, "Oak\nEnd"), (3, "Ash"), (3, "Ash")]
    )
    assert_same_rows(ingestion.statement(spark), EXPECTED_LEDGER)
