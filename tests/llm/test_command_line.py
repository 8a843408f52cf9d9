from peerloom.llm.__main__ import main
from tests.llm.support import documents


def test_cli_writes_job_output(spark, tmp_path):
    # The email address is synthetic test data.
    documents(spark, ["write to jane@example.org"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["personal_data_spans", str(tmp_path), "--output", str(tmp_path / "spans")])
    assert spark.read.parquet(str(tmp_path / "spans")).first().spans == "email:9:25"
