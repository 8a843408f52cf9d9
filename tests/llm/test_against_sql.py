import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect

from peerloom.llm import jobs, jobs_sql
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import normalize_rows


def make_edge_case_documents():
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"Story {i % 2}\n\n Share this page\r\nEnd {i % 4}" for i in range(8)),
    ] * 2
    sources = [f"site{i}" if i % 7 else None for i in range(len(texts))]
    return pa.table({"doc_id": range(len(texts)), "text": texts, "source": sources})


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("job", [jobs.texts_without_boilerplate, jobs.near_duplicates])
def test_job_matches_reference_sql(job, corpus, spark, data_dir, tmp_path):
    pq.write_table(make_edge_case_documents(), tmp_path / "documents.parquet")
    input_dir = tmp_path if corpus == "odd" else data_dir / "sf0.01"
    with connect(config={"threads": 2}) as conn:
        conn.read_parquet(f"{input_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(jobs_sql, job.__name__.upper())).to_arrow_table()
    actual = job(spark, str(input_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert normalize_rows(actual) == normalize_rows(expected)
