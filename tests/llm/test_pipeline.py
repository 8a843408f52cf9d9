import random

from pyspark.sql.functions import lit

import corpus_pipeline
from peerloom.functions.scratch import materialize
from peerloom.llm.jobs import read_texts
from peerloom.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, WORD_PATTERN, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_benchmark(spark, output_dir, *texts):
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    items.write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_prose(rng, 30)
    duplicate_text = generate_prose(rng, 200)
    clean = [generate_prose(rng, 200) for _ in range(20)]
    texts = dict(enumerate(f"{text}\nShare this page" for text in clean))
    texts |= {
        20: None,
        21: generate_prose(rng, 200).upper(),
        30: clean[3],
        31: clean[4] + " again",
        32: f"{generate_prose(rng, 90)} {benchmark_text}",
    }
    texts |= dict.fromkeys(range(40, 46), duplicate_text) | {
        50: f"{generate_prose(rng, 49)}\nShare this page"
    }
    rows = [
        (n, text, "en", f"site{n}", text and len(text)) for n, text in texts.items()
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in ["kept", "row", "leaks"]}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, benchmark_text)

    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {50}, {30, 31, *range(41, 46)}, {32}]
    ):
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, remaining_ids = result, remaining_ids - removed_ids
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            remaining_ids
        ), name
    expected = [texts[0], *clean[1:], duplicate_text]
    assert [
        (row.text, row.n_chars, row.kept) for row in docs.orderBy("doc_id").collect()
    ] == [(text, len(text), "mine") for text in expected]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == remaining_ids


def test_removes_near_duplicates_across_sites_and_preserves_long_text(spark, tmp_path):
    rng = random.Random(2)
    lines = [generate_prose(rng, 70) for _ in range(4)]
    long_text = "\n".join(generate_prose(rng, 100) for _ in range(2000))
    copies = [
        "\n".join(line + f" edit{n}" * (pos == n % 4) for pos, line in enumerate(lines))
        for n in range(12)
    ]
    rows = [
        (n, text, "en", f"site{n}", len(text))
        for n, text in enumerate([long_text, *copies])
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_benchmark(spark, tmp_path, generate_prose(rng, 30))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert sorted(map(tuple, docs.collect())) == rows[:2]


def test_removes_short_and_duplicate_sample_documents_before_packing(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    docs = raw_docs = read_texts(spark, input_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir))
    retained_rows = docs.join(near_duplicate_groups(raw_docs), "doc_id").collect()
    assert len({row.component_id for row in retained_rows}) == len(retained_rows) > 7000
    assert min(len(WORD_PATTERN.findall(row.text)) for row in retained_rows) == 50


def test_every_stage_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    write_benchmark(spark, tmp_path, None, "")
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = spark.createDataFrame(
        [*rows, rows[3], (None, "no id", "en", "a", 5)], SCHEMA
    )
    counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 9, 8, 9, 9]
    assert [
        stage(spark, docs.limit(0), str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
