import corpus_pipeline
from tests.llm.samples import make_dataframe, edge_case_documents, generate_text
from tests.llm.test_packing import check_sequences
from tests.llm.test_quality import DOCUMENT_SCHEMA, LABEL_SCHEMA, generate_junk_text
from tests.support import assert_same_rows, rows_of


def write_input_tables(spark, data_dir, documents, labels, benchmark):
    make_dataframe(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_dataframe(spark, benchmark, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    benchmark_text = generate_text(30, "item")
    clean = [(n, generate_text(80, n), f"s{n % 4}", "en") for n in range(40)]
    clean += [(n, text, None, None) for n, text in edge_case_documents()[-3:]] + [
        (50, None, None, None)
    ]
    low_quality = [
        (n, generate_junk_text(n), f"s{n % 4}", "en") for n in range(100, 118)
    ]
    duplicates = [
        (200, clean[0][1] + " ", "s1", "en"),
        (201, "", "s1", "en"),
        clean[1],
        clean[-2],
    ]
    contaminated = [(300, f"{generate_text(60, 300)} {benchmark_text}", "s2", "en")]
    labels = [(n, 1) for n in [*range(25), 50]] + [(n, 0) for n in range(100, 112)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, benchmark_text)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = clean + duplicates + contaminated, clean + contaminated, clean
    for (name, run_stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        filtered_df = run_stage(spark, docs, data_dir)
        assert filtered_df.columns == docs.columns
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert_same_rows([row[:4] for row in rows_of(docs)], expected)
    check_sequences(
        rows_of(corpus_pipeline.run(spark, data_dir)), [d[:3] for d in clean], 2048
    )


def test_empty_tables_pass_through(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )
