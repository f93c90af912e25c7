"""Tests that each corpus pipeline stage drops exactly the expected rows from its input."""

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.scratch import materialize
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


def test_each_stage_drops_expected_rows(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    build_query = f"""SELECT text FROM documents JOIN '{data_dir}/labels.parquet' USING (doc_id)
                   WHERE toxic = {{}} AND quality = 1 AND lang = 'en' AND n_chars > 1500 ORDER BY doc_id""".format
    (toxic,), *_ = run_sql(data_dir, build_query(1))
    (exact_duplicate,), (near_duplicate,), (item_prefix,), (clean,), *_ = run_sql(
        data_dir, build_query(0)
    )
    (benchmark_item,), *_ = run_sql(
        data_dir, f"SELECT text FROM '{data_dir}/benchmark.parquet'"
    )
    texts = [
        toxic,
        exact_duplicate,
        exact_duplicate.replace("e", "E"),
        near_duplicate,
        f"{near_duplicate} and more",
        f"{item_prefix} {benchmark_item}",
        clean,
    ]
    dropped_by_stage = [
        [(0, toxic)],
        [
            (1, exact_duplicate),
            (9001, None),
            (None, None),
            (9004, "One"),
            (None, "one"),
        ],
    ]
    dropped_by_stage += [[(4, texts[4])], [(5, texts[5])]]

    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, rows)
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES[:-1], dropped_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        for row in dropped_rows:
            rows.remove(row)
        expected_df = create_documents_df(spark, rows)
        assert (docs.columns, collect_sorted_rows(docs)) == (
            expected_df.columns,
            collect_sorted_rows(expected_df),
        ), name

    encode = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
    ).encode
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(encoded_df.select("doc_id", "ids")) == normalize_rows(
        (doc_id, encode(text or "")) for doc_id, text in rows
    )


def test_empty_tables_produce_empty_output(spark, sample_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(sample_data / "sf0.001" / name).empty_table(),
            tmp_path / name,
        )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
