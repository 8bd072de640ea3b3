"""End-to-end tests for the corpus pipeline. The low-quality texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import make_df


def write_data_folder(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(
        spark, [(1, random_text(999, 15))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = [(n, random_text(n, 100 + n), "abc"[n % 3]) for n in range(60)]
    low_quality = [(100 + n, "BUY!! NOW!! " * (20 + n), "a") for n in range(20)]
    duplicates = [(200, clean[0][1], "a"), (201, f"{clean[3][1]} and more", "a")]
    contaminated = [(300, f"{random_text(300, 100)} {random_text(999, 15)}", "a")]
    rows = clean + low_quality + duplicates + contaminated + EDGE_CASE_ROWS
    labels = [
        (row[0], 1) for row in clean[:45] + duplicates + contaminated + EDGE_CASE_ROWS
    ] + [(row[0], 0) for row in low_quality[:15]]
    result_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, labels)
    )
    result_rows = result_df.collect()

    doc_counts = Counter(row.doc_id for row in result_rows)
    assert not doc_counts.keys() & {
        row[0] for row in low_quality + duplicates + contaminated
    }
    # The highest-weighted source is small enough to be upsampled 2x.
    assert all(doc_counts[doc_id] == 2 for doc_id, _, source in clean if source == "a")
    assert max(Counter(row.text for row in result_rows).values()) == 2
    assert {(row.doc_id, row.text, row.source) for row in result_rows} <= set(rows)
    assert len({(row.shard, row.slot) for row in result_rows}) == len(result_rows)
    assert result_df.columns == [*documents(spark, []).columns, "shard", "slot"]
    assert_extra_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [])
    ).isEmpty()
