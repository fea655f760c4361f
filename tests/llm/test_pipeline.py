from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.queries import DOCUMENTS, LABELS
from tallyhouse.sources.files import read_table
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    get_feed_dir,
    collect_sorted_rows,
    list_scratch_dirs,
    collect_sorted_values,
)

PASSAGE = prose("passage", 60)
INJECTED_DOCUMENTS = {
    9001: prose("copied", 300),
    9002: prose("copied", 300).upper(),
    9003: f"{prose(1, 80)} {PASSAGE}",
    9004: f"{prose(2, 80)} {PASSAGE} {prose(3, 80)}",
}


@pytest.fixture(scope="module")
def results(spark, frame):
    """Return the input and each stage's output for a corpus with injected duplicates, edge cases and conflicting columns."""
    feed_dir = get_feed_dir("sf0.01")
    injected_df = frame(
        DOCUMENTS.ddl,
        *(
            (*row, None, None, None)
            for row in [*INJECTED_DOCUMENTS.items(), *make_edge_case_rows(9101)]
        ),
    )
    stage_dfs = [
        with_conflicting_columns(
            read_table(spark, feed_dir, DOCUMENTS).union(injected_df)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], feed_dir)))
    return stage_dfs


def test_all_stages_except_last_preserve_input_columns(results):
    assert all(
        df.columns == [*DOCUMENTS.columns, *CONFLICTING_COLUMNS] for df in results[:-1]
    )


def test_drops_toxic_documents_and_retains_clean_ones(spark, results):
    retained_ids = set(collect_sorted_values(results[1], "doc_id"))
    labels = collect_sorted_rows(
        read_table(spark, get_feed_dir("sf0.01"), LABELS), "doc_id", "toxic"
    )
    confusion_matrix = Counter(
        (toxic, doc_id in retained_ids) for doc_id, toxic in labels
    )
    assert (
        confusion_matrix[1, False] > 5 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )


def test_removes_duplicate_documents_and_passages(results):
    texts = dict(
        collect_sorted_rows(
            results[3].filter("doc_id BETWEEN 9000 AND 9100"), "doc_id", "text"
        )
    )
    assert results[2].filter("doc_id IN (9002, 9102, 9103)").count() == 0
    assert texts == {
        9001: INJECTED_DOCUMENTS[9001],
        9003: INJECTED_DOCUMENTS[9003],
        9004: f"{prose(2, 80)} {prose(3, 80)}",
    }
    assert results[3].filter("n_chars != length(text)").count() == 0


def test_every_copy_in_the_mix_is_packed(results):
    copy_counts = Counter(collect_sorted_values(results[4], "doc_id"))
    assert set(copy_counts.values()) == {1, 2, 3} and set(copy_counts) < set(
        collect_sorted_values(results[3], "doc_id")
    )
    assert (
        Counter(collect_sorted_values(results[5].filter("piece = 0"), "doc_id"))
        == copy_counts
    )


def test_handles_empty_corpus_and_cleans_up_intermediate_results(
    spark, frame, tmp_path
):
    for table in (DOCUMENTS, LABELS):
        frame(table.ddl).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    dirs_before = list_scratch_dirs(spark)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(list_scratch_dirs(spark) - dirs_before) == 1
