"""End-to-end tests for the corpus pipeline on sample, edge-case and empty inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_packing import reference_pieces, collect_validated_sequences
from tests.support import assert_same_rows, tuples
from tillcast.llm.corpus import read_documents


@pytest.fixture
def run_stages(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on a directory and returns the input rows and each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path / "stages")
    )

    def run(data_dir: str) -> list[list]:
        result_df = corpus_pipeline.run(spark, data_dir)
        stage_dfs = [
            spark.read.parquet(str(tmp_path / "stages" / name))
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        docs = read_documents(spark, data_dir)
        assert all(df.dtypes == docs.dtypes for df in stage_dfs)
        return [*map(tuples, [docs, *stage_dfs]), result_df.collect()]

    return run


def test_each_stage_consumes_previous_stage_output(run_stages, small_dir):
    docs, filtered, deduped, mixed, packed = run_stages(small_dir)
    assert set(filtered) <= set(docs) and len(filtered) >= 0.99 * len(docs)
    retained_ids = {
        doc_id
        for doc_id, *_, is_retained in brute_force_duplicate_groups(filtered)
        if is_retained
    }
    assert len(retained_ids) < len(filtered)
    assert_same_rows(deduped, [row for row in filtered if row[0] in retained_ids])

    assert set(mixed) < set(deduped) and max(Counter(mixed).values()) == 3
    available_words, sampled_words = (
        Counter(row[3] for row in rows for _ in split_words(row[1]))
        for rows in (deduped, mixed)
    )
    for source, target in reference_targets(available_words).items():
        assert (
            abs(sampled_words[source] - target)
            <= 1
            + max(len(split_words(row[1])) for row in deduped if row[3] == source) / 2
        )

    assert_same_rows(
        [row[:4] for row in packed],
        [piece[:4] for piece in reference_pieces(mixed, 2048)],
    )
    assert collect_validated_sequences(packed, 2048)


def test_all_stages_handle_edge_case_rows(spark, tmp_path, run_stages):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    _, filtered, deduped, mixed, packed = run_stages(str(tmp_path))
    assert Counter(row[0] for row in filtered) == {None: 1, 5: 3, 6: 1, -7: 1, 2**62: 1}
    assert Counter(row[0] for row in deduped) == {None: 1, 5: 2, -7: 1, 2**62: 1}
    assert Counter(row[0] for row in mixed) == Counter(
        row["doc_id"] for row in packed if row["piece"] == 0
    )
    assert Counter(row[0] for row in mixed)[-7] == 3


def test_empty_input_produces_empty_output(spark, tmp_path, run_stages):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run_stages(str(tmp_path)) == [[]] * 5


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "one"), (2, "two"), (3, "three")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    partial_file = tmp_path / "work" / "second" / "part-0.parquet"
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id != 1")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if not partial_file.exists():
            partial_file.parent.mkdir()
            # Simulate a truncated Parquet file left by an interrupted write.
            partial_file.write_bytes(b"PAR1")
            raise InterruptedError
        return docs.filter("doc_id != 2")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).select(
                "doc_id"
            ),
            [(3,)],
        )
    assert calls == ["first", "second", "second"] and partial_file.exists()
