"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import documents, random_text
from tests.support import assert_same_rows
from tillcast.llm.__main__ import main


def test_saves_query_result_and_fails_if_output_exists(spark, tmp_path):
    rows = [(1, random_text(1, 50)), (2, random_text(1, 50)), (3, random_text(2, 50))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    argv = f"document_fingerprints --data {tmp_path} --save-to {tmp_path}/saved".split()
    main(argv)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved").select("doc_id", "n_near"),
        [(1, 1), (2, 1), (3, 0)],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
