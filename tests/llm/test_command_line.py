from __future__ import annotations

from swipehouse.llm.__main__ import main
from tests.llm.compare import assert_rows_equal
from tests.llm.made_up import make_document, table


def test_named_query_writes_result(spark, tmp_path):
    table(spark, [make_document(1, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["rule_verdicts", "--input", str(tmp_path), "--out", str(tmp_path / "result")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select(
            "doc_id", "n_words", "kept"
        ),
        [(1, 2, False)],
    )
