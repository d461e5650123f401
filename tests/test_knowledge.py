"""Tests for importing and exporting question-SQL pairs and instructions, using synthetic data."""

import pytest

from facetwise.indexing.index import DOCUMENT_SCHEMA
from facetwise.knowledge.exports import export_knowledge
from facetwise.knowledge.imports import import_instructions, import_pairs
from tests.comparing import rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_pairs_reports_counts_and_stores_rejected_rows_with_reason(
    spark, store, tmp_path, line_end
):
    lines = [
        "sql,note,question,project_id",
        '"SELECT ""a""\r\nFROM t",x, Why? ,1',
        "SELECT 1,x,\xa0,1",
        ",x,Why?,1",
        f"SELECT 1,x,{'q' * 1001},1",
        "SELECT 1,x,Why?,first",
    ]
    (tmp_path / "pairs.csv").write_bytes(line_end.join(lines).encode())
    report = import_pairs(spark, str(tmp_path / "pairs.csv"), store)
    assert (report.accepted, report.failed, report.total) == (1, 4, 5)
    assert rows(store.read("sql_pairs"), "project_id", "question", "sql_text") == [
        (1, " Why? ", 'SELECT "a"\r\nFROM t')
    ]
    reasons = ["malformed", "no_question", "no_sql", "question_too_long"]
    assert rows(store.read("sql_pairs_failed"), "status") == list(zip(reasons))


def test_missing_file_or_column_raises_descriptive_error(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        import_pairs(spark, str(tmp_path / "nowhere.csv"), store)
    (tmp_path / "short.csv").write_text("instruction_id,instruction\n1,Round.\n")
    with pytest.raises(ValueError, match="is_default"):
        import_instructions(spark, str(tmp_path / "short.csv"), store)


def test_invalid_header_in_one_file_aborts_entire_import(spark, store, tmp_path):
    (tmp_path / "a.csv").write_text(
        "instruction_id,instruction,is_default\n1,Round to whole numbers.,true\n"
    )
    (tmp_path / "b.csv").write_text("instruction_id,instruction,other\n2,Sort.,x\n")
    with pytest.raises(Exception, match="is_default"):
        import_instructions(spark, str(tmp_path / "*.csv"), store)
    assert "instructions" not in store.latest()


def test_export_import_round_trip(spark, frame, store, tmp_path):
    documents_df = frame(
        DOCUMENT_SCHEMA,
        (1, 7, "instruction", "i", "second, really?", "old", True),
        (2, 7, "instruction", "i", "", "old", True),
        (3, 7, "instruction", "i", "first?", "old", True),
        (4, 7, "instruction", "i", "second, really?", 'Say "net"\nalways', None),
    )
    export_knowledge(documents_df, str(tmp_path / "export"))
    assert [path.read_text() for path in tmp_path.glob("export/sql_pairs/*.csv")] == [
        "project_id,question,sql\n"
    ]
    assert import_pairs(spark, str(tmp_path / "export/sql_pairs"), store).total == 0
    imported_df = import_instructions(
        spark, str(tmp_path / "export/instructions"), store
    ).records
    assert rows(imported_df) == [
        (
            None,
            7,
            "exported_instruction_i",
            'Say "net"\nalways',
            ["second, really?", "first?"],
            False,
            "accepted",
        )
    ]
