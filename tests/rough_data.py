"""Generate deliberately corrupted copies of the sample tables for tests.

The dirty copy preserves only the invariants that jobs may rely on: columns in ``REQUIRED_COLUMNS`` are
non-null, leading primary key columns stay unique, and rows sharing an id are exact duplicates. Any other
value may be null, each large table has a hot key covering a third of its rows, and text and vector
columns include edge cases.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

REQUIRED_COLUMNS = {
    "learning_records": "record_id created_at logged_ms",
    "learners": "user_id",
    "course_contents": "content_id",
    "source_catalog": "project_id source_table source_column ordinal_position",
    "model_columns": "column_id project_id model_name column_name source_table source_column is_calculated",
    "model_relations": "relation_id project_id join_type from_column_id to_column_id created_at",
    "deploy_log": "deploy_id project_id manifest created_at",
    "knowledge_docs": "doc_id project_id doc_kind item_id",
    "knowledge_changes": "change_id project_id change_type changed_at",
    "ask_turns": "turn_id thread_id project_id created_at",
    "api_history": "request_id project_id api_type status_code duration_ms created_at",
    "eval_cases": "case_id project_id question gold_sql",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "part": "p_partkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "events": "event_id",
    "nation": "n_nationkey n_name n_regionkey",
    "region": "r_regionkey r_name",
    "chart_requests": "chart_id project_id",
    "documents": "doc_id",
}
TABLES_WITH_DUPLICATES = (
    "learning_records",
    "course_contents",
    "source_catalog",
    "knowledge_changes",
    "lineitem",
    "events",
)
SKEWED_COLUMNS = {
    "learning_records": ("user_id", "content_id"),
    "ask_turns": ("thread_id", "embedding"),
    "knowledge_docs": ("embedding",),
    "knowledge_changes": ("item_id",),
    "orders": ("o_custkey",),
    "lineitem": ("l_orderkey", "l_partkey"),
}
EDGE_CASE_TEXTS = (
    "",
    " ",
    'a,"b"\r\nc\\',
    "\xa0padded\t",
    " x;; y ;",
    "{0} %s",
    "#é😀",
    "null",
)
FREE_TEXT_COLUMNS = (
    "c_name",
    "o_orderpriority",
    "question",
    "payload",
    "doc_text",
    "user_city",
    "title",
    "column_comment",
)
EDGE_CASE_VALUES = {
    **dict.fromkeys(FREE_TEXT_COLUMNS, EDGE_CASE_TEXTS),
    "embedding": (
        [],
        [1.0] * 63,
        [1.0] * 65,
        [0.0] * 64,
        *([invalid] + [1.0] * 63 for invalid in (None, float("nan"), float("inf"))),
    ),
    "o_totalprice": (-250_000.5, 0.0),
    "c_acctbal": (0.0, 2.5, -2.5),
    "lineage": ("", "[", "[1.5]", '["1"]', "[1,]", "7", "[null]", "[1] x", " [ 2 ] "),
    "details": (
        '{"hints":"3","answers":[1,null,[],{"quiz":7,"correct":1,"ms":1.0},{"quiz":"","correct":"False","ms":"-4"}]}',
        '{"hints":-1,"answers":[{"quiz":"q","ms":"99999999999999999999"},{"quiz":"q","ms":-5},{}]}',
        '{"answers":{"quiz":"q"}}',
        '{"answers":[{"quiz":"q"}]} trailing',
        "[]",
    ),
    "reply": (
        '{"sql": 1}',
        '{"sql": "SELECT 1"} Enjoy',
        "{'sql': 'SELECT 1'}",
        "``;`",
        "\\n \\n",
        '{"a": {"sql": "x"}}',
    ),
}


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name, required_columns in REQUIRED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for column in SKEWED_COLUMNS.get(name, ()):
            hot_value = next(row[column] for row in rows if row[column])
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for row in rows:
            row |= {
                key: _corrupt_value(key, value, rng)
                for key, value in row.items()
                if key not in required_columns.split()
            }
            if "logged_ms" in row:
                row["created_at"] += timedelta(microseconds=rng.randrange(1_000_000))
            if "manifest" in row:
                row["manifest"] = _corrupt_json(row["manifest"], rng)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )


def _corrupt_value(key: str, value, rng: random.Random):
    if rng.random() < 0.04:
        return None
    if key in EDGE_CASE_VALUES:
        return rng.choice(EDGE_CASE_VALUES[key]) if rng.random() < 0.12 else value
    if isinstance(value, list):
        return [_corrupt_value("", item, rng) for item in value]
    if isinstance(value, dict):
        return {name: _corrupt_value(name, item, rng) for name, item in value.items()}
    return value


def _corrupt_json(text: str, rng: random.Random) -> str:
    try:
        return json.dumps(_corrupt_value("", json.loads(text), rng))
    except json.JSONDecodeError:
        return text
