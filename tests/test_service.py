"""Tests for SQL requests, dashboards and the request log."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from facetwise import Manifest, SemanticLayer
from facetwise.service.dashboard import Dashboard
from facetwise.service.request_log import paginate_log, compact_responses
from facetwise.service.requests import export_records, run_sql
from facetwise.session import configured
from facetwise.sources.tables import read_table
from tests.comparing import rows, read_table_rows
from tests.conftest import FORCE_SKEW_HANDLING_CONF

MULTI_TASK_CONF = {
    **FORCE_SKEW_HANDLING_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
MANIFEST = Manifest.from_json(
    {
        "models": [
            {"name": "t", "tableReference": {"table": "t"}, "columns": [{"name": "x"}]}
        ]
    }
)


def test_run_sql_returns_records_and_logs_accepted_and_rejected_requests(
    spark, frame, tmp_path
):
    tables = {"t": frame("x int", (2,), (None,), (1,), (3,))}
    result_df = run_sql(
        spark,
        MANIFEST,
        "SELECT x FROM t ORDER BY x DESC NULLS FIRST",
        str(tmp_path),
        2,
        tables,
    )
    assert rows(result_df, "position", "record", "total_rows") == [
        (1, '{"x":null}', 2),
        (2, '{"x":3}', 2),
    ]
    assert rows(spark.read.text(f"{tmp_path}/records/*")) == rows(result_df, "record")

    for manifest, statement in (
        (MANIFEST, " "),
        (None, "SELECT 1"),
        (MANIFEST, "SELECT y FROM t"),
    ):
        with pytest.raises((ValueError, AnalysisException)):
            run_sql(spark, manifest, statement, str(tmp_path), tables=tables)
    log_df = spark.read.parquet(f"{tmp_path}/log").dropna()
    assert rows(log_df, "status_code") == [(200,), (400,), (400,), (400,)]


def test_export_records_preserves_null_fields(spark, frame, tmp_path):
    export_records(frame("a int, b string", (1, None)), str(tmp_path / "out"))
    assert rows(spark.read.text(str(tmp_path / "out"))) == [('{"a":1,"b":null}',)]


def test_dashboard_serves_cached_results_and_isolates_item_failures(
    spark, frame, tmp_path
):
    def make_dashboard(value):
        items = {
            "fragile": "SELECT if(x = 0, raise_error('zero'), x) AS y FROM t",
            "plain": "SELECT x FROM t",
        }
        return Dashboard(
            SemanticLayer(spark, MANIFEST, {"t": frame("x int", (value,))}),
            items,
            str(tmp_path),
        )

    assert make_dashboard(1).refresh() == {"fragile": "success", "plain": "success"}
    dashboard = make_dashboard(0)
    assert rows(dashboard.serve("plain")) == [(1,)]
    assert dashboard.refresh() == {"fragile": "failed", "plain": "success"}
    assert rows(dashboard.serve("plain")) == [(0,)] and rows(
        dashboard.serve("fragile")
    ) == [(1,)]
    log_df = dashboard.log().filter("started_at <= finished_at")
    assert (
        log_df.count() == 4
        and "zero" in log_df.filter("status = 'failed'").first().error
    )


def test_pagination_has_no_overlaps_or_gaps(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "api_history")
    requests = [
        row
        for row in read_table_rows(sample_dir, "api_history")
        if row["project_id"] == 1
    ]
    requests.sort(key=lambda row: row["request_id"])
    requests.sort(key=lambda row: row["created_at"], reverse=True)
    pages = [
        paginate_log(log_df, {"project_id": 1}, offset=start, limit=25).collect()
        for start in range(0, len(requests), 25)
    ]
    assert [row.request_id for page in pages for row in page] == [
        row["request_id"] for row in requests
    ]
    assert [page[0].has_more for page in pages] == [True] * (len(pages) - 1) + [False]


def test_compact_responses_replaces_only_result_rows(frame, sample_dir):
    edge_cases = [
        '{"records":[],"a":null,"b":{"c":[1.5,"é"]}}',
        '{"records":"[1]"}',
        '{"records":[1]} x',
        "[]",
        "{",
        None,
    ]
    responses = [
        (row["api_type"], row["response_payload"])
        for row in read_table_rows(sample_dir, "api_history")
    ]
    log_df = frame(
        "api_type string, response_payload string",
        *responses,
        *[("RUN_SQL", text) for text in edge_cases],
    )
    for row in compact_responses(log_df).collect():
        try:
            response = json.loads(row.response_payload)
            parent, key, label = {
                "RUN_SQL": lambda: (response, "records", "records"),
                "GENERATE_VEGA_CHART": lambda: (
                    response["vegaSpec"]["data"],
                    "values",
                    "data points",
                ),
            }[row.api_type]()
            omitted_count = len(parent[key] + [])
        except (KeyError, TypeError, ValueError):
            assert (row.omitted, row.note, row.slim_payload) == (
                None,
                None,
                row.response_payload,
            )
        else:
            parent[key] = [f"{omitted_count} {label} omitted"]
            assert (row.omitted, [row.note], json.loads(row.slim_payload)) == (
                omitted_count,
                parent[key],
                response,
            )


def test_compact_responses_preserves_edge_case_json_fields_verbatim(frame):
    template = ' { "big": %s, "far": 1e400, "records": [1], "a": 1, "a": {"records": [2]}, "records" : %s }\n'
    log_df = frame(
        "api_type string, response_payload string",
        ("RUN_SQL", template % ("7" * 42, "[{}, []]")),
    )
    assert compact_responses(log_df).first().slim_payload == template % (
        "7" * 42,
        '["2 records omitted"]',
    )


def test_only_edge_case_payloads_use_python_fallback(frame, monkeypatch):
    monkeypatch.setattr(
        "facetwise.service.request_log._slim", lambda *_: (0, "python", "python")
    )
    json_values = ["1.5", '"3e4-5e6"', "1e400", "0." + "1" * 40, '"\\ud83d"']
    payloads = [
        (n, "RUN_SQL", f'{{"records": [], "member": {value}}}')
        for n, value in enumerate(json_values)
    ]
    compacted_df = compact_responses(
        frame("n int, api_type string, response_payload string", *payloads)
    )
    assert [note == "python" for _, note in rows(compacted_df, "n", "note")] == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_large_limit_numbers_and_writes_rows_across_multiple_tasks(spark, tmp_path):
    tables = {"t": spark.range(500).toDF("x")}
    statement = "SELECT -x AS y FROM t ORDER BY x DESC"
    with configured(spark, MULTI_TASK_CONF):
        result_df = run_sql(
            spark, MANIFEST, statement, str(tmp_path), 2_000_000, tables
        )
    expected = [f'{{"y":{-x}}}' for x in reversed(range(500))]
    assert rows(result_df, "position", "record") == list(enumerate(expected, start=1))
    part_files = sorted(tmp_path.glob("records/*/part-*"))
    assert (
        len(part_files) > 4
        and [line for path in part_files for line in path.read_text().split()]
        == expected
    )


def test_deep_pagination_uses_multiple_partitions(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "api_history")
    expected = rows(paginate_log(log_df, {}, offset=300, limit=150))
    with configured(spark, MULTI_TASK_CONF):
        page_df = paginate_log(log_df, {}, offset=300, limit=150)
        assert (
            rows(page_df) == expected
            and page_df.select(F.spark_partition_id()).distinct().count() > 1
        )
