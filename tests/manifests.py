"""Pure-Python helpers for parsing deployed manifests in brute-force reference checks."""

import json
from contextlib import suppress

from tests.comparing import read_table_rows


def load_latest_manifests(data_dir: str) -> dict[int, dict]:
    """Return each project's latest successfully deployed manifest, omitting projects where it is invalid JSON."""
    deploys = sorted(
        read_table_rows(data_dir, "deploy_log"),
        key=lambda row: (row["created_at"], row["deploy_id"]),
    )
    manifests = {}
    for project_id, manifest_json in {
        row["project_id"]: row["manifest"]
        for row in deploys
        if row["status"] == "SUCCESS"
    }.items():
        with suppress(json.JSONDecodeError):
            manifests[project_id] = json.loads(manifest_json) or {}
    return manifests


def items(parent: dict, key: str) -> list[dict]:
    return [item or {} for item in parent.get(key) or []]


def named_items(parent: dict, key: str) -> list[dict]:
    return [item for item in items(parent, key) if item.get("name") is not None]


def visible_columns(model: dict) -> list[dict]:
    return [
        column
        for column in items(model, "columns")
        if not (column.get("isHidden") or column.get("relationship"))
    ]


def description(item: dict) -> str:
    return (item.get("properties") or {}).get("description") or ""
