"""The upsert statements the database delivery issues."""

from __future__ import annotations

from lakecensus.sinks.jdbc import merge_statement, report_columns


def test_table_report_keeps_attributes_on_conflict():
    columns, updated = report_columns("table")
    sql = merge_statement("table_level_assets", "table_level_assets_staging", "table_id", columns, updated)
    update_part = sql.split("WHEN MATCHED THEN UPDATE SET ")[1].split(" WHEN NOT MATCHED")[0]
    assert "table_name" not in update_part and "namespace" not in update_part
    assert update_part.count("=") == 5
    assert "INSERT (table_id, table_name, domain, creator, namespace, partition_counts" in sql


def test_group_report_replaces_six_numbers():
    columns, updated = report_columns("creator")
    sql = merge_statement("user_level_assets", "user_level_assets_staging", "creator", columns, updated)
    assert "ON t.creator = s.creator" in sql
    assert sql.split("UPDATE SET ")[1].split(" WHEN")[0].count("=") == 6
    assert "file_base_counts = s.file_base_counts" in sql
