"""Declared schemas of the fleet export tables. Timestamps are in UTC and stored without a time zone."""

from functools import cache

from pyspark.sql.types import StructType

_TABLE_DDL = {
    "shards": """
        shard_id bigint NOT NULL, shard_name string NOT NULL, jurisdiction string,
        capacity_rows bigint NOT NULL, synced_version bigint""",
    "tenants": """
        tenant_id bigint NOT NULL, tenant_name string NOT NULL, shard_id bigint, jurisdiction string,
        plan_name string NOT NULL, minute_quota int, signed_up_at timestamp_ntz NOT NULL,
        erase_requested_at timestamp_ntz, had_incident boolean""",
    "tenant_rows": """
        row_id bigint NOT NULL, tenant_id bigint NOT NULL, shard_id bigint NOT NULL, parent_row_id bigint,
        ref_code string, row_state string, owner_name string, quantity int, amount_text string,
        content_text string NOT NULL, updated_at timestamp_ntz, row_version bigint NOT NULL""",
    "logins": """
        login_id bigint NOT NULL, session_id bigint NOT NULL, principal string NOT NULL, tenant_id bigint,
        login_at timestamp_ntz NOT NULL, is_reader boolean, is_owner boolean, is_admin boolean""",
    "session_details": """
        session_id bigint NOT NULL, read_all boolean NOT NULL, tenant_id bigint, login_id bigint""",
    "row_writes": """
        write_id bigint NOT NULL, write_kind string NOT NULL, row_id bigint, tenant_id bigint,
        content_text string, session_id bigint NOT NULL, login_id bigint, read_version bigint,
        read_stamp timestamp_ntz, new_stamp timestamp_ntz, read_at timestamp_ntz,
        write_at timestamp_ntz NOT NULL, received_at timestamp_ntz NOT NULL, app_release string""",
    "api_requests": """
        request_id bigint NOT NULL, tenant_id bigint, shard_id bigint NOT NULL, session_id bigint,
        route string NOT NULL, status_code int, duration_ms int, response_bytes bigint, row_id bigint,
        version_bytes binary, requested_at timestamp_ntz NOT NULL, received_at timestamp_ntz NOT NULL""",
    "desired_state": """
        desired_id bigint NOT NULL, entry_kind string NOT NULL, schema_name string NOT NULL,
        object_name string NOT NULL, index_name string NOT NULL, column_name string, key_ordinal int,
        is_descending boolean, is_included boolean""",
    "catalog_objects": """
        shard_id bigint NOT NULL, object_id bigint NOT NULL, schema_name string NOT NULL,
        object_name string NOT NULL, is_system boolean NOT NULL,
        object_columns array<struct<
            column_id: int, column_name: string, type_name: string, is_nullable: boolean>> NOT NULL""",
    "catalog_indexes": """
        shard_id bigint NOT NULL, object_id bigint NOT NULL, index_id bigint NOT NULL, index_name string,
        index_type int NOT NULL, is_unique boolean NOT NULL, is_primary_key boolean NOT NULL,
        is_unique_constraint boolean NOT NULL,
        index_columns array<struct<
            index_column_id: int, column_id: int, key_ordinal: int, is_descending: boolean,
            is_included: boolean>> NOT NULL""",
    "index_changes": """
        change_id bigint NOT NULL, shard_id bigint NOT NULL, change_kind string NOT NULL,
        schema_name string NOT NULL, object_name string NOT NULL, index_name string NOT NULL,
        new_name string,
        new_columns array<struct<
            column_name: string, key_ordinal: int, is_descending: boolean, is_included: boolean>>,
        guard_on boolean NOT NULL, issued_at timestamp_ntz NOT NULL""",
    "site_files": """
        file_id bigint NOT NULL, site_id bigint NOT NULL, site_name string NOT NULL,
        file_path string NOT NULL, file_text string,
        front_matter struct<
            layout: string, title: string, lang: string, post_date: date, tags: array<string>>""",
}

TABLE_NAMES = tuple(_TABLE_DDL)


@cache
def schema_of(name: str) -> StructType:
    return StructType.fromDDL(_TABLE_DDL[name])
