"""DDL schemas for the data lake tables."""

_LINES_SCHEMA = "file_name string, kind string, line_no bigint, line string"
_KEY_VALUE_PAIRS_TYPE = "array<struct<key string, value string>>"
_CREDENTIALS_TYPE = "array<struct<credential_id string, status string>>"
_BEHAVIOR_FIELDS = (
    "target_origin_id string, allowed_methods array<string>, "
    "trusted_signers boolean, trusted_key_groups boolean"
)

ATTRIBUTES_TYPE = "array<struct<name string, n string, s string>>"

SCHEMAS = {
    "object_events": """
        bucketname string, key string, version string, eventname string, eventtime string,
        sequencer string, sourceipaddress string, received_at timestamp""",
    "object_versions": """
        bucketname string, key string, version_id string, is_latest boolean,
        is_delete_marker boolean, last_modified timestamp, size_bytes bigint""",
    "storage_buckets": f"""
        bucketname string, account_id string, region_name string, versioning_status string,
        notifications_on boolean, inventory_ids array<string>, policy_json string,
        tags {_KEY_VALUE_PAIRS_TYPE}""",
    "cloud_resources": f"""
        resource_id string, resource_arn string, resource_type string, tags {_KEY_VALUE_PAIRS_TYPE}""",
    "disk_volumes": f"""
        volume_id string, account_id string, region_name string, state string,
        volume_type string, iops int, size_gb int, snapshot_id string, create_time timestamp,
        attachments array<struct<instance_id string, device string>>, tags {_KEY_VALUE_PAIRS_TYPE}""",
    "disk_snapshots": """
        snapshot_id string, account_id string, region_name string, volume_id string,
        description string, start_time timestamp, size_gb int""",
    "cdn_distributions": f"""
        distribution_id string, domain_name string, etag string, aliases array<string>,
        web_acl_id string, tls_version string,
        origins array<struct<origin_id string, domain_name string, access_identity string>>,
        default_behavior struct<{_BEHAVIOR_FIELDS}>,
        cache_behaviors array<struct<path_pattern string, {_BEHAVIOR_FIELDS}>>, tags {_KEY_VALUE_PAIRS_TYPE}""",
    "recovery_points": f"""
        recovery_point_arn string, vault_name string, listing_pos bigint, resource_name string,
        resource_type string, status string, created_at timestamp, iam_role_arn string,
        is_encrypted boolean, encryption_key_arn string, key_manager string,
        restore_metadata {_KEY_VALUE_PAIRS_TYPE}""",
    "table_items": f"table_name string, item_id string, attributes {ATTRIBUTES_TYPE}",
    "iam_users": f"""
        user_name string, has_login_profile boolean, access_keys {_CREDENTIALS_TYPE},
        ssh_keys {_CREDENTIALS_TYPE},
        service_credentials array<struct<credential_id string, status string, service string>>,
        mfa_serials array<string>, attached_policies array<string>,
        inline_policies array<string>, group_names array<string>""",
    "input_lines": _LINES_SCHEMA,
    "listing_pages": "listing string, scope_id string, page_no bigint, body string",
    "setup_lines": _LINES_SCHEMA,
    "instance_options": """
        instance_id string, scanned_at timestamp,
        options struct<http_tokens string, http_endpoint string, hop_limit int>""",
    "container_images": """
        account_id string, region_name string, repository string, digest string,
        image_tags array<string>, pushed_at timestamp, size_bytes bigint""",
}
