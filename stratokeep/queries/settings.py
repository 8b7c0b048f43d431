"""Settings shared by several predefined queries."""

SNAPSHOT_TIME = "2024-01-20T00:00:00Z"
# The log is compacted up to this time.
RETENTION_HORIZON = "2024-01-15T00:00:00Z"

PRIMARY_REGION = "xa-west-1"
STANDBY_REGION = "xa-south-1"
# Source IP recorded on the synthetic events generated for existing objects.
IMPORT_SOURCE_IP = "192.0.2.1"

# Tags that bucket owners set to opt in to or out of recovery.
RECOVERY_ENABLED_TAG = {"tag_key": "Recovery", "tag_value": "enabled"}
RECOVERY_DISABLED_TAG = {"tag_key": "Recovery", "tag_value": "disabled"}
