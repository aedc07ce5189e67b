"""Build SCIM 2.0 requests that activate or deactivate an account, and parse the readback that verifies them."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fallow.functions.strict_json import with_json_object

# Schema URI for PATCH requests, defined in RFC 7644.
PATCH_SCHEMA = "urn:ietf:params:scim:api:messages:2.0:PatchOp"


def build_patch_payload(active: bool) -> str:
    """Build the PATCH request body. The directory expects the new state as a string in a single-element list."""
    operation = {
        "op": "replace",
        "path": "active",
        "value": [{"value": "true" if active else "false"}],
    }
    return json.dumps(
        {"schemas": [PATCH_SCHEMA], "Operations": [operation]}, separators=(",", ":")
    )


def with_readback_state(calls_df: DataFrame) -> DataFrame:
    """Add `active`, the account state read back after the API call, or null if the response has no valid state."""
    parsed_df = with_json_object(calls_df, "readback", "active boolean", into="account")
    return parsed_df.withColumn("active", col("account.active")).drop("account")
