"""Schemas of the tables that the library reads and writes."""

from pyspark.sql import DataFrame

# One row per view. Duplicates and nulls are allowed.
INTERACTIONS = "customer string, product string"

# The model: one row per unordered pair of products that share a customer.
SIMILARITY = "p1 string, p2 string, value double"

# Each product's top neighbours, ranked from 1.
RANKED_LISTS = "product string, rank int, item string, score double"

# Raw CSV history files, one row per line.
HISTORY_LINES = "path string, line_no bigint, line string"

# View events from the message bus; the expected format of `value` is `CUSTOMER,PRODUCT`.
VIEW_MESSAGES = (
    "message_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, value string"
)

# Raw prediction requests; `query` is the percent-encoded query string.
REQUEST_LOG = (
    "request_id bigint, requested_at timestamp_ntz, method string, query string"
)

# Parsed requests, queued for batch scoring.
SCORING_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, customer string, product string"
)

CATALOG = "product string, listed_on date"

# Requests to erase a customer's data.
ERASURE_REQUESTS = "request_id bigint, requested_at timestamp_ntz, customer string"

# Full snapshots of externally trained models, one per training date.
MODEL_VERSIONS = f"trained_on date, {SIMILARITY}"


def require_columns(df: DataFrame, *required_columns: str) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    existing_columns = {column.lower() for column in df.columns}
    missing = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing:
        raise ValueError(f"Missing columns {missing}; the table has {df.columns}")
