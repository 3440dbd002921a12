"""DataFrame operators: ingest, cleanse, merge, history, star joins and quality checks.

They know nothing about any particular business: keys, cursors and tracked
columns are arguments.
"""

from stratum.operators.cleanse import (
    active_filter,
    column_projection,
    latest_active_per_key,
    latest_per_key,
    null_default_fill,
    standardize_phone_column,
)
from stratum.operators.history import (
    META_COLUMNS,
    current_version_filter,
    scd2_check,
    scd2_initialize,
    scd2_timestamp,
)
from stratum.operators.ingest import (
    event_window_filter,
    high_watermark,
    high_watermark_filter,
    incremental_append,
    load_stamp,
    not_null_gate,
    surrogate_keys,
)
from stratum.operators.merge import (
    change_stamp,
    column_survivorship,
    merge_update_columns,
    absent_keys,
    merge_with_predicate,
    prior_state_join,
    reconcile_join,
    row_change_flag,
    scd1_soft_delete,
    soft_delete_flag,
    upsert_columns,
)
from stratum.operators.quality import (
    Check,
    QualityFailure,
    SchemaMismatch,
    assert_unique_keys,
    check_accepted_values,
    check_not_null,
    check_summary,
    check_unique,
    key_constraints,
    raise_on_errors,
    schema_contract,
    schema_drift_guard,
    source_freshness,
    store_failures,
)

__all__ = [name for name in dir() if not name.startswith("_")]
