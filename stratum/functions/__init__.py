"""Column expressions: hashed keys, version ids, change hashes and text rules.

Each function returns a ``Column`` built from built-in Spark expressions, so it
stays inside whole-stage codegen; none of them is a Python UDF.
"""

from stratum.functions.keys import (
    SURROGATE_NULL_TOKEN,
    row_hash_concat,
    scd_id,
    surrogate_key,
    utc_text,
)
from stratum.functions.phone import (
    PHONE_RULE,
    phone_standardize,
    register_phone_function,
)
from stratum.functions.flags import positive_int_flag

__all__ = [
    "SURROGATE_NULL_TOKEN",
    "surrogate_key",
    "scd_id",
    "utc_text",
    "row_hash_concat",
    "phone_standardize",
    "PHONE_RULE",
    "register_phone_function",
    "positive_int_flag",
]
