"""North American phone number standardization."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Digits of a North American number: an optional country code 1, an area code
#: that starts with 2 to 9, an exchange and a line number; and how they are shown.
NUMBER = "^1?([2-9][0-9]{2})([0-9]{3})([0-9]{4})$"
SHOWN = "($1) $2-$3"

#: The rule as SQL over ``phone_number``.  Only a number that fits gets an opening
#: bracket, so everything else comes out as NULL.
PHONE_RULE = (
    f"regexp_substr(regexp_replace(regexp_replace(phone_number, '[^0-9]', ''), '{NUMBER}', '{SHOWN}'), '^[(].*')"
)


def phone_standardize(phone: str | Column) -> Column:
    """``(AAA) BBB-CCCC`` for a valid ten-digit North American number, else NULL.

    Every character that is not an ASCII digit is removed first, so blanks,
    punctuation, letters and full-width digits vanish.  An eleven-digit number
    starting with 1 loses that 1.  Ten digits whose first is 2-9 are formatted;
    the exchange code is not checked.  The result depends only on the digits, so
    standardizing it again gives the same value.
    """
    col = F.col(phone) if isinstance(phone, str) else phone
    shown = F.regexp_replace(F.regexp_replace(col, "[^0-9]", ""), NUMBER, SHOWN)
    return F.regexp_substr(shown, F.lit("^[(].*"))


def register_phone_function(
    spark: SparkSession,
    namespace: str = "udfs",
    name: str = "phn_number_format",
    location: str | None = None,
) -> str:
    """Register the standardization as a deterministic SQL function.

    The function is a SQL expression, not Python code, so Catalyst inlines it
    into the calling query.  A namespace that does not exist yet is created at
    ``location`` (by default under the cluster's shared checkpoint folder).
    Returns the qualified name, e.g. ``udfs.phn_number_format``.
    """
    if not spark.catalog.databaseExists(namespace):
        if location is None:
            from stratum.session import shared_folder

            location = f"{shared_folder(spark)}/stratum/catalog/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {namespace}.{name}(phone_number STRING) "
        f"RETURNS STRING DETERMINISTIC RETURN {PHONE_RULE}"
    )
    return f"{namespace}.{name}"
