"""stratum: Spark DataFrame operators for incremental warehouse loading.

The library turns raw operational extracts into an analytics-ready star schema:
incremental bronze loads with hashed keys, deduplication and cleansing, upserts,
Type-1 and Type-2 slowly changing dimensions, schema contracts and data-quality
checks, plus Structured Streaming forms of the loads.  ``stratum.plans.rentals``
composes the operators into the bronze, silver and gold layers of a short-term
rental marketplace.

Every operator is a plain function from DataFrames to a DataFrame built only from
built-in Spark expressions, so Catalyst plans it and whole-stage codegen runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
