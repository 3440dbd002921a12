"""Structured Streaming forms of the incremental loads.

Progress is tracked by the stream's checkpoint (which files were read), not by
a high-water mark, so late rows are kept.  Jobs run with
``trigger(availableNow=True)``: they process every file present, then stop,
and a restart from the same checkpoint picks up only new files.
"""

from stratum.streaming.keyed import (
    append_changes,
    compact_rows,
    current_rows,
    opened_versions,
    upserted_rows,
    version_history,
)
from stratum.streaming.loads import (
    file_stream,
    scd2_batch_writer,
    stream_append,
    stream_scd2,
    stream_upsert,
    upsert_batch_writer,
)

__all__ = ["file_stream", "stream_append", "stream_upsert", "stream_scd2",
           "upsert_batch_writer", "scd2_batch_writer", "append_changes", "compact_rows",
           "current_rows", "opened_versions", "upserted_rows", "version_history"]
