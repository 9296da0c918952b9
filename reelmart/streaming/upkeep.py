"""Maintenance for tables written by long-running streaming queries."""

from collections.abc import Sequence

from reelmart.errors import WriterConflictError
from reelmart.storage.table import Table

# Compact a stream's micro-batch parts once a table has this many of them.
MAX_BATCH_PARTS = 32


def batch_label(stream_name: str, stream_id: str, batch_id: int) -> str:
    return f"stream {stream_name} {stream_id} batch {batch_id}"


def stream_of(label: str | None) -> str | None:
    """Return the stream that wrote the part with this label, or None if a batch job wrote it."""
    return (
        label.rpartition(" batch ")[0]
        if label and label.startswith("stream ")
        else None
    )


def require_sole_writer(table: Table, stream: str | None) -> None:
    """Raise if the table has rows from a writer other than ``stream`` (None means batch jobs).

    A diary mart maintained by a stream contains the entries that stream has processed. The stream would duplicate or
    overwrite another writer's entries, and a batch build would erase the stream's. ``stream`` may omit the stream ID.
    """
    owner = stream_of(table.last_part().label) if table.has_rows() else stream
    if owner != stream and not (owner and stream and owner.startswith(f"{stream} ")):
        raise WriterConflictError(
            f"{table.path} is kept by {owner or 'batch builds'}; give this job another warehouse"
        )


def compact_old_batches(table: Table, label: str, order: Sequence[str] = ()) -> None:
    """Compact a stream's parts to bound their number before the micro-batch with this label is appended.

    Only the latest batch can be replayed, so earlier labels can be dropped. A part is merged only with at least
    half as many rows as it contains, so each row is rewritten a logarithmic number of times. Merged rows are sorted
    by ``order``, which lets later key lookups skip most of them.
    """
    version = table.version()
    stream_parts = [
        part for part in version.parts if stream_of(part.label) == stream_of(label)
    ]
    if len(stream_parts) < MAX_BATCH_PARTS or table.part_labelled(label):
        return
    stream_parts.sort(key=lambda part: part.rows)
    while len(stream_parts) > 2 and stream_parts[-1].rows > 2 * sum(
        part.rows for part in stream_parts[:-1]
    ):
        stream_parts.pop()
    table.merge(stream_parts, version, order)
