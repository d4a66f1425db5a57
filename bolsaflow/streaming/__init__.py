"""Structured Streaming versions of the loads.

Every stream reads landed files incrementally and hands each micro-batch to
the same batch operators through ``foreachBatch``. Each micro-batch writes one
folder keyed by its batch id in overwrite mode, and ignores its own earlier
output when it looks at stored rows, so a batch replayed after a restart is
neither lost nor doubled: exactly-once results with at-least-once execution.
"""

from bolsaflow.streaming.history import stream_feed_history
from bolsaflow.streaming.payloads import (
    current_payload_rows,
    stream_payloads,
)
from bolsaflow.streaming.pricing import priced_trade_rows, stream_trade_pricing

__all__ = [
    "current_payload_rows", "priced_trade_rows", "stream_feed_history", "stream_payloads",
    "stream_trade_pricing",
]
