"""Structured Streaming jobs of the pin pipeline."""
from pinwheel.streaming.clean import clean_stream, parse_messages, start_stream_clean
from pinwheel.streaming.dedup import frequent_values, stream_dedup
from pinwheel.streaming.gate import gate_batch_writer, start_gate
from pinwheel.streaming.delivery import batch_files_sink, foreach_batch, run_available, use_rocksdb_state

__all__ = [
    "batch_files_sink",
    "clean_stream",
    "foreach_batch",
    "frequent_values",
    "gate_batch_writer",
    "parse_messages",
    "run_available",
    "start_gate",
    "start_stream_clean",
    "use_rocksdb_state",
]
