"""Writers: the serving database, the topic and the raw archive."""
from pinwheel.sinks.kafka import kafka_sink, topic_files_sink
from pinwheel.sinks.served_keys import add_served_keys, jdbc_lookup

__all__ = [
    "add_served_keys",
    "jdbc_lookup",
    "kafka_sink",
    "topic_files_sink",
]
