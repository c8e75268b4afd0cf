"""Sink logic that does not need an external system: batch-id logging and message shape."""

import json
from pinwheel.operators.records import to_messages
from pinwheel.schema import RECORD_FIELDS


def test_messages_are_keyless_utf8_json(spark):
    rec = {f: f"{f}-é" for f in RECORD_FIELDS}
    rec.update(index=3, downloaded=None)
    df = spark.createDataFrame([tuple(rec[f] for f in RECORD_FIELDS)],
                               ", ".join(f"{f} {'int' if f in ('index', 'downloaded') else 'string'}" for f in RECORD_FIELDS))
    msg = to_messages(df).first()
    assert msg["key"] is None
    decoded = json.loads(bytes(msg["value"]).decode("utf-8"))
    assert list(decoded) == list(RECORD_FIELDS) and decoded == rec
