"""Sending payload batches to a remote API and recording a receipt per batch.

The sender is a caller-supplied function ``(batch_seq, payload) -> (status,
response)``.  Batches are sent from the executors in Arrow batches; each
batch carries its sequence number as an idempotency key, since a task that
is retried sends its batches again.  Batches flagged ``is_last`` (the final
batch of a replace session) are sent in a second job, only after every
other batch succeeded.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.tables import materialize

RECEIPT = "batch_seq int, status_code int, response string, sent_at timestamp, elapsed_s double"


def _send(sender: Callable, stop_on_failure: bool):
    def run(batches):
        failed = False
        for pdf in batches:
            out = []
            for seq, payload in zip(pdf["batch_seq"], pdf["payload"]):
                if failed and stop_on_failure:
                    out.append((int(seq), None, "not sent: an earlier batch failed", pd.Timestamp.now(tz="UTC"), 0.0))
                    continue
                t0 = time.monotonic()
                try:
                    status, response = sender(int(seq), payload)
                except Exception as exc:
                    status, response = None, f"error: {exc}"
                ok = status is not None and 200 <= int(status) < 300
                failed = failed or not ok
                out.append((int(seq), status, response, pd.Timestamp.now(tz="UTC"), time.monotonic() - t0))
            yield pd.DataFrame(out, columns=["batch_seq", "status_code", "response", "sent_at", "elapsed_s"]) \
                .astype({"status_code": "Int32"})
    return run


def deliver(payloads: DataFrame, sender: Callable, stop_on_failure: bool = False) -> DataFrame:
    """Receipts ``(batch_seq, status_code, response, sent_at, elapsed_s)`` for every batch.

    With ``stop_on_failure`` a partition stops sending after its first failed
    batch and reports the rest as not sent; otherwise every batch is sent
    and every failure reported.  The receipts are stored and read back, so
    that later actions send nothing again.
    """
    sent = (payloads.select("batch_seq", "payload").sortWithinPartitions("batch_seq")
            .mapInPandas(_send(sender, stop_on_failure), RECEIPT))
    return materialize(sent, "receipts")


def deliver_session(payloads: DataFrame, sender: Callable, receipts_sink: Callable[[DataFrame], DataFrame],
                    last_flag: str = "is_last") -> DataFrame:
    """Send all batches but the last, store their receipts, then send the last one if all succeeded.

    ``receipts_sink`` stores a receipts frame (once) and returns it read
    back, so a rerun of the second job does not resend the first batches.
    """
    body = payloads.select("batch_seq", "payload", last_flag)
    first = receipts_sink(body.where(~F.col(last_flag)).drop(last_flag)
                          .sortWithinPartitions("batch_seq").mapInPandas(_send(sender, False), RECEIPT))
    failures = first.where(F.col("status_code").isNull() | (F.col("status_code") < 200) | (F.col("status_code") >= 300))
    if not failures.isEmpty():
        return first
    last = body.where(F.col(last_flag)).drop(last_flag).mapInPandas(_send(sender, False), RECEIPT)
    return first.unionByName(receipts_sink(last))
