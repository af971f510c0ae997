"""Helpers for running stream consumers and deduplicating redelivered messages."""

import logging
import random
import time
from collections.abc import Callable
from functools import partial
from typing import Concatenate

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulbook.operators.scratch import scratch_scope
from haulbook.sources.warehouse import Transaction, Warehouse, WriteConflict

# A batch that hits a write conflict is retried with exponential backoff and jitter.
MAX_ATTEMPTS = 10
RETRY_SECONDS = 0.25

# A consumer takes a transaction, a micro-batch and any consumer-specific options.
Consumer = Callable[Concatenate[Transaction, DataFrame, ...], None]
RequestJob = Callable[Concatenate[Warehouse, DataFrame, ...], DataFrame]

log = logging.getLogger(__name__)


def start(
    store: Warehouse,
    consumer: Consumer,
    stream: DataFrame,
    every: str | None = None,
    **options: object,
) -> StreamingQuery:
    """Start a streaming query that runs the consumer in one transaction per micro-batch.

    The query resumes from its checkpoint in the warehouse. If `every` is set to a trigger interval, such as
    '5 seconds', it keeps running; otherwise it stops after processing all available data.
    """

    def consume(batch: DataFrame) -> None:
        with store.transaction() as tx:
            consumer(tx, batch, **options)

    return _start_query(store, consumer.__name__, consume, stream, every)


def start_job(
    store: Warehouse,
    job: RequestJob,
    requests: DataFrame,
    every: str | None = None,
    **options: object,
) -> StreamingQuery:
    """Like `start`, for a job that handles write requests. Late requests are validated on arrival."""
    return _start_query(
        store, job.__name__, partial(job, store, **options), requests, every
    )


def process_available(
    store: Warehouse, consumer: Consumer, stream: DataFrame, **options: object
) -> None:
    """Process all available data, then return."""
    start(store, consumer, stream, **options).awaitTermination()


def insert_unseen_rows(tx: Transaction, ledger_table: str, df: DataFrame) -> DataFrame:
    """Deduplicate `df`, insert the rows that are not in the ledger table yet, and return them.

    The first column is the id, and rows with the same id are assumed to be exact duplicates.
    """
    return tx.append_unseen(ledger_table, df.distinct()).rows()


def _start_query(
    store: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    stream: DataFrame,
    every: str | None,
) -> StreamingQuery:
    def process_with_retries(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with scratch_scope(store.spark):
                    process_batch(batch)
                return
            except WriteConflict:
                if attempt == MAX_ATTEMPTS:
                    raise
                log.warning(
                    "%s runs batch %d again, since another writer came first",
                    name,
                    batch_id,
                )
                time.sleep(random.uniform(0, RETRY_SECONDS * 2**attempt))

    writer = stream.writeStream.foreachBatch(process_with_retries)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()
