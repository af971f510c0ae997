"""Shared helpers for write-request jobs: arrival ordering, decision logging and id assignment.

Each processed request is recorded in `handled_requests` in the same commit as its effects. Requests
already in that table are skipped, so replaying a batch or restarting after a crash is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from haulbook.functions.columns import ColumnOrName, to_column
from haulbook.operators.joins import lookup_join
from haulbook.operators.numbering import with_position
from haulbook.sources import schemas
from haulbook.sources.warehouse import Transaction

ARRIVAL_ORDER_COLUMNS = ["requested_at", "request_id"]
SYSTEM_USER = "system"
HANDLED_REQUESTS = "handled_requests"
REJECTED_REQUESTS = "rejected_requests"


def arrival_sort_key() -> Column:
    """Return the sort key that defines the processing order of requests."""
    return struct(*ARRIVAL_ORDER_COLUMNS)


def requesting_user() -> Column:
    return coalesce("requested_by", lit(SYSTEM_USER))


def last_non_null_by_arrival(value: ColumnOrName) -> Column:
    """Aggregate to the last non-null value in arrival order."""
    return max_by(value, when(to_column(value).isNotNull(), arrival_sort_key()))


def concat_by_arrival(text: ColumnOrName, separator: str) -> Column:
    """Concatenate a group's non-null strings in arrival order, or return null if there are none."""
    text = to_column(text)
    sorted_values = sort_array(
        collect_list(
            when(text.isNotNull(), struct(*ARRIVAL_ORDER_COLUMNS, text.alias("text")))
        )
    )
    return when(count(text) > 0, array_join(sorted_values["text"], separator))


def with_first_request(
    requests_df: DataFrame, key: str, is_eligible: Column | None = None
) -> DataFrame:
    """Add `first_call`, the arrival sort key of the earliest eligible request with the same key, if any."""
    eligible_df = requests_df if is_eligible is None else requests_df.where(is_eligible)
    return lookup_join(
        requests_df,
        eligible_df.groupBy(key).agg(F.min(arrival_sort_key()).alias("first_call")),
        key,
    )


def is_after_first_request() -> Column:
    """Return whether the request arrived after its `first_call`."""
    return arrival_sort_key() > col("first_call")


def get_distinct_requests(
    requests_df: DataFrame, kind: str, *fields: ColumnOrName
) -> DataFrame:
    """Select the given fields from requests of one kind, deduplicating retries."""
    return (
        requests_df.where(col("kind") == kind)
        .select("request_id", "requested_at", *fields)
        .distinct()
    )


def get_unprocessed_requests(
    tx: Transaction, requests_df: DataFrame, kind: str, *fields: ColumnOrName
) -> DataFrame:
    """Return the requests of one kind that have not been processed yet."""
    return tx.unseen(
        HANDLED_REQUESTS, get_distinct_requests(requests_df, kind, *fields)
    )


def record_decisions(
    tx: Transaction, kind: str, decisions_df: DataFrame, success_outcome: str
) -> tuple[DataFrame, DataFrame]:
    """Append to `<kind>_decisions` and record the outcomes. Return all decisions and the successful subset."""
    logged_df = tx.append(f"{kind}_decisions", decisions_df, ["request_id"]).rows()
    succeeded = col("outcome") == success_outcome
    record_outcomes(tx, logged_df.withColumn("kind", lit(kind)), succeeded)
    return logged_df, logged_df.where(succeeded)


def record_outcomes(
    tx: Transaction, decisions_df: DataFrame, succeeded: Column
) -> None:
    """Mark requests as handled and record the rejected ones. Requires `kind` and `outcome` columns."""
    tx.append(
        HANDLED_REQUESTS,
        decisions_df.select("request_id", "requested_at", "kind", "outcome"),
    )
    record_rejections(tx, decisions_df.where(~succeeded))


def record_rejections(tx: Transaction, rejected_df: DataFrame) -> None:
    """Record rejected requests with `outcome` as the reason and the remaining columns as JSON."""
    details = to_json(
        struct(*rejected_df.drop(*ARRIVAL_ORDER_COLUMNS, "kind", "outcome").columns)
    ).alias("details")
    reason = col("outcome").alias("reason")
    tx.append(
        REJECTED_REQUESTS,
        rejected_df.select("request_id", "requested_at", "kind", reason, details),
    )


def with_new_ids(
    tx: Transaction,
    table: str,
    df: DataFrame,
    order_by: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Assign the table's next ids deterministically by `order_by`, to all rows or those matching `condition`."""
    id_column = schemas.id_column(table)
    numbered_df = with_position(
        df,
        order_by if condition is None else [condition.desc(), *order_by],
        id_column,
        reused=True,
    )
    new_id = col(id_column) + tx.highest_id(table)
    return numbered_df.withColumn(
        id_column, new_id if condition is None else when(condition, new_id)
    )
