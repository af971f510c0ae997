"""Order views: customer history, order details, search and the dispatch queue."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulbook.functions.clock import (
    timestamp_literal,
    epoch_micros,
    hours_between,
    filter_between,
)
from haulbook.functions.columns import (
    build_sort_order,
    to_indicator,
    filter_by_all,
    integer_divide,
)
from haulbook.functions.text import format_template
from haulbook.operators.joins import anti_join, lookup_join, union_by_name
from haulbook.operators.numbering import top_n, with_position
from haulbook.operators.ordered import OrderedGroups, running_row_number
from haulbook.operators.scratch import materialize
from haulbook.plans.dispatch.fleet import get_drivers_with_names
from haulbook.sources.snapshot import Tables

STALE_AFTER_HOURS = 48

SEARCH_RESULT_FIELDS = [
    "order_id",
    "shipment_id",
    "customer_id",
    "company_name",
    "order_date",
    "required_date",
    "status",
    "total_weight",
    "total_cost",
    "is_billed",
    "priority",
    "delivery_city",
    "delivery_state",
    "driver_name",
]


def priority_sort_key() -> Column:
    """Return a sort key that puts urgent orders first, then high-priority ones, then all others."""
    return when(col("priority") == "U", 1).when(col("priority") == "H", 2).otherwise(3)


def pending_orders(tables: Tables, as_of: datetime) -> DataFrame:
    """Return orders awaiting driver assignment, with an `hours_pending` column."""
    pending = tables["freight_orders"].where(col("status") == "Pending")
    return pending.withColumn(
        "hours_pending", hours_between("order_date", timestamp_literal(as_of))
    )


def pending_queue(
    tables: Tables, *, as_of: datetime, overdue_after_hours: int = STALE_AFTER_HOURS
) -> DataFrame:
    """Rank orders awaiting driver assignment by priority, then oldest first."""
    customers = tables["freight_customers"].select(
        "customer_id", "company_name", "phone"
    )
    pending = pending_orders(tables, as_of).join(customers, "customer_id")
    queue = pending.select(
        "order_id",
        "order_date",
        "company_name",
        col("phone").alias("customer_phone"),
        "pickup_city",
        "pickup_state",
        "delivery_city",
        "delivery_state",
        "total_weight",
        "priority",
        "total_cost",
        "hours_pending",
        to_indicator(col("hours_pending") > overdue_after_hours).alias("is_overdue"),
    )
    ranked = with_position(queue, [priority_sort_key(), "order_date", "order_id"])
    return ranked.select("order_id", "position", *queue.columns[1:])


def order_history(
    tables: Tables,
    *,
    as_of: datetime,
    customer_id: int | None = None,
    days_back: int = 365,
    include_cancelled: bool = False,
) -> DataFrame:
    """Return recent orders with their item count and the driver and status of their latest shipment."""
    orders = filter_by_all(tables["freight_orders"], customer_id=customer_id)
    orders = orders.where(
        col("order_date") >= timestamp_literal(as_of - timedelta(days=days_back))
    )
    if not include_cancelled:
        orders = orders.where(col("status") != "Cancelled")
    child_tables = (
        tables if customer_id is None else _get_order_child_tables(tables, orders)
    )
    item_counts = (
        child_tables["order_items"]
        .groupBy("order_id")
        .agg(count("*").alias("item_count"))
    )
    shipments = child_tables["shipments"].join(
        get_drivers_with_names(tables), "driver_id"
    )
    latest_shipments = shipments.groupBy("order_id").agg(
        max_by(struct("driver_name", "status"), "shipment_id").alias("newest")
    )
    enriched = orders.join(item_counts, "order_id", "left").join(
        latest_shipments, "order_id", "left"
    )
    return enriched.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "total_weight",
        "total_cost",
        "is_billed",
        zeroifnull("item_count").alias("item_count"),
        "delivery_city",
        "delivery_state",
        "newest.driver_name",
        col("newest.status").alias("shipment_status"),
    )


def order_pages(
    tables: Tables,
    *,
    customer_id: int | None = None,
    status: str | None = None,
    page_size: int = 50,
    page: int | None = None,
) -> DataFrame:
    """Paginate each customer's orders, newest first, including each order's latest invoice."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError(
            f"page and page size must be at least 1; got page {page} of size {page_size}"
        )
    orders = filter_by_all(
        tables["freight_orders"], customer_id=customer_id, status=status
    )
    display_columns = ["order_date", "status", "total_cost", "delivery_city"]
    with_sort_key = orders.select(
        "order_id",
        "customer_id",
        *display_columns,
        (-epoch_micros("order_date")).alias("age"),
    )
    numbered = (
        OrderedGroups.of(with_sort_key, ["customer_id"], ["age", "order_id"])
        .scan(row_num=running_row_number())
        .rows
    )
    paged = numbered.withColumn(
        "page_num", integer_divide(col("row_num") - 1, page_size) + 1
    )

    order_counts = orders.groupBy("customer_id").agg(count("*").alias("total_rows"))
    child_tables = (
        tables if customer_id is None else _get_order_child_tables(tables, orders)
    )
    invoices_by_order = child_tables["invoices"].groupBy("order_id")
    latest_invoices = invoices_by_order.agg(
        F.max("invoice_id").alias("invoice_id"),
        max_by("status", "invoice_id").alias("invoice_status"),
    )
    enriched = lookup_join(
        filter_by_all(paged, page_num=page), order_counts, "customer_id"
    ).join(latest_invoices, "order_id", "left")
    return enriched.select(
        "order_id",
        "customer_id",
        "row_num",
        "page_num",
        "total_rows",
        *display_columns,
        "invoice_id",
        "invoice_status",
    )


def order_parts(tables: Tables, *, order_id: int | None = None) -> dict[str, DataFrame]:
    """Return order details as three flat DataFrames: `header`, `items` and `shipments`."""
    customers = tables["freight_customers"].select(
        "customer_id",
        "company_name",
        "contact_name",
        col("phone").alias("customer_phone"),
        "customer_type",
    )
    drivers = get_drivers_with_names(tables, col("cell_phone").alias("driver_phone"))
    vehicles = tables["vehicles"].select(
        "vehicle_id",
        "license_plate",
        format_template("{make} {model}").alias("vehicle_desc"),
    )
    detail_tables = {
        "header": tables["freight_orders"].join(customers, "customer_id"),
        "items": tables["order_items"],
        "shipments": tables["shipments"]
        .join(drivers, "driver_id")
        .join(vehicles, "vehicle_id"),
    }
    return {
        name: filter_by_all(df, order_id=order_id) for name, df in detail_tables.items()
    }


def order_records(tables: Tables, *, order_id: int | None = None) -> DataFrame:
    """Return one nested detail record per order. Use `order_parts` for orders too large for a single row."""
    detail_tables = order_parts(tables, order_id=order_id)
    item_struct = struct(
        "item_id", "description", "quantity", "weight_lbs", "is_fragile", "unit_cost"
    )
    shipment_struct = struct(
        "shipment_id",
        "status",
        "assigned_date",
        "driver_name",
        "driver_phone",
        "license_plate",
        "vehicle_desc",
    )
    items = (
        detail_tables["items"]
        .groupBy("order_id")
        .agg(collect_list(item_struct).alias("items"))
    )
    shipments = (
        detail_tables["shipments"]
        .groupBy("order_id")
        .agg(collect_list(shipment_struct).alias("shipments"))
    )
    joined = (
        detail_tables["header"]
        .join(items, "order_id", "left")
        .join(shipments, "order_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "required_date",
        "status",
        "priority",
        "total_weight",
        "total_cost",
        "company_name",
        "contact_name",
        "customer_phone",
        "customer_type",
        coalesce(sort_array("items"), array()).alias("item_list"),
        coalesce(sort_array("shipments", asc=False), array()).alias("shipment_list"),
    )


def search_orders(
    tables: Tables,
    *,
    customer_id: int | None = None,
    status: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    driver_id: int | None = None,
    sort_by: str = "order_date",
    direction: str = "desc",
    max_rows: int = 500,
) -> DataFrame:
    """Return the top `max_rows` search results. An order yields one row per shipment, or one row if it has none."""
    orders = filter_by_all(
        tables["freight_orders"], customer_id=customer_id, status=status
    )
    customer_names = tables["freight_customers"].select("customer_id", "company_name")
    orders = filter_between(orders, "order_date", start, end).join(
        customer_names, "customer_id"
    )
    shipments = filter_by_all(tables["shipments"], driver_id=driver_id).select(
        "order_id", "shipment_id", "driver_id"
    )
    drivers = get_drivers_with_names(tables)
    sort_order = build_sort_order(
        union_by_name([orders, shipments, drivers]),
        sort_by,
        direction,
        SEARCH_RESULT_FIELDS,
    )
    if driver_id is None and sort_by in orders.columns:
        # Every order yields at least one row, so the limit can be pushed down before the shipment join.
        orders = top_n(orders, [sort_order, "order_id"], max_rows)
        shipments = shipments.join(orders, "order_id", "left_semi")

    result_dfs = [orders.join(shipments, "order_id").join(drivers, "driver_id", "left")]
    if driver_id is None:
        # An outer join is equivalent, but Spark cannot split its skewed partition when an order has very many shipments.
        result_dfs.append(anti_join(orders, shipments, "order_id"))
    top_results = top_n(
        union_by_name(result_dfs).select(*SEARCH_RESULT_FIELDS),
        [sort_order, "order_id", "shipment_id"],
        max_rows,
    )
    return top_results.select("position", *SEARCH_RESULT_FIELDS)


def _get_order_child_tables(tables: Tables, orders: DataFrame) -> Tables:
    """Filter items, shipments and invoices to `orders`. The ids are materialized to give Spark size statistics."""
    order_ids = materialize(orders.select("order_id"))
    table_names = (
        name for name in ("order_items", "shipments", "invoices") if name in tables
    )
    return {
        name: tables[name].join(order_ids, "order_id", "left_semi")
        for name in table_names
    }
