"""Reports on shipment tracking, delays and daily performance."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    struct,
    substring,
    when,
)

from haulbook import codes
from haulbook.functions.clock import (
    timestamp_literal,
    as_date,
    hours_between,
    minutes_between,
    on_date,
    add_interval,
    filter_between,
)
from haulbook.functions.columns import (
    to_indicator,
    filter_by_any,
    filter_by_all,
    integer_average,
    integer_divide,
)
from haulbook.functions.money import to_money, money_sum
from haulbook.functions.text import format_template
from haulbook.limits import has_small_input
from haulbook.operators.joins import union_by_name
from haulbook.operators.numbering import with_position
from haulbook.operators.scratch import materialize
from haulbook.plans.dispatch.fleet import (
    active_shipments,
    can_be_assigned,
    get_drivers_with_names,
)
from haulbook.plans.orders.views import (
    STALE_AFTER_HOURS,
    pending_orders,
    priority_sort_key,
)
from haulbook.sources.snapshot import Tables

# Heuristics for the estimated arrival time on the tracking page.
AVERAGE_MPH = 50
HOURS_FOR_UNKNOWN_DISTANCE = 2

QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def shipments_with_orders(tables: Tables, how: str = "inner") -> DataFrame:
    """Join shipments to their orders. `status` is the shipment status and `order_status` is the order status."""
    return tables["shipments"].join(_prepare_orders_for_join(tables), "order_id", how)


def is_delivered() -> Column:
    return col("status") == "Delivered"


def is_on_time() -> Column:
    return is_delivered() & (col("actual_delivery_time") <= col("required_date"))


def delivery_minutes() -> Column:
    """Return the clock minutes from pickup to delivery, or null for undelivered shipments."""
    return when(
        is_delivered(), minutes_between("actual_pickup_time", "actual_delivery_time")
    )


def baseline_transit_hours() -> Column:
    return coalesce(
        integer_divide("estimated_miles", AVERAGE_MPH), lit(HOURS_FOR_UNKNOWN_DISTANCE)
    )


def tracking(
    tables: Tables, *, order_id: int | None = None, shipment_id: int | None = None
) -> DataFrame:
    """Return the public tracking view, with the driver's last name masked and an estimated arrival time."""
    shipments = (
        filter_by_any(
            shipments_with_orders(tables), order_id=order_id, shipment_id=shipment_id
        )
        .join(
            tables["drivers"].select("driver_id", "first_name", "last_name"),
            "driver_id",
        )
        .join(tables["vehicles"].select("vehicle_id", "vehicle_type"), "vehicle_id")
    )
    eta = when(
        col("status").isin(codes.EN_ROUTE_STATUSES),
        add_interval("start_time", hours=baseline_transit_hours()),
    )
    return shipments.select(
        "shipment_id",
        "order_id",
        "order_date",
        "required_date",
        format_template("{pickup_address}, {pickup_city} {pickup_state}").alias(
            "pickup_location"
        ),
        format_template("{delivery_address}, {delivery_city} {delivery_state}").alias(
            "delivery_location"
        ),
        "total_weight",
        "priority",
        col("status").alias("shipment_status"),
        "order_status",
        "assigned_date",
        "actual_pickup_time",
        "actual_delivery_time",
        format_template(
            "{first_name} {initial}.", initial=substring("last_name", 1, 1)
        ).alias("driver_initials"),
        "vehicle_type",
        "driver_notes",
        "failure_reason",
        when(is_delivered(), col("actual_delivery_time"))
        .otherwise(eta)
        .alias("estimated_arrival"),
    )


def current_shipments(tables: Tables, *, order_id: int | None = None) -> DataFrame:
    """Return the latest en-route shipment for each order, which is the one a delivery confirmation closes."""
    en_route = filter_by_all(tables["shipments"], order_id=order_id).where(
        col("status").isin(codes.EN_ROUTE_STATUSES)
    )
    latest_shipment = F.max(struct("shipment_id", "status", "driver_id", "vehicle_id"))
    return (
        en_route.groupBy("order_id")
        .agg(latest_shipment.alias("newest"))
        .select("order_id", "newest.*")
    )


def board(
    tables: Tables,
    *,
    as_of: datetime,
    home_base: str | None = None,
    urgent_first: bool = False,
) -> DataFrame:
    """Rank active shipments: overdue first, then by priority code, or by urgency if `urgent_first` is set."""
    # Materializing gives Spark size statistics for the few active shipments, so it can avoid shuffling all orders.
    active = active_shipments(tables)
    with_contacts = _with_contacts(
        tables, active if has_small_input(active) else materialize(active)
    )
    vehicles = tables["vehicles"].select("vehicle_id", "license_plate", "vehicle_type")
    with_vehicles = filter_by_all(with_contacts, home_base=home_base).join(
        vehicles, "vehicle_id"
    )
    report = with_vehicles.select(
        "shipment_id",
        "order_id",
        "priority",
        "required_date",
        "company_name",
        "customer_phone",
        format_template("{pickup_address}, {pickup_city}").alias("pickup_location"),
        format_template("{delivery_address}, {delivery_city}").alias(
            "delivery_location"
        ),
        "total_weight",
        "status",
        "actual_pickup_time",
        "driver_name",
        "cell_phone",
        "home_base",
        "license_plate",
        "vehicle_type",
        minutes_between("assigned_date", timestamp_literal(as_of)).alias(
            "minutes_elapsed"
        ),
        to_indicator(col("required_date") < timestamp_literal(as_of)).alias(
            "is_overdue"
        ),
    )
    sort_keys = [
        desc("is_overdue"),
        priority_sort_key() if urgent_first else "priority",
        "required_date",
        "shipment_id",
    ]
    return with_position(report, sort_keys).select(
        "shipment_id", "position", *report.columns[1:]
    )


def delays(
    tables: Tables,
    *,
    as_of: datetime,
    pickup_hours: int = 4,
    delivery_hours: int = 8,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return delayed shipments with the reason and contact details. `start` and `end` filter on `assigned_date`."""
    status = col("status")
    elapsed_cols = {
        "hours_since_assigned": hours_between(
            "assigned_date", timestamp_literal(as_of)
        ),
        "hours_since_pickup": hours_between(
            "actual_pickup_time", timestamp_literal(as_of)
        ),
    }
    pickup_overdue = (status == "Assigned") & (
        col("hours_since_assigned") > pickup_hours
    )
    delivery_overdue = (status == "PickedUp") & (
        col("hours_since_pickup") > delivery_hours
    )
    reason = (
        when(
            pickup_overdue, format_template("Not picked up (>{hours_since_assigned}h)")
        )
        .when(
            delivery_overdue, format_template("Not delivered (>{hours_since_pickup}h)")
        )
        .when(
            (status == "InTransit") & (col("required_date") < timestamp_literal(as_of)),
            "Past required date",
        )
    )
    active = _with_contacts(tables, active_shipments(tables))
    delayed = (
        filter_between(active, "assigned_date", start, end)
        .withColumns(elapsed_cols)
        .where(reason.isNotNull())
    )
    return delayed.select(
        "shipment_id",
        "order_id",
        "priority",
        "required_date",
        "company_name",
        "customer_phone",
        "driver_name",
        "cell_phone",
        format_template("{pickup_city}, {pickup_state}").alias("pickup_location"),
        format_template("{delivery_city}, {delivery_state}").alias("delivery_location"),
        "status",
        "assigned_date",
        "actual_pickup_time",
        *elapsed_cols,
        reason.alias("delay_reason"),
    )


def daily_summary(
    tables: Tables, *, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Aggregate shipment outcomes, on-time performance, revenue and delivery time by assignment date."""
    status = col("status")
    shipments = filter_between(
        shipments_with_orders(tables), "assigned_date", start, end
    )
    return shipments.groupBy(as_date("assigned_date").alias("report_date")).agg(
        count("*").alias("total_shipments"),
        count_if(is_delivered()).alias("delivered"),
        count_if(status == "Failed").alias("failed"),
        count_if(status.isin(codes.ACTIVE_SHIPMENT_STATUSES)).alias("still_active"),
        count_if(status == "Cancelled").alias("cancelled"),
        count_if(is_on_time()).alias("on_time"),
        count_if(is_delivered() & ~is_on_time()).alias("late"),
        to_money(F.sum(when(is_delivered(), col("total_cost")).otherwise(0))).alias(
            "revenue"
        ),
        integer_average(delivery_minutes()).alias("avg_delivery_minutes"),
    )


def daily_failures(
    tables: Tables, *, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return failed shipments by assignment date, as a drill-down of the daily summary."""
    failed = filter_between(tables["shipments"], "assigned_date", start, end).where(
        col("status") == "Failed"
    )
    return _with_contacts(tables, failed).select(
        "shipment_id",
        as_date("assigned_date").alias("report_date"),
        "order_id",
        "company_name",
        "driver_name",
        "failure_reason",
        format_template("{delivery_city}, {delivery_state}").alias("destination"),
    )


def lane_quantiles(tables: Tables) -> DataFrame:
    """Estimate delivery time percentiles per state-to-state lane, using mergeable sketches with 0.01% rank error."""
    has_valid_times = col("actual_delivery_time") >= col("actual_pickup_time")
    deliveries = shipments_with_orders(tables).where(is_delivered() & has_valid_times)
    lane = concat_ws(
        "-",
        *(coalesce(state, lit("??")) for state in ("pickup_state", "delivery_state")),
    )
    quantiles = percentile_approx(
        delivery_minutes(), list(QUANTILES.values()), accuracy=10_000
    )
    return deliveries.groupBy(lane.alias("lane")).agg(
        count("*").alias("deliveries"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def dashboard(tables: Tables, *, as_of: datetime) -> DataFrame:
    """Return one row of KPIs: today's orders, active shipments, the backlog, and available drivers and vehicles."""
    orders_today = tables["freight_orders"].where(on_date("order_date", as_of.date()))
    active = shipments_with_orders(tables).where(
        col("status").isin(codes.ACTIVE_SHIPMENT_STATUSES)
    )
    is_overdue = col("required_date") < timestamp_literal(as_of)
    is_stale = col("hours_pending") > STALE_AFTER_HOURS
    row_count = count("*")
    metrics = union_by_name(
        [
            orders_today.agg(
                row_count.alias("orders_today"),
                money_sum("total_cost").alias("revenue_today"),
            ),
            active.agg(
                row_count.alias("active_shipments"),
                count_if(is_overdue).alias("overdue_shipments"),
            ),
            pending_orders(tables, as_of).agg(
                row_count.alias("pending_orders"),
                count_if(is_stale).alias("stale_orders"),
            ),
            tables["drivers"]
            .where(can_be_assigned())
            .agg(row_count.alias("available_drivers")),
            tables["vehicles"]
            .where(col("status") == "Available")
            .agg(row_count.alias("available_vehicles")),
        ]
    )
    return metrics.agg(*(F.max(metric).alias(metric) for metric in metrics.columns))


def _prepare_orders_for_join(tables: Tables) -> DataFrame:
    return tables["freight_orders"].withColumnRenamed("status", "order_status")


def _with_contacts(tables: Tables, shipments: DataFrame) -> DataFrame:
    """Join shipments to their order and to customer and driver contact details, dropping unmatched shipments."""
    phone = col("phone").alias("customer_phone")
    customers = tables["freight_customers"].select("customer_id", "company_name", phone)
    drivers = get_drivers_with_names(tables, "cell_phone", "home_base")
    return (
        shipments.join(_prepare_orders_for_join(tables), "order_id")
        .join(customers, "customer_id")
        .join(drivers, "driver_id")
    )
