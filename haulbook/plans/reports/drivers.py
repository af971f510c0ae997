"""Driver reports: availability, schedules, performance and driving hours."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from haulbook.functions.clock import (
    SECONDS_PER_DAY,
    add_months,
    timestamp_literal,
    as_date,
    in_month,
    trunc_to_month,
    in_date_range,
    second_of_day,
    filter_between,
)
from haulbook.functions.columns import to_indicator, filter_by_all, integer_average
from haulbook.functions.money import percentage
from haulbook.plans.dispatch.fleet import can_be_assigned, driver_name
from haulbook.plans.reports.shipments import (
    delivery_minutes,
    is_delivered,
    is_on_time,
    shipments_with_orders,
)
from haulbook.plans.settings import MAX_DRIVING_HOURS
from haulbook.sources.snapshot import Tables

MAX_SCHEDULE_DAYS = 90

# Minimum on-time percentage for each star rating; anything below the lowest threshold gets one star.
STAR_THRESHOLDS = {5: 95, 4: 85, 3: 75, 2: 60}


def availability(
    tables: Tables, *, as_of: datetime, home_base: str | None = None
) -> DataFrame:
    """Return assignable drivers with a license expiry flag and their delivery count for the last seven days."""
    is_recent_delivery = is_delivered() & (
        col("actual_delivery_time") >= timestamp_literal(as_of - timedelta(days=7))
    )
    delivery_counts = (
        tables["shipments"]
        .where(is_recent_delivery)
        .groupBy("driver_id")
        .agg(count("*").alias("deliveries"))
    )
    available_vehicle_count = (
        tables["vehicles"].where(col("status") == "Available").agg(count("*"))
    )
    drivers = filter_by_all(tables["drivers"], home_base=home_base).where(
        can_be_assigned()
    )
    return drivers.join(delivery_counts, "driver_id", "left").select(
        "driver_id",
        driver_name(),
        "phone",
        "cell_phone",
        "home_base",
        "hourly_rate",
        "total_miles_driven",
        "license_expiry_date",
        to_indicator(
            col("license_expiry_date") < timestamp_literal(add_months(as_of, 1))
        ).alias("license_expiring_soon"),
        available_vehicle_count.scalar().alias("available_vehicles"),
        zeroifnull("deliveries").alias("deliveries_this_week"),
    )


def schedule(
    tables: Tables, *, first_day: date, last_day: date, driver_id: int | None = None
) -> DataFrame:
    """Return one row per driver and day, with the shipments assigned on that day."""
    if not 0 <= (last_day - first_day).days <= MAX_SCHEDULE_DAYS:
        raise ValueError(
            f"the last day must be 0 to {MAX_SCHEDULE_DAYS} days after the first"
        )
    shipments = tables["shipments"].where(
        in_date_range("assigned_date", first_day, last_day)
    )
    daily_assignments = shipments.groupBy(
        "driver_id", as_date("assigned_date").alias("schedule_date")
    ).agg(
        count_if(col("status") != "Cancelled").alias("order_count"),
        array_join(
            sort_array(collect_list("shipment_id")).cast("array<string>"), ", "
        ).alias("shipment_ids"),
    )
    dates = explode(sequence(lit(first_day), lit(last_day))).alias("schedule_date")
    driver_dates = filter_by_all(tables["drivers"], driver_id=driver_id).select(
        "driver_id", dates
    )
    is_weekend = weekday("schedule_date") >= 5
    day_status = (
        when(is_weekend, "Weekend")
        .when(col("order_count") > 0, "Scheduled")
        .otherwise("Available")
    )
    return driver_dates.join(
        daily_assignments, ["driver_id", "schedule_date"], "left"
    ).select(
        "driver_id",
        "schedule_date",
        date_format("schedule_date", "EEEE").alias("day_name"),
        day_status.alias("day_status"),
        zeroifnull("order_count").alias("order_count"),
        "shipment_ids",
    )


def performance(
    tables: Tables,
    *,
    end: datetime,
    start: datetime | None = None,
    driver_id: int | None = None,
) -> DataFrame:
    """Compute each employed driver's metrics for shipments assigned in a period, by default the month up to `end`."""
    shipments = filter_between(
        shipments_with_orders(tables, "left"),
        "assigned_date",
        start or add_months(end, -1),
        end,
    )
    metrics = shipments.groupBy("driver_id").agg(
        *_shipment_count_aggregates(),
        integer_average(delivery_minutes()).alias("minutes"),
    )
    drivers = filter_by_all(_get_employed_drivers(tables), driver_id=driver_id)
    return _join_driver_metrics(drivers, metrics, ["driver_id"]).select(
        "driver_id",
        driver_name(),
        "home_base",
        "status",
        col("runs").alias("total_assigned"),
        "delivered",
        "failed",
        try_divide(col("delivered") * 100, "runs").alias("delivery_rate"),
        col("minutes").alias("avg_delivery_minutes"),
        "total_miles",
        try_divide(col("on_time") * 100, "delivered").alias("on_time_rate"),
    )


def scorecards(tables: Tables, *, month: date | None = None) -> DataFrame:
    """Compute employed drivers' completion rate, on-time rate and star rating for `month` or all months with shipments."""
    shipments = shipments_with_orders(tables, "left")
    if month is None:
        months = (
            tables["shipments"]
            .agg(collect_set(trunc_to_month("assigned_date")))
            .scalar()
        )
    else:
        months = array(lit(month.replace(day=1)))
        shipments = shipments.where(in_month("assigned_date", month))
    metrics = shipments.groupBy(
        "driver_id", trunc_to_month("assigned_date").alias("score_month")
    ).agg(*_shipment_count_aggregates())
    driver_months = (
        _get_employed_drivers(tables)
        .withColumn("months", months)
        .withColumn("score_month", explode("months"))
    )
    return _join_driver_metrics(
        driver_months, metrics, ["driver_id", "score_month"]
    ).select(
        "driver_id",
        "score_month",
        driver_name(),
        "home_base",
        col("runs").alias("total_runs"),
        col("delivered").alias("completed"),
        "failed",
        percentage("delivered", "runs").alias("completion_pct"),
        percentage("on_time", "delivered").alias("on_time_pct"),
        "total_miles",
        star_rating(col("on_time"), col("delivered")).alias("star_rating"),
    )


def star_rating(on_time_count: Column, delivered_count: Column) -> Column:
    """Map the on-time rate to 1-5 stars, or null without deliveries. Integer arithmetic keeps the thresholds exact."""
    ratings = (
        when(on_time_count * 100 >= delivered_count * min_pct, stars)
        for stars, min_pct in STAR_THRESHOLDS.items()
    )
    return when(delivered_count > 0, coalesce(*ratings, lit(1)))


def driving_hours(tables: Tables, *, max_hours: int | None = None) -> DataFrame:
    """Compute each driver's daily driving time, counting overlapping intervals once, and flag days over the limit."""
    trips = tables["shipments"].where(col("end_time") > col("start_time"))
    first_day = as_date("start_time")
    last_day = as_date("end_time")
    work_date = col("work_date")
    intervals = trips.withColumn(
        "work_date", explode(sequence(first_day, last_day))
    ).select(
        "driver_id",
        "work_date",
        when(work_date == first_day, second_of_day("start_time"))
        .otherwise(0)
        .alias("begin"),
        when(work_date == last_day, second_of_day("end_time"))
        .otherwise(SECONDS_PER_DAY)
        .alias("end"),
    )
    # Pre-aggregate by start second to cap each window partition at 86,400 rows, regardless of trip count.
    by_start = intervals.where(col("end") > col("begin")).groupBy(
        "driver_id", "work_date", "begin"
    )
    aggregated_intervals = by_start.agg(
        F.max("end").alias("end"), count("*").alias("trips")
    )
    preceding_window = (
        Window.partitionBy("driver_id", "work_date")
        .orderBy("begin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_seconds = col("end") - greatest(
        "begin", F.max("end").over(preceding_window)
    )
    by_day = aggregated_intervals.withColumn(
        "seconds", greatest(non_overlapping_seconds, lit(0))
    ).groupBy("driver_id", "work_date")
    daily_totals = by_day.agg(
        F.sum("trips").alias("trips"), F.sum("seconds").alias("driving_seconds")
    )
    return daily_totals.withColumn(
        "over_limit",
        col("driving_seconds") > MAX_DRIVING_HOURS.value(tables, max_hours) * 3600,
    )


def _get_employed_drivers(tables: Tables) -> DataFrame:
    return tables["drivers"].where(col("status") != "Terminated")


def _shipment_count_aggregates() -> list[Column]:
    return [
        count("*").alias("runs"),
        count_if(is_delivered()).alias("delivered"),
        count_if(col("status") == "Failed").alias("failed"),
        count_if(is_on_time()).alias("on_time"),
        F.sum("miles_logged").alias("total_miles"),
    ]


def _join_driver_metrics(
    drivers: DataFrame, metrics: DataFrame, join_keys: list[str]
) -> DataFrame:
    return drivers.join(metrics, join_keys, "left").fillna(
        0, ["runs", "delivered", "failed", "on_time", "total_miles"]
    )
