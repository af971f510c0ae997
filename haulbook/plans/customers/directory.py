"""Customer lookup, search and listing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    explode,
    greatest,
    length,
    like,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from haulbook.functions.columns import build_sort_order, filter_by_all
from haulbook.functions.text import format_template
from haulbook.operators.components import with_component
from haulbook.operators.joins import semi_join, lookup_join
from haulbook.operators.numbering import with_position
from haulbook.sources.snapshot import Tables

SEARCHED_FIELDS = ["company_name", "contact_name", "phone"]
SEARCH_RESULT_FIELDS = [
    "account_num",
    "company_name",
    "contact_name",
    "city",
    "state",
    "phone",
    "email",
    "customer_type",
    "current_balance",
    "is_active",
]
MIN_PHONE_DIGITS = 7


def customer_record(tables: Tables, *, customer_id: int) -> DataFrame:
    """Return the full record for one customer."""
    return filter_by_all(tables["freight_customers"], customer_id=customer_id)


def look_up_customers(tables: Tables, keys: DataFrame) -> DataFrame:
    """Return the full record for each customer whose `customer_id` appears in `keys`."""
    return semi_join(tables["freight_customers"], keys, "customer_id")


def search_customers(
    tables: Tables,
    *,
    term: str | None = None,
    wildcards: bool = False,
    customer_type: str | None = None,
    active: bool | None = None,
    sort_by: str = "company_name",
    direction: str = "asc",
) -> DataFrame:
    """Return customers whose company name, contact name or phone contains `term`, ranked in the requested sort order.

    Matching is case-insensitive and literal. Set `wildcards` to treat % and _ as SQL LIKE wildcards.
    """
    customers = filter_by_all(
        tables["freight_customers"], customer_type=customer_type, is_active=active
    )
    sort_order = build_sort_order(
        customers, sort_by, direction, ["customer_id", *SEARCH_RESULT_FIELDS]
    )
    if term is not None:
        match_fn, pattern = (like, f"%{term}%") if wildcards else (contains, term)
        field_matches = [
            match_fn(lower(field), lower(lit(pattern))) for field in SEARCHED_FIELDS
        ]
        customers = customers.where(greatest(*field_matches))
    ranked = with_position(
        customers.select("customer_id", *SEARCH_RESULT_FIELDS),
        [sort_order, "customer_id"],
    )
    return ranked.select("customer_id", "position", *SEARCH_RESULT_FIELDS)


def picklist(tables: Tables) -> DataFrame:
    """Return the order entry picklist of active customers, ranked by company name."""
    active = (
        tables["freight_customers"]
        .where("is_active")
        .select("customer_id", "company_name", "customer_type")
    )
    ranked = with_position(active, [lower("company_name"), "customer_id"])
    return ranked.select(
        "customer_id",
        "position",
        format_template("{company_name} ({customer_type})").alias("display"),
    )


def duplicate_groups(tables: Tables) -> DataFrame:
    """Group likely duplicate accounts into connected components linked by shared phone numbers or emails."""
    customers = tables["freight_customers"]
    digits = regexp_replace("phone", "[^0-9]", "")
    # Phone keys contain only digits and email keys contain an @, so they cannot collide in the `link` column.
    phone = when((length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits)
    email = when(col("email").contains("@"), lower(trim("email")))
    links = customers.select(
        col("customer_id").alias("node"), explode(array(phone, email)).alias("link")
    )
    members = with_component(
        customers.select("customer_id"), "customer_id", links.dropna(), "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(members, group_sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )
