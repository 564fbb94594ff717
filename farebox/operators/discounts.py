"""Order discounts: New Year, regular client and tenth order.

An order gets at most one discount, the first that applies in this order:

* ``new_year``: ordered on 31 December (local date);
* ``regular_client``: the client's orders from 00:00 of the date three
  calendar months back (month ends clamp) up to this order, itself included,
  number at least 15;
* ``tenth_order``: the order's position in the client's lifetime sequence,
  ordered by ``(ordered_at, order_id)``, is a multiple of 10.

Rates always come from the discount table.

Skew: one account may place a large share of all orders, so no step gathers a
client's orders into one task.  Orders are counted per (client, minute) with
map-side combining; running counts are taken over those per-minute rows,
whose number per client is bounded by the time span rather than by the data
volume; and exact ranks are taken only within one client's minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeutil import local_micros

DISCOUNT_PRIORITY = ("new_year", "regular_client", "tenth_order")
REGULAR_MIN_ORDERS = 15
REGULAR_WINDOW_MONTHS = 3
TENTH_EVERY = 10

_MICROS_PER_MINUTE = 60_000_000


def is_new_year(ordered_at) -> F.Column:
    return (F.month(ordered_at) == 12) & (F.dayofmonth(ordered_at) == 31)


def new_year_discount(bookings: DataFrame) -> DataFrame:
    """Distinct bookings flagged when ordered on 31 December."""
    return bookings.select("order_id", "ordered_at", is_new_year(F.col("ordered_at")).alias("is_new_year"))


def order_sequence(
    bookings: DataFrame, months: int = REGULAR_WINDOW_MONTHS, carry: tuple[str, ...] = (), earlier: DataFrame | None = None
) -> DataFrame:
    """Per distinct booking: lifetime ordinal ``order_no`` and trailing count ``n_recent``.

    Input must hold one row per order_id with order_id, client_id, ordered_at
    and the ``carry`` columns, which are passed through unchanged.  Orders
    without a client get NULL for both counts.  Returns order_id, client_id,
    ordered_at, the carried columns, order_no and n_recent.

    ``earlier`` counts orders that are not among ``bookings``, as client_id,
    day and n; they must lie on days before the client's first in ``bookings``.
    """
    carry = tuple(carry)
    base = bookings.select("order_id", "client_id", "ordered_at", *carry)
    known = base.where(F.col("client_id").isNotNull()).select(
        "order_id",
        "client_id",
        "ordered_at",
        *carry,
        F.floor(local_micros(F.col("ordered_at")) / _MICROS_PER_MINUTE).alias("slot"),
        F.to_date("ordered_at").alias("day"),
    )
    slots = known.groupBy("client_id", "slot", "day").agg(F.count(F.lit(1)).alias("n"))
    if earlier is not None:
        slots = slots.unionByName(earlier.select("client_id", (F.unix_date("day").cast("bigint") * 1440).alias("slot"), "day", "n"))
    by_slot = Window.partitionBy("client_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy("client_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    slots = slots.select(
        "client_id",
        "slot",
        F.coalesce(F.sum("n").over(by_slot), F.lit(0)).alias("before_slot"),
        F.sum("n").over(by_day).alias("through_day"),
        F.expr(
            "sum(n) over (partition by client_id order by day "
            f"range between interval {int(months)} months preceding and current row)"
        ).alias("recent_through_day"),
    )
    in_slot = Window.partitionBy("client_id", "slot").orderBy("ordered_at", "order_id")
    ranked = known.withColumn("rank_in_slot", F.row_number().over(in_slot))
    seq = ranked.join(slots, ["client_id", "slot"]).select(
        "order_id",
        "client_id",
        "ordered_at",
        *carry,
        (F.col("before_slot") + F.col("rank_in_slot")).cast("bigint").alias("order_no"),
        (
            F.col("recent_through_day") - F.col("through_day") + F.col("before_slot") + F.col("rank_in_slot")
        ).cast("bigint").alias("n_recent"),
    )
    anonymous = base.where(F.col("client_id").isNull()).select(
        "order_id", "client_id", "ordered_at", *carry, F.lit(None).cast("bigint").alias("order_no"),
        F.lit(None).cast("bigint").alias("n_recent"),
    )
    return seq.unionByName(anonymous)


def regular_client_discount(bookings: DataFrame, min_orders: int = REGULAR_MIN_ORDERS) -> DataFrame:
    seq = order_sequence(bookings)
    return seq.select(
        "order_id",
        "client_id",
        "n_recent",
        F.coalesce(F.col("n_recent") >= min_orders, F.lit(False)).alias("is_regular"),
    )


def tenth_order_discount(bookings: DataFrame, every: int = TENTH_EVERY) -> DataFrame:
    seq = order_sequence(bookings)
    return seq.select(
        "order_id",
        "client_id",
        "order_no",
        F.coalesce((F.col("order_no") % every) == 0, F.lit(False)).alias("is_tenth"),
    )


def discount_name(ordered_at, n_recent, order_no) -> F.Column:
    """The first discount rule that applies, in priority order, or NULL."""
    return (
        F.when(is_new_year(ordered_at), F.lit("new_year"))
        .when(n_recent >= REGULAR_MIN_ORDERS, F.lit("regular_client"))
        .when((order_no % TENTH_EVERY) == 0, F.lit("tenth_order"))
    )


def judge_orders(seq: DataFrame, discount: DataFrame) -> DataFrame:
    """Attach discount_name, discount_id and rate to rows carrying ordered_at, n_recent and order_no."""
    named = seq.withColumn(
        "discount_name", discount_name(F.col("ordered_at"), F.col("n_recent"), F.col("order_no"))
    )
    kinds = discount.select(
        F.col("name").alias("discount_name"), "discount_id", F.col("rate").cast("decimal(5,4)").alias("rate")
    )
    return named.join(kinds, "discount_name", "left")


def assign_discount(bookings: DataFrame, discount: DataFrame) -> DataFrame:
    """One row per distinct booking with its discount (or NULLs).

    Returns order_id, client_id, ordered_at, n_recent, order_no,
    discount_name, discount_id, rate.
    """
    return judge_orders(order_sequence(bookings), discount)
