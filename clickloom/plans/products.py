"""Jobs about products: what is clicked together, what to show a user next, and what is still unpaid."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.visits import ORDER, PAY, action_of, is_click, list_entries
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.reuse import computed_once
from clickloom.plans.sql_parts import ACTION_SQL, entries_sql, has_list_sql

RELATED = 5
BROAD_SESSION = 200


def _clicked(visits: DataFrame, by: str) -> DataFrame:
    return visits.where(is_click()).select(by, F.col("click_product_id").alias("product_id")).distinct()


def related_products(visits: DataFrame, n: int = RELATED, broad: int = BROAD_SESSION) -> DataFrame:
    """For every product, the ``n`` products clicked in the most sessions that it was clicked in, too (ties by id).

    Sessions of up to ``broad`` products are counted pair by pair. A crawler's
    session that clicks the whole catalogue would give the square of it in
    pairs, so broad sessions are counted without: products clicked in the
    same broad sessions form one kind, and the sessions shared by two kinds are
    counted once for all their products. A partner met in broad sessions only can
    rank among the first ``n`` only if it is among the first ``n`` by those
    sessions alone, so these few, and all pairs of the other sessions, are the
    candidates. Every session counts and the result is exact."""
    clicked = computed_once(_clicked(visits, "session_id"))
    broad_ids = clicked.groupBy("session_id").count().where(F.col("count") > broad).select("session_id")

    baskets = (
        clicked.join(broad_ids, "session_id", "left_anti").groupBy("session_id").agg(F.collect_list("product_id").alias("basket"))
    )
    pairs = (
        baskets.select(F.explode("basket").alias("a"), "basket")
        .select("a", F.explode(F.filter("basket", lambda b: b > F.col("a"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )

    in_broad = clicked.join(broad_ids, "session_id", "left_semi")
    kinds_of_products = computed_once(
        in_broad.groupBy("product_id")
        .agg(F.sort_array(F.collect_list("session_id")).alias("sessions"))
        .withColumn("kind", F.min("product_id").over(Window.partitionBy("sessions")))
    )
    kind_of = kinds_of_products.select("product_id", "kind")
    kind_sessions = kinds_of_products.where("product_id = kind").select("kind", F.explode("sessions").alias("session_id"))
    overlap = (
        kind_sessions.join(kind_sessions.withColumnRenamed("kind", "other_kind"), "session_id")
        .groupBy("kind", "other_kind")
        .agg(F.count(F.lit(1)).alias("shared_broad"))
    )
    # One more than n, as a product is no partner of its own.
    smallest = top_n_per_group(kind_of, ["kind"], [F.asc("product_id")], n + 1, "_place").select(
        F.col("kind").alias("other_kind"), F.col("product_id").alias("b")
    )
    by_kind = top_n_per_group(overlap.join(smallest, "other_kind"), ["kind"], [F.desc("shared_broad"), F.asc("b")], n + 1, "_place")
    from_broad = (
        kind_of.join(by_kind, "kind")
        .where("product_id <> b")
        .select(F.col("product_id").alias("a"), "b", F.col("shared_broad").alias("shared"))
    )

    kinds_of_pairs = pairs.join(kind_of.toDF("a", "kind"), "a", "left").join(kind_of.toDF("b", "other_kind"), "b", "left")
    total = F.col("shared") + F.coalesce("shared_broad", F.lit(0))
    counted = kinds_of_pairs.join(overlap, ["kind", "other_kind"], "left").select("a", "b", total.alias("shared"))
    both_ways = counted.select(
        F.inline(F.array(F.struct("a", "b", "shared"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "shared")))
    )
    # A pair found both ways has its whole count in the larger of the two.
    candidates = both_ways.union(from_broad).groupBy("a", "b").agg(F.max("shared").alias("shared"))
    return top_n_per_group(candidates, ["a"], [F.desc("shared"), F.asc("b")], n).select(
        F.col("a").alias("product_id"), F.col("b").alias("related_product_id"), F.col("shared").alias("shared_sessions"), "rank"
    )


_RELATED_CTE = """
c AS (SELECT DISTINCT session_id, click_product_id AS p FROM visit_actions WHERE click_category_id <> -1),
s AS (SELECT a.p AS product_id, b.p AS related_product_id, count(*) AS shared_sessions
      FROM c a JOIN c b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY 1, 2),
related AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, related_product_id)
                           AS INTEGER) AS rank FROM s QUALIFY rank <= 5)
"""
RELATED_PRODUCTS_SQL = f"WITH {_RELATED_CTE} SELECT * FROM related"


def recommended_products(visits: DataFrame, n: int = RELATED) -> DataFrame:
    """For every user, ``n`` products they never clicked that go best with the ones they clicked.

    A candidate's score is the sum of shared sessions over the
    :func:`related_products` rows that lead to it from the user's products."""
    clicked = _clicked(visits, "user_id")
    scores = (
        clicked.join(related_products(visits), "product_id")
        .groupBy("user_id", F.col("related_product_id").alias("product_id"))
        .agg(F.sum("shared_sessions").alias("score"))
    )
    unseen = scores.join(clicked, ["user_id", "product_id"], "left_anti")
    return top_n_per_group(unseen, ["user_id"], [F.desc("score"), F.asc("product_id")], n).select(
        "user_id", "product_id", "score", "rank"
    )


RECOMMENDED_PRODUCTS_SQL = f"""
WITH {_RELATED_CTE},
u AS (SELECT DISTINCT user_id, click_product_id AS p FROM visit_actions WHERE click_category_id <> -1),
k AS (SELECT u.user_id, r.related_product_id AS product_id, CAST(sum(r.shared_sessions) AS BIGINT) AS score
      FROM u JOIN related r ON r.product_id = u.p GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank
FROM k ANTI JOIN u ON u.user_id = k.user_id AND u.p = k.product_id QUALIFY rank <= 5
"""


def unpaid_orders(visits: DataFrame) -> DataFrame:
    """Ordered products that no later payment settled, per user, product and order time.

    Each payment settles the user's oldest open order of the product that is
    not later than itself; one that finds none settles nothing. So what stays
    open at the end is the largest surplus of orders over payments that any
    last stretch of time has, and it belongs to the latest orders."""
    action = action_of()
    entry = F.explode(
        F.when(action == ORDER, list_entries("order_product_ids")).when(action == PAY, list_entries("pay_product_ids"))
    )
    moments = (
        visits.select("user_id", "action_time", (action == ORDER).alias("is_order"), entry.alias("product_id"))
        .groupBy("user_id", "product_id", "action_time")
        .agg(F.count_if("is_order").alias("ordered"), F.count_if(~F.col("is_order")).alias("paid"))
    )
    latest_first = Window.partitionBy("user_id", "product_id").orderBy(F.desc("action_time"))
    whole = Window.partitionBy("user_id", "product_id")
    surplus = moments.withColumn("surplus", F.sum(F.col("ordered") - F.col("paid")).over(latest_first)).withColumn(
        "ordered_since", F.sum("ordered").over(latest_first)
    )
    ordered_later = F.col("ordered_since") - F.col("ordered")
    open_here = F.least(F.col("ordered"), F.max("surplus").over(whole) - ordered_later)
    return surplus.withColumn("unpaid", open_here).where("unpaid > 0").select(
        "user_id", "product_id", F.col("action_time").alias("order_time"), "ordered", "unpaid"
    )


# The k-th last order entry stays open if some last stretch of time holds at least k more orders than payments.
UNPAID_ORDERS_SQL = f"""
WITH a AS (SELECT *, {ACTION_SQL} AS action FROM visit_actions),
e AS (SELECT user_id, action_time, 1 AS d, unnest({entries_sql('order_product_ids')}) AS product_id FROM a
      WHERE action = 'order' AND {has_list_sql('order_product_ids')}
      UNION ALL
      SELECT user_id, action_time, -1, unnest({entries_sql('pay_product_ids')}) FROM a
      WHERE action = 'pay' AND {has_list_sql('pay_product_ids')}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY action_time DESC) AS k FROM e WHERE d = 1),
s AS (SELECT user_id, product_id, sum(d) OVER (PARTITION BY user_id, product_id ORDER BY action_time DESC) AS surplus FROM e),
q AS (SELECT user_id, product_id, max(surplus) AS still_open FROM s GROUP BY ALL)
SELECT o.user_id, o.product_id, action_time AS order_time, count(*) AS ordered, count(*) FILTER (WHERE k <= still_open) AS unpaid
FROM o JOIN q USING (user_id, product_id) GROUP BY ALL HAVING unpaid > 0
"""


MIN_SUPPORT = 0.01


def order_category_rules(visits: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Categories ordered together, as rules: who orders all of ``if_categories`` orders ``then_category`` with this confidence.

    Sets of any size count if at least ``min_support`` of all orders hold them
    whole; each gives one rule per member. ``lift`` compares the confidence
    with the member's share of all orders. Frequent sets are grown from
    prefix trees that are spread over the cluster by category, so no order
    is ever expanded into all its subsets."""
    orders = visits.where(action_of() == ORDER).select(F.array_distinct(list_entries("order_category_ids")).alias("items"))
    total = orders.count()
    # The smallest number of orders that reaches the share; half an order less keeps it clear of rounding.
    fewest = max(math.ceil(Decimal(str(min_support)) * total), 1)
    growth = FPGrowth(minSupport=max(fewest - 0.5, 0) / max(total, 1), minConfidence=0.0)
    return growth.fit(orders).associationRules.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("if_categories"),
        F.get("consequent", F.lit(0)).alias("then_category"),
        F.round(F.col("support") * total).cast("long").alias("orders"),
        "confidence",
        "lift",
    )
