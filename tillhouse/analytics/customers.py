"""Customer analytics: segmentation, retention, purchase frequency, returns and linked accounts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from tillhouse.analytics.purchases import get_as_of_date, get_customer_purchases
from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.money import (
    sum_cents_structs,
    make_cents_struct,
    from_cents,
    subtract_cents,
    sum_cents,
    multiply_cents,
)
from tillhouse.operators.cooccurrence import Memberships
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import (
    all_not_null,
    as_of_join,
    lookup,
    checkpoint_and_broadcast_if_small,
)
from tillhouse.operators.ranking import exact_quantiles, running_totals
from tillhouse.runtime import checkpoint
from tillhouse.schemas import KEY_COLUMNS


def rank_customers_by_revenue(facts: DataFrame) -> DataFrame:
    """Rank all customers by revenue, with cumulative revenue share and ABC class.

    A customer is class A if higher-ranked customers account for under 80% of positive revenue,
    class B if under 95%, and class C otherwise.
    """
    cents = col("cents")
    customers = (
        facts.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(sum_cents(col("total_price")).alias("cents"))
    )
    is_positive = from_cents(cents) > 0
    fields = ("exact", "vast")
    positive_cents = {
        field: when(is_positive, cents[field]).otherwise(0) for field in fields
    }
    ranked = running_totals(
        customers,
        order_by=[desc("cents.value"), desc("cents.exact"), "customer_id"],
        sums={"revenue_rank": lit(1), **positive_cents},
    )
    cumulative, total = (
        make_cents_struct(*(col(field + suffix) for field in fields))
        for suffix in ("", "_total")
    )
    preceding_cents_x100 = multiply_cents(subtract_cents(cumulative, cents), 100)
    abc_class = (
        when(~is_positive, "C")
        .when(preceding_cents_x100 < multiply_cents(total, 80), "A")
        .when(preceding_cents_x100 < multiply_cents(total, 95), "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        from_cents(cents).alias("revenue"),
        "revenue_rank",
        try_divide(from_cents(cumulative), from_cents(total)).alias("running_share"),
        abc_class.alias("abc_class"),
    )


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by quintile of recency, frequency and revenue (RFM).

    A customer outranks at least k/5 of all customers if and only if their value exceeds the k-th
    quintile, so twelve exact boundaries determine every score and ties get the same score.
    """
    customers = checkpoint(
        get_customer_purchases(facts)
        .groupBy("customer_id")
        .agg(
            F.min("age").alias("recency_days"),
            count_distinct("order_id").alias("n_orders"),
            sum_cents(col("total_price")).alias("cents"),
        )
    )
    # Represent all three metrics as cents structs so a single sort finds their boundaries.
    metrics = {
        "recency_score": make_cents_struct(-col("recency_days"), lit(0.0)),
        "frequency_score": make_cents_struct(col("n_orders"), lit(0.0)),
        "revenue_score": col("cents"),
    }
    quintiles = {f"quintile_{k}": Fraction(k, 5) for k in range(1, 5)}
    metric_values = customers.select(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metric_values = metric_values.unpivot([], None, "score", "merit")
    boundaries = {
        row.score: [
            make_cents_struct(lit(row[name].exact), lit(row[name].vast))
            for name in quintiles
        ]
        for row in exact_quantiles(
            metric_values, ["score"], "merit", quintiles
        ).collect()
    }

    def score_metric(name: str) -> Column:
        above_boundary = (
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, ())
        )
        return sum(above_boundary, lit(1)).alias(name)

    revenue = from_cents(col("cents")).alias("revenue")
    return customers.select(
        "customer_id", "recency_days", "n_orders", revenue, *map(score_metric, metrics)
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month (cohort) and months elapsed."""
    month = col("month")
    cohort = col("cohort_month")
    return (
        get_customer_purchases(facts)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(sum_cents(col("total_price")).alias("cents"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort, (month_index(month) - month_index(cohort)).alias("months_since")
        )
        .agg(
            count("*").alias("active_customers"),
            sum_cents_structs(col("cents")).alias("cents"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy(cohort))
        )
        .select(
            cohort,
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            from_cents(col("cents")).alias("revenue"),
        )
    )


def compute_growth_accounting(facts: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost (churned) customers per month.

    A month's active customers equal the previous month's, plus new and returning, minus lost.
    """
    as_of_date = get_as_of_date(facts)
    month = col("order_month")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    prev_month = lag(month).over(customer_window)
    next_month = lead(month).over(customer_window)
    activity_status = (
        when(prev_month.isNull(), "new")
        .when(prev_month == add_months(month, -1), "retained")
        .otherwise("returning")
    )
    churn_status = when(~next_month.eqNullSafe(add_months(month, 1)), "lost")
    statuses = ("new", "retained", "returning", "lost")
    return (
        get_customer_purchases(facts, as_of_date)
        .select("customer_id", month_start("order_date").alias("order_month"))
        .distinct()
        .select(
            month.alias("month"),
            activity_status.alias("arrival"),
            churn_status.alias("departure"),
        )
        .selectExpr(
            "stack(2, month, arrival, add_months(month, 1), departure) (order_month, kind)"
        )
        .filter(all_not_null("kind"))
        .groupBy(month)
        .agg(
            count_if(col("kind") != "lost").alias("active_customers"),
            *(
                count_if(col("kind") == status).alias(f"{status}_customers")
                for status in statuses
            ),
        )
        .filter(month < as_of_date)
    )


def repurchase_intervals(facts: DataFrame) -> DataFrame:
    """Summarize the intervals between each customer's purchase dates.

    A customer is overdue when the time since their last purchase exceeds twice their median gap.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        get_customer_purchases(facts)
        .select("customer_id", "order_date", "age")
        .distinct()
        .withColumn("gap", lag("age").over(customer_window) - col("age"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("buying_days"),
            F.max("order_date").alias("last_day"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            (F.min("age") > 2 * median("gap")).alias("overdue"),
        )
    )


def match_returns(facts: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product, if any."""
    join_keys = ["customer_id", "product_id"]
    returns = facts.filter("quantity < 0").select(
        *KEY_COLUMNS, "quantity", "order_date"
    )
    purchases = facts.filter("quantity > 0 AND order_id IS NOT NULL")
    latest_purchase = F.max(struct("order_id", "quantity"))
    candidates = (
        lookup(
            purchases,
            checkpoint_and_broadcast_if_small(returns.select(join_keys).distinct()),
            join_keys,
            "semi",
        )
        .groupBy(*join_keys, "order_date")
        .agg(
            latest_purchase["order_id"].alias("purchase_order_id"),
            col("order_date").alias("purchase_date"),
            latest_purchase["quantity"].alias("purchase_quantity"),
        )
    )
    matched = as_of_join(returns, candidates, join_keys, "order_date")
    return matched.withColumn("days_to_return", datediff("order_date", "purchase_date"))


def find_linked_accounts(facts: DataFrame) -> DataFrame:
    """Group all customer IDs into connected components, linking IDs that share an order."""
    order_customers = Memberships(
        facts, group="order_id", member="customer_id", min_size=2
    )
    components = connected_components(order_customers)
    components_with_size = lookup(
        components, components.groupBy("component").count(), ["component"], "inner"
    )
    linked = order_customers.per_member(
        components_with_size, order_customers.partner_counts()
    )
    all_customers = facts.filter(all_not_null("customer_id")).selectExpr(
        "customer_id AS member"
    )
    return order_customers.per_member(
        all_customers.distinct(), linked, "left"
    ).selectExpr(
        "member AS customer_id",
        "coalesce(component, member) AS group_id",
        "coalesce(count, 1) AS group_size",
        "coalesce(n_partners, 0) AS direct_links",
    )
