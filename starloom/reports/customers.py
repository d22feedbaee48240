"""Customer reports: cohort retention, RFM scores, distinct counts and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
)

from starloom.functions.arithmetic import (
    MONEY_TOTAL,
    distinct_sketch,
    money_sum,
    zero_if_null,
    ratio,
)
from starloom.functions.dates import month_index, month_start
from starloom.functions.text import trim
from starloom.operators.frames import explode_structs, named_struct
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.sources.scratch import materialize

_CUSTOMER = "customer_natural_key"


def compute_cohort_retention(orders_df: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    active_months_df = (
        orders_df.where(isnotnull("purchase_date") & (col(_CUSTOMER) != ""))
        .groupBy(_CUSTOMER, month_start("purchase_date").alias("month"))
        .count()
    )
    # Window partitions stay small: one row per month for each customer or cohort.
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts_df = (
        active_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(_CUSTOMER))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": ratio(col("active_customers"), cohort_size),
        }
    )


def _with_rank_scores(
    df: DataFrame, metrics: dict[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` per metric, based on the share of strictly lower values.

    Only each level's minimum value is collected, which avoids sorting the input rows.
    """
    unpivoted_metrics = explode_structs(
        named_struct(name=name, merit=metric.cast(MONEY_TOTAL))
        for name, metric in metrics.items()
    )
    histogram_df = df.select(unpivoted_metrics).groupBy("name", "merit").count()
    cumulative_df = with_running_totals(
        histogram_df, ["name"], ["merit"], {"rows": col("count")}
    )
    lower_count = col("running_rows") - col("count")
    level = (1 + call_function("div", levels * lower_count, col("total_rows"))).alias(
        "level"
    )
    thresholds = (
        cumulative_df.groupBy("name", level)
        .agg(F.min("merit").alias("floor"))
        .collect()
    )
    scores = {name: lit(1) for name in metrics}
    for name, score, threshold in thresholds:
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, score))
    return df.withColumns(scores)


def compute_rfm_scores(sales_df: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value relative to all customers."""
    customers_df = materialize(
        sales_df.groupBy(_CUSTOMER).agg(
            F.max("purchase_date").alias("last_purchase"),
            count_distinct("order_id").alias("order_count"),
            money_sum("price").alias("revenue"),
        )
    )
    as_of_date = lit(customers_df.agg(F.max("last_purchase")).first()[0]).cast("date")
    recency = datediff(as_of_date, "last_purchase").alias("recency_days")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    rfm_df = customers_df.select(_CUSTOMER, recency, "order_count", "revenue")
    return _with_rank_scores(rfm_df, metrics, levels)


def estimate_distinct_customers(orders_df: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers by state and month, with subtotals and a total.

    One HyperLogLog sketch is built per state and month; the totals merge those sketches.
    """
    sketches_df = (
        orders_df.where(isnotnull("purchase_date") & isnotnull("customer_key"))
        .groupBy("customer_state", month_start("purchase_date").alias("purchase_month"))
        .agg(count("*").alias("orders"), distinct_sketch(_CUSTOMER).alias("buyers"))
    )
    return sketches_df.cube("customer_state", "purchase_month").agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
    )


def find_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster ``customer_unique_id`` values linked directly or transitively by ``customer_id``."""
    unique_id_col = "customer_unique_id"
    id_pairs_df = customers_df.select(
        trim("customer_id").alias("account"), trim(unique_id_col).alias(unique_id_col)
    )
    id_pairs_df = materialize(id_pairs_df.where(col(unique_id_col) != "").distinct())
    accounts_df = materialize(
        id_pairs_df.where(col("account") != "")
        .groupBy("account")
        .agg(F.min(unique_id_col).alias("owner"), count("*").alias("holders"))
    )
    # Link each unique id to its account's minimum id to connect them without generating all pairs.
    edges_df = lookup_join(
        id_pairs_df, accounts_df.where(col("holders") > 1), ["account"], "inner"
    )
    components_df = connected_components(
        edges_df, unique_id_col, "owner"
    ).withColumnRenamed("node", unique_id_col)
    account_counts_df = accounts_df.groupBy(col("owner").alias(unique_id_col)).agg(
        count("*").alias("accounts")
    )
    members_df = materialize(
        id_pairs_df.select(unique_id_col)
        .distinct()
        .join(account_counts_df, unique_id_col, "left")
        .join(components_df, unique_id_col, "left")
        .select(
            unique_id_col,
            coalesce("component", unique_id_col).alias("cluster_id"),
            "accounts",
        )
    )
    clusters_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        zero_if_null(F.sum("accounts")).alias("cluster_customer_ids"),
    )
    return lookup_join(members_df.drop("accounts"), clusters_df, ["cluster_id"])
