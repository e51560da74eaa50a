"""Spark SQL builders that are the single source of truth for each published view.

A catalog stores a view as SQL text, so these metrics are written in SQL. Each function takes the
names of its input relations. Publishing passes the names of tables and views, and ``kpis`` passes
DataFrames through :func:`evaluate`, so SQL and Python users get the same results.

Both inputs are aggregated to one row per customer before any join. This lets partial aggregation
reduce skewed keys before the shuffle and prevents join fan-out from duplicate IDs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from growth_metrics.functions.measures import median_days_sql
from growth_metrics.operators.cleaning import (
    CLEAN_CUSTOMER_COLUMNS,
    CLEAN_USAGE_COLUMNS,
    no_dq_flags_sql,
)
from growth_metrics.operators.copies import expand_duplicates_sql

# The relative rank error of approx_percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def evaluate(sql_builder: Callable[..., str], **kwargs) -> DataFrame:
    """Run a SQL builder's query, using the DataFrames in ``kwargs`` as its input relations."""
    # Spark uncaches a DataFrame passed to sql(). The no-op filter preserves the caller's cache.
    dataframes = {
        k: v.filter("true") for k, v in kwargs.items() if isinstance(v, DataFrame)
    }
    placeholders = {name: f"{{{name}}}" for name in dataframes}
    spark = next(iter(dataframes.values())).sparkSession
    return spark.sql(sql_builder(**{**kwargs, **placeholders}), **dataframes)


def clean_customers(customers_raw: str) -> str:
    """Build SQL for the cleaned customer dimension."""
    return f"SELECT {', '.join(CLEAN_CUSTOMER_COLUMNS)} FROM {customers_raw}"


def clean_usage(usage_raw: str) -> str:
    """Build SQL for the cleaned usage fact table."""
    return f"SELECT {', '.join(CLEAN_USAGE_COLUMNS)} FROM {usage_raw}"


def milestones(customers: str, by: Sequence[str] = ()) -> str:
    """Build SQL for each customer's subscription and cancellation status, from valid rows only.

    Null IDs form their own group, which downstream metrics exclude.
    """
    group_keys = ", ".join([*by, "customerid"])
    return f"""
        SELECT {group_keys},
               count(*) AS valid_rows,
               count(first_subscription_date) > 0 AS subscribed,
               count(cancel_date) > 0 AS cancelled,
               min(datediff(cancel_date, first_subscription_date)) AS days_to_cancel
        FROM {customers}
        WHERE {no_dq_flags_sql()}
        GROUP BY {group_keys}
    """


def signup_channel(customers: str) -> str:
    """Build SQL for signups per channel and their share of the sum across channels."""
    return f"""
        WITH mix AS (
            SELECT channel, count(customerid) AS new_signups
            FROM (SELECT DISTINCT channel, customerid FROM {customers})
            GROUP BY channel
        )
        SELECT *, try_divide(new_signups, (SELECT sum(new_signups) FROM mix)) AS signup_share
        FROM mix
    """


def conversion(customers: str) -> str:
    """Build SQL for the customer-level conversion rate and row-level median days to convert."""
    return f"""
        WITH kept AS (
            SELECT * FROM {customers} WHERE {no_dq_flags_sql(["dq_subscription_before_signup"])}
        ),
        signups AS (
            SELECT count(first_subscription_date) > 0 AS converted
            FROM kept WHERE customerid IS NOT NULL GROUP BY customerid
        ),
        waits AS (SELECT datediff(first_subscription_date, signup_date) AS days FROM kept)
        SELECT *,
               try_divide(converted_customers, total_signups) AS trial_to_paid_conversion_rate,
               (SELECT {median_days_sql("days")} FROM waits) AS median_days_to_convert
        FROM (
            SELECT count(*) AS total_signups, count_if(converted) AS converted_customers
            FROM signups
        )
    """


def churn(customers: str, early_days: int, by: Sequence[str] = ()) -> str:
    """Build SQL for churn, early churn and net growth, overall or grouped by the ``by`` columns."""
    group_cols = "".join(f"{column}, " for column in by)
    return f"""
        WITH counts AS (
            SELECT {group_cols}
                   count(customerid) FILTER (WHERE subscribed) AS base,
                   count(customerid) FILTER (WHERE cancelled) AS lost,
                   count(customerid) FILTER (WHERE days_to_cancel <= {early_days:d}) AS lost_early
            FROM ({milestones(customers, by)})
            GROUP BY ALL
        )
        SELECT {group_cols}
               base AS total_subscribers,
               lost AS churned_customers,
               try_divide(lost, base) AS churn_rate,
               lost_early AS early_churn_customers,
               try_divide(lost_early, base) AS early_churn_rate,
               base - lost AS net_subscriber_growth
        FROM counts
    """


def engagement_summary(customers: str, usage: str) -> str:
    """Build SQL for active customers and their average usage.

    The average is over positive usage rows, each weighted by its customer's valid row count.
    """
    return f"""
        WITH activity AS (
            SELECT customerid, count(*) AS entries, sum(double(total_usage)) AS uses
            FROM {usage} WHERE total_usage > 0 GROUP BY customerid
        )
        SELECT count(entries) AS active_users,
               count(*) AS total_customers,
               try_divide(count(entries), count(*)) AS active_usage_penetration,
               try_divide(sum(uses * valid_rows), sum(double(entries) * valid_rows))
                   AS avg_usage_per_active_user
        FROM ({milestones(customers)}) LEFT JOIN activity USING (customerid)
        WHERE customerid IS NOT NULL
    """


def feature_adoption(customers: str, usage: str) -> str:
    """Build SQL for each action's adoption rate among all valid customers."""
    return f"""
        WITH population AS (
            SELECT customerid FROM ({milestones(customers)}) WHERE customerid IS NOT NULL
        ),
        tried AS (
            SELECT customerid, action_type_id, bool_or(total_usage > 0) AS adopted
            FROM {usage} GROUP BY customerid, action_type_id
        ),
        adopters AS (
            SELECT action_type_id, count_if(adopted) AS adopting_customers
            FROM tried LEFT SEMI JOIN population USING (customerid)
            GROUP BY action_type_id
        )
        SELECT *, try_divide(adopting_customers, total_customers) AS feature_adoption_rate
        FROM (SELECT *, (SELECT count(*) FROM population) AS total_customers FROM adopters)
    """


def usage_totals(customers: str, usage: str) -> str:
    """Build SQL for each valid customer's total usage, multiplied by their valid row count."""
    return f"""
        SELECT customerid, uses * valid_rows AS total_usage_sum
        FROM (SELECT customerid, sum(total_usage) AS uses FROM {usage} GROUP BY customerid)
        JOIN ({milestones(customers)}) USING (customerid)
    """


def power_users(customers: str, usage: str, percentile: int) -> str:
    """Build SQL to count customers at or above an approximate percentile of total usage.

    ``approx_percentile`` uses doubles internally, so the reported threshold is the smallest actual
    total that rounds to its result.
    """
    cutoff = f"approx_percentile(total_usage_sum, {percentile:d} / 100, {PERCENTILE_ACCURACY})"
    return f"""
        WITH totals AS ({usage_totals(customers, usage)})
        SELECT min(total_usage_sum) FILTER (WHERE total_usage_sum >= bar) AS p{percentile:d}_usage,
               count_if(total_usage_sum >= bar) AS power_users,
               count(*) AS active_usage_customers,
               count_if(total_usage_sum >= bar) / count(*) AS power_user_rate
        FROM (SELECT total_usage_sum, (SELECT double({cutoff}) FROM totals) AS bar FROM totals)
        GROUP BY bar
    """


def subscriber_detail(customers: str, usage: str, core_actions: Sequence[int]) -> str:
    """Build SQL for every valid subscriber row with its core action adoption flags."""
    return expand_duplicates_sql(
        folded_subscriber_detail(customers, usage, core_actions)
    )


def folded_subscriber_detail(
    customers: str, usage: str, core_actions: Sequence[int]
) -> str:
    """Build SQL for deduplicated :func:`subscriber_detail` rows, each with its ``row_count``."""
    if not core_actions:
        raise ValueError("Name at least one core action")
    flags = {f"`adopted_action_{action:d}`": action for action in core_actions}
    flag_aggs = ", ".join(
        f"bool_or(action_type_id = {a}) AS {flag}" for flag, a in flags.items()
    )
    return f"""
        WITH subscribers AS (
            SELECT customerid, channel, isnotnull(cancel_date) AS has_cancel_date,
                   count(*) AS row_count
            FROM {customers}
            WHERE isnotnull(first_subscription_date) AND {no_dq_flags_sql()}
            GROUP BY ALL
        ),
        core AS (
            SELECT customerid, {flag_aggs}
            FROM {usage}
            WHERE action_type_id IN ({", ".join(map(str, core_actions))}) AND total_usage > 0
            GROUP BY customerid
        )
        SELECT customerid, channel, has_cancel_date,
               {", ".join(f"{flag} IS TRUE AS {flag}" for flag in flags)},
               ({" AND ".join(flags)}) IS TRUE AS north_star_both_core,
               row_count
        FROM subscribers LEFT JOIN core USING (customerid)
    """


def standings(customers: str, extra: Sequence[str] = ()) -> str:
    """Build SQL for each customer's conversion and churn status, plus ``extra`` aggregates."""
    is_eligible = no_dq_flags_sql(["dq_subscription_before_signup"])
    is_valid = no_dq_flags_sql()
    return f"""
        SELECT {", ".join(["customerid", *extra])},
               bool_or({is_eligible}) AS signed_up,
               count(first_subscription_date) FILTER (WHERE {is_eligible}) > 0 AS converted,
               count_if({is_valid}) AS valid_rows,
               count(first_subscription_date) FILTER (WHERE {is_valid}) AS subscriber_rows,
               count(cancel_date) FILTER (WHERE {is_valid}) > 0 AS cancelled,
               min(datediff(cancel_date, first_subscription_date)) FILTER (WHERE {is_valid})
                   AS days_to_cancel
        FROM {customers}
        GROUP BY customerid
    """


def engagement(
    usage: str, core_actions: Sequence[int], extra: Sequence[str] = ()
) -> str:
    """Build SQL for per-customer ``activated`` and ``core_adopted``, plus ``extra`` aggregates."""
    predicates = (
        f"count_if(action_type_id = {a:d} AND total_usage > 0) > 0"
        for a in core_actions
    )
    return f"""
        SELECT {", ".join(["customerid", *extra])},
               count_if(total_usage > 0) > 0 AS activated,
               {" AND ".join(predicates)} AS core_adopted
        FROM {usage}
        GROUP BY customerid
    """


def headlines(accounts: str, early_days: int) -> str:
    """Build SQL for the executive KPIs from :func:`standings` joined to :func:`engagement`."""
    return f"""
        WITH counts AS (
            SELECT count(customerid) FILTER (WHERE signed_up) AS signups,
                   count(customerid) FILTER (WHERE converted) AS won,
                   count(customerid) FILTER (WHERE subscriber_rows > 0) AS base,
                   count(customerid) FILTER (WHERE cancelled) AS lost,
                   count(customerid) FILTER (WHERE days_to_cancel <= {early_days:d}) AS lost_early,
                   count(customerid) FILTER (WHERE valid_rows > 0) AS valid,
                   count(customerid) FILTER (WHERE valid_rows > 0 AND activated) AS active,
                   sum(if(core_adopted, subscriber_rows, 0)) AS core_rows,
                   sum(subscriber_rows) AS all_rows
            FROM {accounts}
        )
        SELECT signups AS total_signups,
               try_divide(won, signups) AS trial_to_paid_conversion_rate,
               base AS total_subscribers,
               try_divide(lost, base) AS churn_rate,
               try_divide(lost_early, base) AS early_churn_rate,
               base - lost AS net_subscriber_growth,
               active AS active_users,
               try_divide(active, valid) AS active_usage_penetration,
               try_divide(core_rows, all_rows) AS north_star
        FROM counts
    """


def executive_summary(
    customers: str, usage: str, core_actions: Sequence[int], early_days: int
) -> str:
    """Build SQL for a single row of the main conversion, churn, engagement and North Star KPIs."""
    joined = f"({standings(customers)}) LEFT JOIN ({engagement(usage, core_actions)})"
    return headlines(f"{joined} USING (customerid)", early_days)


def conversion_by_channel(customers: str) -> str:
    """Build SQL for customer-level conversion and row-level median days to convert, by channel."""
    return f"""
        WITH kept AS (
            SELECT *, datediff(first_subscription_date, signup_date) AS wait
            FROM {customers} WHERE {no_dq_flags_sql(["dq_subscription_before_signup"])}
        ),
        signups AS (
            SELECT channel, customerid, count(first_subscription_date) > 0 AS converted,
                   min(wait) = 0 AS same_day
            FROM kept GROUP BY channel, customerid
        ),
        counts AS (
            SELECT channel, count(customerid) AS total_signups,
                   count(customerid) FILTER (WHERE converted) AS converted_customers,
                   count(customerid) FILTER (WHERE same_day) AS same_day_customers
            FROM signups GROUP BY channel
        ),
        waits AS (SELECT channel, {median_days_sql("wait")} AS days FROM kept GROUP BY channel)
        SELECT counts.*,
               try_divide(converted_customers, total_signups) AS trial_to_paid_conversion_rate,
               days AS median_days_to_convert
        FROM counts JOIN waits ON counts.channel = waits.channel
    """


def feature_adoption_by_channel(customers: str, usage: str, action_labels: str) -> str:
    """Build SQL for adoption rates among valid customers by channel and action, with labels."""
    return f"""
        WITH members AS (
            SELECT DISTINCT customerid, channel
            FROM {customers} WHERE customerid IS NOT NULL AND {no_dq_flags_sql()}
        ),
        sizes AS (SELECT channel, count(*) AS total_customers FROM members GROUP BY channel),
        tried AS (
            SELECT customerid, action_type_id, bool_or(total_usage > 0) AS adopted
            FROM {usage} GROUP BY customerid, action_type_id
        ),
        adopters AS (
            SELECT channel, action_type_id, count_if(adopted) AS adopting_customers
            FROM tried JOIN members USING (customerid)
            GROUP BY channel, action_type_id
        )
        SELECT channel, action_type_id, action_label, adopting_customers, total_customers,
               try_divide(adopting_customers, total_customers) AS feature_adoption_rate
        FROM adopters JOIN sizes USING (channel) LEFT JOIN {action_labels} USING (action_type_id)
    """


def live_customers(versions: str) -> str:
    """Build SQL for the current customer rows from the stored versions.

    Each ID resolves to its latest update, or to its original rows if it has no updates. IDs whose
    latest update is a delete are excluded.
    """
    columns = "signup_date, channel, first_subscription_date, cancel_date, update_id"
    return expand_duplicates_sql(f"""
        WITH winners AS (
            SELECT customerid,
                   max_by(struct(is_deleted, {columns}), struct(updated_ts, update_id)) AS winner
            FROM {versions} WHERE update_id IS NOT NULL GROUP BY customerid
        )
        SELECT customerid, {columns}, row_count
        FROM {versions} AS originals
        LEFT ANTI JOIN winners ON originals.customerid <=> winners.customerid
        WHERE update_id IS NULL
        UNION ALL
        SELECT customerid, {columns}, 1 FROM (SELECT customerid, winner.* FROM winners)
        WHERE NOT is_deleted
    """)


def live_usage(totals: str) -> str:
    """Build SQL for the current usage table by aggregating the stored batches of running totals."""
    return f"""
        SELECT customerid, action_type_id, sum(total_usage) AS total_usage,
               sum(merged_events) AS merged_events, max(last_event_ts) AS last_event_ts,
               bool_and(is_new) AS is_new
        FROM {totals}
        GROUP BY customerid, action_type_id
    """
