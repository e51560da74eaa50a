"""Retention analysis queries: feature tables, adoption lift and core-action selection."""

from pyspark.sql import DataFrame, SparkSession

from growth_metrics.operators import core_actions, retention
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import ADOPTION_CTE, CUSTOMERS_CTE, STUDY_CTE
from growth_metrics.sources.tables import read_table

# Action IDs with a dedicated column in the fixed-schema pivot.
MAIN_ACTIONS = range(1, 8)

_SET_LIFT = """count(*) FILTER (hit AND NOT gone) / nullif(count(*) FILTER (NOT gone), 0)
           - count(*) FILTER (hit AND gone) / nullif(count(*) FILTER (gone), 0) AS lift"""


def label_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study population: raw customer rows with a subscription, labelled for churn."""
    return retention.label_subscribers(read_table(spark, data_dir, "customers_raw"))


LABEL_SUBSCRIBERS_SQL = f"WITH {STUDY_CTE} SELECT * EXCLUDE tenure FROM studied"


def _study_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return label_subscribers(spark, data_dir), read_table(spark, data_dir, "usage_raw")


def usage_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot subscribers' raw usage into one column per observed action."""
    return retention.usage_pivot(*_study_tables(spark, data_dir))


def usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot subscribers' raw usage into fixed columns: actions 1 to 7 and a total of the rest."""
    return retention.fixed_usage_pivot(*_study_tables(spark, data_dir), MAIN_ACTIONS)


_MAIN_CELLS = ", ".join(
    f"sum(if(action_type_id = {action}, uses, 0))::BIGINT AS action_usage_{action}"
    for action in MAIN_ACTIONS
)

USAGE_PIVOT_SQL = f"""
WITH {STUDY_CTE}
SELECT customerid, {_MAIN_CELLS},
       sum(if(action_type_id BETWEEN 1 AND 7, 0, uses))::BIGINT AS action_usage_other
FROM net GROUP BY customerid"""


def adoption_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber row with a usage column and 0/1 adoption flag per observed action."""
    subscribers, usage_raw = _study_tables(spark, data_dir)
    return retention.adoption_features(
        subscribers, retention.usage_pivot(subscribers, usage_raw)
    )


def adoption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber row with its churn label, tenure and list of adopted actions."""
    return retention.list_adopted_actions(*_study_tables(spark, data_dir))


ADOPTION_FEATURES_SQL = f"""
WITH {STUDY_CTE}
SELECT customerid, channel, churn_proxy, tenure AS tenure_days_since_signup,
       (SELECT coalesce(string_agg(action_type_id, ',' ORDER BY action_type_id), '') FROM net
        WHERE net.customerid = studied.customerid AND uses > 0) AS adopted_actions
FROM studied"""


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, churned and retained subscriber counts and the list of observed actions."""
    return retention.retention_summary(*_study_tables(spark, data_dir))


RETENTION_SUMMARY_SQL = f"""
WITH {STUDY_CTE}
SELECT count(*) AS subscribers, count(cancel_date) AS churned, subscribers - churned AS not_churned,
       (SELECT coalesce(string_agg(action_type_id, ',' ORDER BY action_type_id), '')
        FROM (SELECT DISTINCT action_type_id FROM net)) AS actions_observed
FROM studied"""


def adoption_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's lift: its adoption rate among retained minus churned subscribers."""
    return retention.adoption_lift(*_study_tables(spark, data_dir))


ADOPTION_LIFT_SQL = f"""
WITH {STUDY_CTE}
SELECT *, p_adopt_given_not_churned - p_adopt_given_churned AS lift
FROM (SELECT action_type_id, count(*) FILTER (uses > 0 AND churn_proxy = 1) AS adopters_churned,
             count(*) FILTER (uses > 0 AND churn_proxy = 0) AS adopters_not_churned,
             adopters_churned / (SELECT nullif(sum(churn_proxy), 0) FROM studied)
                 AS p_adopt_given_churned,
             adopters_not_churned / (SELECT nullif(sum(1 - churn_proxy), 0) FROM studied)
                 AS p_adopt_given_not_churned
      FROM studied JOIN net USING (customerid) GROUP BY action_type_id)
ORDER BY lift DESC, action_type_id"""


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each action's adopters between the raw study data and cleaned dashboard data."""
    return retention.cleaning_impact(*inputs.raw_tables(spark, data_dir))


CLEANING_IMPACT_SQL = f"""
WITH {CUSTOMERS_CTE}, {STUDY_CTE},
by_raw AS (SELECT customerid, action_type_id, true AS is_raw FROM net WHERE uses > 0),
by_clean AS (
    SELECT DISTINCT customerid, action_type_id, true AS is_clean
    FROM usage_raw SEMI JOIN subscriber_rows USING (customerid) WHERE total_usage > 0)
SELECT action_type_id, count(is_raw) AS raw_adopters, count(is_clean) AS clean_adopters,
       count(is_raw) FILTER (is_clean IS NULL) AS only_raw,
       count(is_clean) FILTER (is_raw IS NULL) AS only_clean
FROM (SELECT DISTINCT action_type_id FROM usage_raw WHERE action_type_id NOTNULL)
LEFT JOIN (FROM by_raw FULL JOIN by_clean USING (customerid, action_type_id)) USING (action_type_id)
GROUP BY action_type_id"""


def adoption_lift_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each action's retention lift per channel to control for channel mix."""
    return core_actions.adoption_lift_by_channel(*inputs.clean_tables(spark, data_dir))


ADOPTION_LIFT_BY_CHANNEL_SQL = f"""
WITH {ADOPTION_CTE},
trials AS (
    SELECT *, unnest((SELECT list_distinct(flatten(list(adopted))) FROM detail)) AS action_type_id
    FROM detail)
SELECT channel, action_type_id, count(*) FILTER (gone) AS churned,
       count(*) FILTER (NOT gone) AS not_churned,
       count(*) FILTER (hit AND gone) AS adopters_churned,
       count(*) FILTER (hit AND NOT gone) AS adopters_not_churned, {_SET_LIFT}
FROM (SELECT *, action_type_id IN adopted AS hit FROM trials) GROUP BY channel, action_type_id"""


def core_action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the North Star rate and retention lift for each candidate pair of core actions."""
    return core_actions.core_action_pairs(*inputs.clean_tables(spark, data_dir))


CORE_ACTION_PAIRS_SQL = f"""
WITH {ADOPTION_CTE},
pairs AS (
    SELECT gone, action_a, unnest(adopted) AS action_b
    FROM (SELECT *, unnest(adopted) AS action_a FROM detail))
SELECT action_a, action_b, count(*) AS both_adopters,
       count(*) / (SELECT count(*) FROM detail) AS north_star,
       count(*) FILTER (NOT gone) / (SELECT nullif(count(*), 0) FROM detail WHERE NOT gone)
           - count(*) FILTER (gone) / (SELECT nullif(count(*), 0) FROM detail WHERE gone) AS lift
FROM pairs WHERE action_a < action_b GROUP BY action_a, action_b"""


def core_action_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a core-action set by greedy forward selection, maximizing lift at each step."""
    return core_actions.core_action_selection(*inputs.clean_tables(spark, data_dir))
