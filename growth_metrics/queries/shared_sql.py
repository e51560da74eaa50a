"""Common table expressions (CTEs) shared by the DuckDB queries."""

import re
from collections.abc import Mapping

_WHITESPACE_PATTERN = r"[\pZ\t\n\v\f\r\x{85}]+"

CHANNEL_LABEL_SQL = f"""coalesce(array_to_string(list_transform(
    string_split(nullif(regexp_replace(channel, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), ''), ' '),
    lambda word: upper(word[1]) || lower(word[2:])), ' '), 'Unknown')"""

CUSTOMERS_CTE = f"""
labelled AS (SELECT * REPLACE ({CHANNEL_LABEL_SQL} AS channel) FROM customers_raw),
convertible AS (FROM labelled WHERE (first_subscription_date < signup_date) IS NOT TRUE),
valid AS (FROM convertible WHERE (cancel_date < first_subscription_date) IS NOT TRUE),
subscriber_rows AS (FROM valid WHERE first_subscription_date IS NOT NULL)"""

SUBSCRIPTIONS_CTE = f"""{CUSTOMERS_CTE},
channel_subscriptions AS (
    SELECT customerid, channel, min(first_subscription_date) AS started, max(cancel_date) AS ended
    FROM subscriber_rows WHERE customerid IS NOT NULL GROUP BY ALL),
subscriptions AS (
    SELECT customerid, min(started) AS started, max(ended) AS ended
    FROM channel_subscriptions GROUP BY ALL)"""

ADOPTION_CTE = f"""{CUSTOMERS_CTE},
adoption AS (
    SELECT customerid, list(DISTINCT action_type_id) FILTER (action_type_id IS NOT NULL) AS actions
    FROM usage_raw WHERE total_usage > 0 AND customerid IS NOT NULL GROUP BY ALL),
detail AS (
    SELECT customerid, channel, cancel_date IS NOT NULL AS gone, coalesce(actions, []) AS adopted,
           list_contains(adopted, 1) AS has_1, list_contains(adopted, 3) AS has_3,
           has_1 AND has_3 AS has_core
    FROM subscriber_rows LEFT JOIN adoption USING (customerid))"""

USAGE_TOTALS_CTE = f"""{CUSTOMERS_CTE},
totals AS (
    SELECT customerid, sum(total_usage * (total_usage > 0)::INT)::BIGINT AS total_usage_sum
    FROM valid JOIN usage_raw USING (customerid) GROUP BY ALL),
ranked_totals AS (
    SELECT *, row_number() OVER (ORDER BY total_usage_sum) AS place, count(*) OVER () AS n
    FROM totals WHERE total_usage_sum IS NOT NULL)"""

STUDY_CTE = """
studied AS (
    SELECT * REPLACE (coalesce(channel, 'Unknown') AS channel),
           (cancel_date IS NOT NULL)::INT AS churn_proxy, DATE '2026-04-11' - signup_date AS tenure
    FROM customers_raw WHERE first_subscription_date IS NOT NULL),
net AS (
    SELECT customerid, action_type_id, coalesce(sum(total_usage), 0)::BIGINT AS uses
    FROM usage_raw SEMI JOIN studied USING (customerid)
    WHERE action_type_id IS NOT NULL GROUP BY ALL)"""

ACTIVE_EVENTS_CTE = """
active AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_ts))::DATE AS day,
           date_trunc('month', day)::DATE AS month
    FROM usage_events WHERE customerid IS NOT NULL AND event_ts IS NOT NULL AND usage_count > 0)"""

UPDATED_CUSTOMERS_CTE = """
winners AS (
    FROM customer_updates WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid ORDER BY updated_ts DESC, update_id DESC) = 1),
updated AS (
    FROM customers_raw ANTI JOIN winners USING (customerid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (updated_ts, is_deleted) FROM winners WHERE NOT is_deleted)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_CUSTOMER_COLUMNS = (
    "customerid, signup_date, channel, first_subscription_date, cancel_date"
)
_USAGE_COLUMNS = "customerid, action_type_id, total_usage"


def _split_fields_sql(line_expr: str) -> str:
    return f"""if(regexp_full_match({line_expr}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'), list_transform(
        regexp_extract_all({line_expr} || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda x: nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')), NULL)"""


def _parse_integer_sql(expr: str) -> str:
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"
    )


def _parse_date_sql(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}(-[0-9]{{2}}){{2}}') AND {expr} >= '0001'"
    return f"if({format_check}, try_cast({expr} AS DATE), NULL)"


CUSTOMER_FILES_CTE = f"""
customer_lines AS (
    SELECT file_name, line_no, line_no <> 1 AND line_text <> '' AS is_data,
           {_parse_integer_sql("f[1]")} AS customerid, {_parse_date_sql("f[2]")} AS signup_date, f[3] AS channel,
           {_parse_date_sql("f[4]")} AS first_subscription_date, {_parse_date_sql("f[5]")} AS cancel_date,
           is_data AND (len(f) IS DISTINCT FROM 5 OR (f[1] IS NULL) <> (customerid IS NULL)
               OR (f[2] IS NULL) <> (signup_date IS NULL)
               OR (f[4] IS NULL) <> (first_subscription_date IS NULL)) AS unusable,
           unusable OR (is_data AND (f[5] IS NULL) <> (cancel_date IS NULL)) AS malformed
    FROM (SELECT *, {_split_fields_sql("line_text")} AS f FROM customer_csv_lines)),
loaded_customers AS (
    SELECT {_CUSTOMER_COLUMNS} FROM customer_lines WHERE is_data
    AND file_name NOT IN (SELECT file_name FROM customer_lines WHERE malformed)),
lenient_customers AS (
    SELECT {_CUSTOMER_COLUMNS} FROM customer_lines WHERE is_data
    AND file_name NOT IN (SELECT file_name FROM customer_lines WHERE unusable))"""

USAGE_FILES_CTE = f"""
usage_lines AS (
    SELECT *, line_no <> 1 AND line_text <> '' AS is_data,
           list_transform(f, lambda y: {_parse_integer_sql("y")}) AS numbers,
           is_data AND (len(f) IS DISTINCT FROM 3 OR list_count(f) <> list_count(numbers))
               AS malformed
    FROM (SELECT *, {_split_fields_sql("line_text")} AS f FROM usage_csv_lines)),
loaded_usage({_USAGE_COLUMNS}) AS (
    SELECT numbers[1], numbers[2], numbers[3] FROM usage_lines WHERE is_data
    AND file_name NOT IN (SELECT file_name FROM usage_lines WHERE malformed)),
usage_headers AS (
    SELECT file_name, list_transform(
        {_split_fields_sql("header")}, lambda y: if(y = 'CUSTOMERID', 'customerid', y)) AS names
    FROM (SELECT *, regexp_replace(line_text, '^\\x{{FEFF}}', '') AS header FROM usage_csv_lines)
    WHERE line_no = 1)"""


def build_checks_cte(customers_table: str, usage_table: str) -> str:
    """Build the ``checks`` CTE with the metrics of the five refresh checks for the given tables."""
    return f"""
usage_keys AS (
    SELECT EXISTS (FROM {customers_table} c WHERE c.customerid = u.customerid) AS matched
    FROM (SELECT DISTINCT customerid FROM {usage_table}) u),
label_sizes AS (SELECT count(DISTINCT customerid) AS n FROM {customers_table} GROUP BY channel),
share_sum AS (SELECT sum(n / (SELECT nullif(sum(n), 0) FROM label_sizes)) AS s FROM label_sizes),
checks(check_type, metric, value) AS (
    UNPIVOT (
        SELECT 'row_counts' AS kind, (SELECT count(*) FROM {customers_table}) AS customers_raw_rows,
               count(*) AS usage_raw_rows FROM {usage_table}
        UNION ALL BY NAME
        SELECT 'null_checks_customers' AS kind, count(*) AS total_rows,
               total_rows - count(customerid) AS null_customerid,
               total_rows - count(signup_date) AS null_signup_date,
               total_rows - count(channel) AS null_channel FROM {customers_table}
        UNION ALL BY NAME
        SELECT 'null_checks_usage' AS kind, count(*) AS total_rows,
               total_rows - count(customerid) AS null_customerid,
               total_rows - count(action_type_id) AS null_action_type_id,
               total_rows - count(total_usage) AS null_total_usage FROM {usage_table}
        UNION ALL BY NAME
        SELECT 'join_integrity' AS kind, count(*) AS distinct_usage_keys,
               count(*) FILTER (matched) AS matched_usage_keys,
               count(*) FILTER (NOT matched) AS unmatched_usage_keys FROM usage_keys
    ) ON COLUMNS(* EXCLUDE kind)
    UNION ALL SELECT 'join_integrity', 'unmatched_usage_key_rate', avg((NOT matched)::INT)
        FROM usage_keys
    UNION ALL SELECT 'reconciliation_channel_share', 'signup_share_sum', round(s, 9) FROM share_sum
    UNION ALL SELECT 'reconciliation_channel_share', 'abs_delta_from_1', round(abs(s - 1), 9)
        FROM share_sum)"""


def substitute_raw_tables(query: str, customers_table: str, usage_table: str) -> str:
    """Replace ``customers_raw`` and ``usage_raw`` in ``query`` with the given table names."""
    return re.sub(
        r"\busage_raw\b",
        usage_table,
        re.sub(r"\bcustomers_raw\b", customers_table, query),
    )


def unpivot_metrics_sql(view_queries: Mapping[str, str], dimensions: str) -> str:
    """Build SQL to unpivot each view to ``view_name``, the dimensions, ``metric`` and ``value``."""
    is_dimension = f"name IN {tuple(dimensions.split(', '))}"
    subqueries = (
        f"""
SELECT '{view}' AS view_name, *
FROM (SELECT COLUMNS(lambda name: {is_dimension} OR name = 'kept'),
             COLUMNS(lambda name: NOT {is_dimension} AND name <> 'kept')::DOUBLE
      FROM (SELECT *, true AS kept FROM ({query})))
UNPIVOT INCLUDE NULLS (
    value FOR metric IN (COLUMNS(lambda name: NOT {is_dimension} AND name <> 'kept')))"""
        for view, query in view_queries.items()
    )
    return f"SELECT view_name, {dimensions}, metric, value FROM ({' UNION ALL BY NAME '.join(subqueries)})"
