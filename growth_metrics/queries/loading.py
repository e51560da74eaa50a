"""CSV ingestion, warehouse refresh and view publishing queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growth_metrics import schemas
from growth_metrics.operators import snapshots
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.plans import publishing, refresh
from growth_metrics.queries import inputs
from growth_metrics.queries.shared_sql import (
    CUSTOMER_FILES_CTE,
    CUSTOMERS_CTE,
    USAGE_FILES_CTE,
    build_checks_cte,
)
from growth_metrics.sources import csv_exports
from growth_metrics.sources.catalog import (
    quote_identifier,
    replace_table,
    replace_tables,
)
from growth_metrics.sources.scratch import discarding_scratch, materialize
from growth_metrics.sources.tables import local_table, read_table

ATTEMPTS = schemas.build_schema(
    attempt=schemas.INT,
    source=schemas.STRING,
    outcome=schemas.STRING,
    **dict.fromkeys(
        ["delivered_files", "refused_files", "live_rows", "live_ids"], schemas.BIGINT
    ),
)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both CSV exports, replace the raw tables, publish the views and return check results."""
    namespace = inputs.namespace(spark, data_dir, "warehouse")
    return refresh.refresh(
        spark, *inputs.restore_csv_folders(spark, data_dir), namespace
    ).checks


REFRESH_WAREHOUSE_SQL = f"""
WITH {CUSTOMER_FILES_CTE}, {USAGE_FILES_CTE}, {build_checks_cte("loaded_customers", "loaded_usage")}
FROM checks"""


def refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh live tables only if no file is rejected, then rerun without any rejected files."""
    namespace = inputs.namespace(spark, data_dir, "guarded")
    replace_tables(
        namespace, {n: read_table(spark, data_dir, n) for n in publishing.RAW_TABLES}
    )
    publishing.publish_views(spark, namespace)
    views = {"customers": publishing.CUSTOMER_VIEW, "usage": publishing.USAGE_VIEW}

    rows, rejected = [], None
    for attempt in (1, 2):
        folders = inputs.restore_csv_folders(spark, data_dir, without=rejected)
        try:
            result = refresh.refresh(spark, *folders, namespace, all_or_nothing=True)
            outcome, files = "REPLACED", result.files
        except refresh.RefreshStopped as exc:
            outcome, files = "STOPPED", exc.files
        rejected = files.filter("refusal IS NOT NULL")
        for source, view in views.items():
            file_counts = files.filter(F.col("source") == source).agg(
                F.count("*"), F.count("refusal")
            )
            live_view = spark.table(quote_identifier(namespace, view))
            live_counts = live_view.agg(F.count("*"), F.count_distinct("customerid"))
            rows.append(
                (attempt, source, outcome, *file_counts.first(), *live_counts.first())
            )
    return local_table(spark, rows, ATTEMPTS)


REFRESH_ALL_OR_NOTHING_SQL = f"""
WITH {CUSTOMER_FILES_CTE}, {USAGE_FILES_CTE},
files AS (
    SELECT 'customers' AS source, bool_or(malformed) AS bad FROM customer_lines GROUP BY file_name
    UNION ALL SELECT 'usage', bool_or(malformed) FROM usage_lines GROUP BY file_name),
contents(source, outcome, live_rows, live_ids) AS (
    SELECT 'customers', 'STOPPED', count(*), count(DISTINCT customerid) FROM customers_raw
    UNION ALL SELECT 'usage', 'STOPPED', count(*), count(DISTINCT customerid) FROM usage_raw
    UNION ALL SELECT 'usage', 'REPLACED', count(*), count(DISTINCT customerid) FROM loaded_usage
    UNION ALL
    SELECT 'customers', 'REPLACED', count(*), count(DISTINCT customerid) FROM loaded_customers),
deliveries AS (
    SELECT attempt, source, count(bad) FILTER (attempt = 1 OR NOT bad) AS delivered_files,
           count(*) FILTER (attempt = 1 AND bad) AS refused_files
    FROM (SELECT DISTINCT source, unnest([1, 2]) AS attempt FROM contents)
    LEFT JOIN files USING (source) GROUP BY ALL),
attempts AS (
    SELECT *, if(bool_or(refused_files > 0 OR delivered_files = 0) OVER (PARTITION BY attempt),
                 'STOPPED', 'REPLACED') AS outcome
    FROM deliveries)
SELECT attempt, source, outcome, delivered_files, refused_files, live_rows, live_ids
FROM attempts JOIN contents USING (source, outcome)"""


@discarding_scratch()
def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the keys added, removed, changed or restated by each refresh and return their counts."""
    exports = [
        read_table(spark, data_dir, f"{kind}_snapshots")
        for kind in ("customer", "usage")
    ]
    runs = snapshots.run_dates(*exports)
    snapshot_diff = materialize(
        snapshots.compare_snapshots(*exports, runs), "compared-keys"
    )
    namespace = inputs.namespace(spark, data_dir, "changes")
    replace_table(
        snapshot_diff.filter("change != 'unchanged'"), namespace, "changed_keys"
    )
    counts = snapshots.count_changes(snapshot_diff, runs)
    return local_table(spark, sorted(counts.collect()), counts.schema)


def _key_changes_sql(
    source: str, table: str, key: str, value_cols: str, restated_sql: str
) -> str:
    join_condition = " AND ".join(
        f"old.{c} IS NOT DISTINCT FROM new.{c}" for c in key.split(", ")
    )
    return f"""(
WITH versions AS (
    SELECT run_date, {key}, list_sort(list(struct_pack({value_cols}))) AS rows FROM {table} GROUP BY ALL),
compared AS (
    SELECT coalesce(new.run_date, old.next_run) AS run_date, old.rows AS was, new.rows AS now
    FROM (FROM versions JOIN runs USING (run_date)) old
    FULL JOIN versions new ON old.next_run = new.run_date AND {join_condition})
SELECT run_date, '{source}' AS source, coalesce(sum(len(was)), 0)::BIGINT AS rows_before,
       coalesce(sum(len(now)), 0)::BIGINT AS rows_after,
       count(now) FILTER (was IS NULL) AS added_keys,
       count(was) FILTER (now IS NULL) AS removed_keys,
       count(*) FILTER (to_json(was) = to_json(now)) AS unchanged_keys,
       count(*) FILTER (to_json(was) <> to_json(now)) AS changed_keys,
       count(now) FILTER (was NOTNULL AND ({restated_sql})) AS restated_keys
FROM (SELECT next_run AS run_date FROM runs WHERE next_run NOTNULL)
LEFT JOIN compared USING (run_date) GROUP BY run_date)"""


_CUSTOMER_VALUES = schemas.CUSTOMERS_SCHEMA.names[1:]
_LOST_A_VALUE = " OR ".join(
    f"NOT list_has_all([r.{name} FOR r IN now], [r.{name} FOR r IN was])"
    for name in _CUSTOMER_VALUES
)
_USAGE_FELL = " < ".join(
    f"list_sum([coalesce(r.total_usage, 0) FOR r IN {rows}])" for rows in ("now", "was")
)

EXPORT_CHANGES_SQL = """
WITH runs AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM (SELECT run_date FROM customer_snapshots UNION SELECT run_date FROM usage_snapshots))
FROM {} UNION ALL FROM {}""".format(
    _key_changes_sql(
        "customers",
        "customer_snapshots",
        "customerid",
        ", ".join(_CUSTOMER_VALUES),
        _LOST_A_VALUE,
    ),
    _key_changes_sql(
        "usage",
        "usage_snapshots",
        "customerid, action_type_id",
        "total_usage",
        _USAGE_FELL,
    ),
)


def load_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw customer table from the well-formed CSV files and return its rows."""
    folder = inputs.restore_csv_folder(spark, data_dir, "customer_csv_lines")
    return refresh.load_customers(
        spark, folder, inputs.namespace(spark, data_dir, "load")
    ).rows


LOAD_CUSTOMERS_CSV_SQL = f"WITH {CUSTOMER_FILES_CTE} FROM loaded_customers"


def load_usage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw usage table from the well-formed CSV files and return its rows."""
    folder = inputs.restore_csv_folder(spark, data_dir, "usage_csv_lines")
    return refresh.load_usage(
        spark, folder, inputs.namespace(spark, data_dir, "load")
    ).rows


LOAD_USAGE_CSV_SQL = f"WITH {USAGE_FILES_CTE} FROM loaded_usage"


def read_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer CSV files, tolerating unparseable cancellation dates and missing channels."""
    folder = inputs.restore_csv_folder(spark, data_dir, "customer_csv_lines")
    return csv_exports.read_customers_lenient(spark, folder).rows


READ_CUSTOMERS_LENIENT_SQL = f"""
WITH {CUSTOMER_FILES_CTE}
SELECT * REPLACE (coalesce(channel, 'Unknown') AS channel) FROM lenient_customers"""


def read_usage_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each usage CSV file using its own header, rejecting files missing a required column."""
    folder = inputs.restore_csv_folder(spark, data_dir, "usage_csv_lines")
    return csv_exports.read_usage_by_header(spark, folder).rows


READ_USAGE_BY_HEADER_SQL = f"""
WITH {USAGE_FILES_CTE},
layouts AS (
    SELECT file_name, len(names) AS width,
           list_transform(wanted, lambda name: list_position(names, name)) AS places
    FROM (SELECT *, ['customerid', 'action_type_id', 'total_usage'] AS wanted FROM usage_headers)
    WHERE list_sort(list_filter(names, lambda name: name IN wanted)) = list_sort(wanted)),
picked AS (
    SELECT file_name, list_select(numbers, places) AS v,
           len(f) IS DISTINCT FROM width
               OR list_count(list_select(f, places)) <> list_count(v) AS bad
    FROM usage_lines JOIN layouts USING (file_name) WHERE is_data)
SELECT v[1] AS customerid, v[2] AS action_type_id, v[3] AS total_usage
FROM picked WHERE file_name NOT IN (SELECT file_name FROM picked WHERE bad)"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the strict load by counting input, malformed and loaded lines for each file."""
    exports = {
        "customers": ("customer_csv_lines", schemas.CUSTOMERS_SCHEMA),
        "usage": ("usage_csv_lines", schemas.USAGE_SCHEMA),
    }
    return union_by_name(
        csv_exports.audit_by_position(read_table(spark, data_dir, table), schema)
        .select(F.lit(source).alias("source"), "*")
        .drop("refusal")
        for source, (table, schema) in exports.items()
    )


CSV_LOAD_AUDIT_SQL = f"""
WITH {CUSTOMER_FILES_CTE}, {USAGE_FILES_CTE}
SELECT source, file_name, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (malformed) AS malformed_lines,
       min(line_no) FILTER (malformed) AS first_malformed_line,
       if(malformed_lines = 0, data_lines, 0) AS loaded_rows,
       if(loaded_rows > 0, 'PASS', 'FAIL') AS status
FROM (SELECT 'customers' AS source, * FROM customer_lines
      UNION ALL BY NAME SELECT 'usage' AS source, * FROM usage_lines)
GROUP BY source, file_name"""


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine views over the raw tables, then query each by name for its row count."""
    namespace = inputs.namespace(spark, data_dir, "views")
    publishing.attach_raw_tables(spark, namespace, data_dir)
    return publishing.view_row_counts(
        spark, namespace, publishing.publish_views(spark, namespace)
    )


PUBLISH_KPI_VIEWS_SQL = f"""
WITH {CUSTOMERS_CTE},
actions AS (SELECT DISTINCT action_type_id FROM usage_raw SEMI JOIN valid USING (customerid))
SELECT 'dim_customers_clean' AS view_name, count(*) AS row_count FROM customers_raw
UNION ALL SELECT 'fct_usage_clean', count(*) FROM usage_raw
UNION ALL SELECT 'kpi_signup_channel', count(DISTINCT channel) FROM labelled
UNION ALL SELECT unnest(['kpi_conversion', 'kpi_churn', 'kpi_engagement_summary']), 1
UNION ALL SELECT 'kpi_feature_adoption', count(*) FROM actions
UNION ALL SELECT 'kpi_power_users', least(count(*), 1) FROM actions
UNION ALL SELECT 'kpi_north_star_subscriber_detail', count(*) FROM subscriber_rows"""
