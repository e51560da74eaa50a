"""Data quality checks on the raw tables and published rates, with a PASS/FAIL report."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growth_metrics.concurrency import run_concurrently
from growth_metrics.definitions import DEFAULT_DEFINITIONS, MetricDefinitions
from growth_metrics.functions.channels import normalize_channel
from growth_metrics.functions.measures import FAIL, PASS, status, total
from growth_metrics.operators import kpis, view_sql
from growth_metrics.operators.cleaning import clean_usage, customer_dq_flags
from growth_metrics.operators.joins import known_ids
from growth_metrics.operators.power_users import power_user_sensitivity
from growth_metrics.operators.reshaping import aggregate_to_rows, union_by_name
from growth_metrics.operators.view_sql import evaluate
from growth_metrics.schemas import DOUBLE, STRING, build_schema
from growth_metrics.sources.scratch import discarding_scratch, materialize
from growth_metrics.sources.tables import local_table

# The columns of each KPI view that must lie between 0 and 1.
RATES_BY_VIEW = {
    "kpi_signup_channel": ("signup_share",),
    "kpi_conversion": ("trial_to_paid_conversion_rate",),
    "kpi_churn": ("churn_rate", "early_churn_rate"),
    "kpi_engagement_summary": ("active_usage_penetration",),
    "kpi_feature_adoption": ("feature_adoption_rate",),
    "kpi_power_users": ("power_user_rate",),
}

# Summed shares are rounded to this many decimals to remove floating-point error.
SHARE_DECIMALS = 9

METRICS_SCHEMA = build_schema(check_type=STRING, metric=STRING, value=DOUBLE)
REPORT_SCHEMA = build_schema(
    check_name=STRING, metric=STRING, value=DOUBLE, status=STRING
)


@dataclass(frozen=True)
class Tolerances:
    """Data quality thresholds that a refresh must meet. A null customer ID always fails."""

    null_share: float = 0.01
    unmatched_key_share: float = 0.01
    share_sum_error: float = 0.001


DEFAULT_TOLERANCES = Tolerances()


@dataclass(frozen=True)
class Summary:
    """Aggregated validation inputs, computed from one scan of usage and two of customers.

    ``accounts`` has one row per customer ID in either table, plus one for each table's null IDs.
    ``spellings`` has the distinct pairs of customer ID and raw channel.
    """

    accounts: DataFrame
    spellings: DataFrame
    definitions: MetricDefinitions

    @classmethod
    def of(
        cls,
        customers_raw: DataFrame,
        usage_raw: DataFrame,
        definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
    ) -> "Summary":
        """Build a lazy summary. :meth:`stored` is only needed if it is used more than once."""
        customer_status = evaluate(
            view_sql.standings,
            customers=customer_dq_flags(customers_raw),
            extra=[
                "count(*) AS customer_rows",
                *_null_counts_sql("signup_date", "channel"),
            ],
        )
        # Wrap actions in a struct: collect_set drops nulls, but a null action is its own group.
        engagement = evaluate(
            view_sql.engagement,
            usage=clean_usage(usage_raw),
            core_actions=definitions.core_actions,
            extra=[
                "count(*) AS usage_rows",
                *_null_counts_sql("action_type_id", "total_usage"),
                "sum(total_usage) FILTER (WHERE customerid IS NOT NULL) AS uses",
                "collect_set(struct(action_type_id, total_usage > 0 AS adopted)) AS tried",
            ],
        )
        channels = customers_raw.select("customerid", "channel").distinct()
        return cls(
            customer_status.join(engagement, "customerid", "full"),
            channels,
            definitions,
        )

    def stored(self) -> "Summary":
        """Return a copy of the summary materialized to scratch tables."""
        accounts, channels = run_concurrently(
            self.accounts.sparkSession,
            lambda: materialize(self.accounts, "accounts"),
            lambda: materialize(self.spellings, "spellings"),
        )
        return replace(self, accounts=accounts, spellings=channels)

    def headlines(self) -> DataFrame:
        """Return the executive summary KPIs as a single row."""
        early_days = self.definitions.early_churn_days
        return evaluate(
            view_sql.headlines, accounts=self.accounts, early_days=early_days
        )

    def checks(self) -> DataFrame:
        """Return the five refresh checks as rows of ``check_type``, ``metric`` and ``value``."""

        def build_null_metrics(row_count_col: str, *columns: str) -> dict[str, Column]:
            return {
                "total_rows": total(row_count_col),
                "null_customerid": total(row_count_col, F.isnull("customerid")),
                **{f"null_{name}": total(f"null_{name}") for name in columns},
            }

        key_count = F.count("usage_rows")
        matched_count = F.count_if(
            F.isnotnull("usage_rows") & F.isnotnull("customer_rows")
        )
        metrics_by_check = {
            "row_counts": {
                "customers_raw_rows": total("customer_rows"),
                "usage_raw_rows": total("usage_rows"),
            },
            "null_checks_customers": build_null_metrics(
                "customer_rows", "signup_date", "channel"
            ),
            "null_checks_usage": build_null_metrics(
                "usage_rows", "action_type_id", "total_usage"
            ),
            "join_integrity": {
                "distinct_usage_keys": key_count,
                "matched_usage_keys": matched_count,
                "unmatched_usage_keys": key_count - matched_count,
                "unmatched_usage_key_rate": F.try_divide(
                    key_count - matched_count, key_count
                ),
            },
        }
        metric_structs = (
            F.struct(F.lit(check), F.lit(metric), value).cast(METRICS_SCHEMA)
            for check, values in metrics_by_check.items()
            for metric, value in values.items()
        )
        reconciliation = check_share_reconciliation(self.spellings)
        return aggregate_to_rows(self.accounts, metric_structs).union(
            reconciliation.unpivot("check_type", None, "metric", "value")
        )

    def rate_views(self) -> dict[str, DataFrame]:
        """Return each KPI view's rates, using the exact power user threshold for determinism."""
        valid = self.accounts.filter("customerid IS NOT NULL AND valid_rows > 0")
        adoption_rate = F.try_divide("adopters", valid.agg(F.count("*")).scalar())
        by_action = valid.select(F.inline("tried")).groupBy("action_type_id")
        totals = valid.filter("usage_rows > 0").selectExpr(
            "uses * valid_rows AS total_usage_sum"
        )
        normalized_channels = self.spellings.withColumn("channel", normalize_channel())
        summary = self.headlines()
        return {
            "kpi_signup_channel": kpis.kpi_signup_channel(normalized_channels),
            **dict.fromkeys(
                ["kpi_conversion", "kpi_churn", "kpi_engagement_summary"], summary
            ),
            "kpi_feature_adoption": by_action.agg(
                F.count_if("adopted").alias("adopters")
            ).select(adoption_rate.alias("feature_adoption_rate")),
            "kpi_power_users": power_user_sensitivity(
                totals, [self.definitions.power_user_percentile]
            ),
        }


def check_row_counts(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Count the rows in each raw table."""
    counts = customers_raw.agg(
        _check_type("row_counts"), F.count("*").alias("customers_raw_rows")
    )
    return counts.withColumn("usage_raw_rows", usage_raw.agg(F.count("*")).scalar())


def check_customer_nulls(customers_raw: DataFrame) -> DataFrame:
    """Count nulls in the customer columns the KPIs require. Blank channels don't count as null."""
    counts = _null_counts("customerid", "signup_date", "channel")
    return customers_raw.agg(_check_type("null_checks_customers"), *counts)


def check_usage_nulls(usage_raw: DataFrame) -> DataFrame:
    """Count nulls in each usage column."""
    counts = _null_counts("customerid", "action_type_id", "total_usage")
    return usage_raw.agg(_check_type("null_checks_usage"), *counts)


def check_join_integrity(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Count distinct usage join keys with and without a matching customer.

    Null counts as one key and never matches.
    """
    key_count = F.count("*")
    matched_count = F.count("known")
    usage_keys = usage_raw.select("customerid").distinct()
    return usage_keys.join(known_ids(customers_raw), "customerid", "left").agg(
        _check_type("join_integrity"),
        key_count.alias("distinct_usage_keys"),
        matched_count.alias("matched_usage_keys"),
        (key_count - matched_count).alias("unmatched_usage_keys"),
        F.try_divide(key_count - matched_count, key_count).alias(
            "unmatched_usage_key_rate"
        ),
    )


def check_share_reconciliation(customers_raw: DataFrame) -> DataFrame:
    """Sum the signup shares of the raw channel labels and report the absolute difference from 1."""
    share_sum = F.sum("signup_share")
    return kpis.kpi_signup_channel(customers_raw).agg(
        _check_type("reconciliation_channel_share"),
        F.round(share_sum, SHARE_DECIMALS).alias("signup_share_sum"),
        F.round(F.abs(share_sum - 1), SHARE_DECIMALS).alias("abs_delta_from_1"),
    )


def check_rate_ranges(views: Mapping[str, DataFrame]) -> DataFrame:
    """Report the range of each rate in the given KPI views, failing any outside ``[0, 1]``."""

    def range_sql(view_name: str, rate: str) -> str:
        return f"""struct(
            '{view_name}' AS view_name, '{rate}' AS metric, count(*) AS row_count,
            min({rate}) AS min_rate, max({rate}) AS max_rate,
            count_if({rate} < 0 OR {rate} > 1) AS out_of_range_rates)"""

    ranges = union_by_name(
        aggregate_to_rows(
            view, [F.expr(range_sql(name, rate)) for rate in RATES_BY_VIEW[name]]
        )
        for name, view in views.items()
    )
    return ranges.withColumn("status", status(F.col("out_of_range_rates") == 0))


@discarding_scratch()
def validation_report(
    customers_raw: DataFrame,
    usage_raw: DataFrame,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
    definitions: MetricDefinitions = DEFAULT_DEFINITIONS,
    source_losses: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report PASS or FAIL for eleven metrics, plus an ``overall`` row that counts the failures.

    A metric that can't be computed, such as a rate over zero rows, fails. ``source_losses`` holds
    counts of data lost while loading the source files. Each entry adds a ``source_files`` row that
    passes only if the count is 0.
    """
    summary = Summary.of(customers_raw, usage_raw, definitions).stored()
    return evaluate_summary(summary, tolerances, source_losses)


def evaluate_summary(
    summary: Summary,
    tolerances: Tolerances,
    source_losses: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the :func:`validation_report` from a materialized summary."""
    ranges = check_rate_ranges(summary.rate_views())
    errors = ranges.selectExpr(
        "'range_sanity'", "'out_of_range_rates'", "sum(out_of_range_rates)"
    )
    metrics = summary.checks().union(errors)
    losses = {
        ("source_files", metric): float(n)
        for metric, n in (source_losses or {}).items()
    }
    values = losses | {
        (check, metric): value for check, metric, value in metrics.collect()
    }

    def build_null_rule(check: str):
        return (
            lambda n: n == 0 or n / values[check, "total_rows"] <= tolerances.null_share
        )

    rules = {
        **dict.fromkeys(losses, lambda loss_count: loss_count == 0),
        ("row_counts", "customers_raw_rows"): lambda row_count: row_count > 0,
        ("row_counts", "usage_raw_rows"): lambda row_count: row_count > 0,
        ("null_checks_customers", "null_customerid"): lambda null_count: null_count
        == 0,
        ("null_checks_customers", "null_signup_date"): build_null_rule(
            "null_checks_customers"
        ),
        ("null_checks_customers", "null_channel"): build_null_rule(
            "null_checks_customers"
        ),
        ("null_checks_usage", "null_customerid"): lambda null_count: null_count == 0,
        ("null_checks_usage", "null_action_type_id"): build_null_rule(
            "null_checks_usage"
        ),
        ("null_checks_usage", "null_total_usage"): build_null_rule("null_checks_usage"),
        ("join_integrity", "unmatched_usage_key_rate"): (
            lambda rate: rate <= tolerances.unmatched_key_share
        ),
        ("reconciliation_channel_share", "abs_delta_from_1"): (
            lambda error: error < tolerances.share_sum_error
        ),
        ("range_sanity", "out_of_range_rates"): lambda error_count: error_count == 0,
    }
    report = [
        (
            *key,
            values[key],
            PASS if values[key] is not None and rule(values[key]) else FAIL,
        )
        for key, rule in rules.items()
    ]
    failed_count = sum(check_status == FAIL for *_, check_status in report)
    report.append(
        (
            "overall",
            "failed_checks",
            float(failed_count),
            FAIL if failed_count else PASS,
        )
    )
    return local_table(summary.accounts.sparkSession, report, REPORT_SCHEMA)


def _check_type(name: str) -> Column:
    return F.lit(name).alias("check_type")


def _null_counts_sql(*columns: str) -> list[str]:
    return [f"count_if({name} IS NULL) AS null_{name}" for name in columns]


def _null_counts(*columns: str) -> list[Column]:
    row_count = F.count("*")
    null_counts = [
        (row_count - F.count(name)).alias(f"null_{name}") for name in columns
    ]
    return [row_count.alias("total_rows"), *null_counts]
