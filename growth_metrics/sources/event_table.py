"""A persistent event table that deduplicates redelivered events, however late they arrive."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from growth_metrics.functions.dates import month_start
from growth_metrics.schemas import DATE, build_schema
from growth_metrics.sources.batch_table import BatchTable

MAX_BROADCAST_KEYS = 1_000_000


class EventTable:
    """Events keyed by ``event_id``, partitioned by month and clustered by the date column ``day``.

    A redelivery can arrive at any time, so no watermark could safely expire the ids already seen.
    But duplicates are identical rows and share the same date, so a batch is deduplicated against
    the stored events for its own dates rather than the full history.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str
    ) -> None:
        self.day = day
        self.batches = BatchTable(
            spark,
            path,
            build_schema(schema, month=DATE),
            partition_by=["month"],
            cluster_by=[day],
        )

    def admit(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Insert and return the new events. Replaying a batch returns the same events."""
        if not self.batches.has_batch(batch_id):
            self.append(batch_id, self.unseen(events))
        return self.read_batch(batch_id)

    def unseen(self, events: DataFrame) -> DataFrame:
        """Deduplicate ``events`` and exclude those already in the table."""
        existing_ids = self.stored_keys(events, ["event_id"])
        return events.dropDuplicates(["event_id"]).join(
            existing_ids, "event_id", "left_anti"
        )

    def append(self, batch_id: int, new_events: DataFrame) -> None:
        """Append events already deduplicated by :meth:`unseen`."""
        self.batches.append(batch_id, self._with_month(new_events))

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self.batches.read().drop("month")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the events inserted by one batch."""
        return self.batches.read_batch(batch_id).drop("month")

    def stored_keys(
        self, events: DataFrame, key: list[str], before: int | None = None
    ) -> DataFrame:
        """Return stored values of the fixed-width ``key`` columns, including all that match ``events``.

        Only the days present in ``events`` are read. A few late events can touch many old days, so
        the days with the fewest incoming events are prefiltered with a broadcast semi join, up to
        ``MAX_BROADCAST_KEYS``. Only the remaining, dense days reach the caller's shuffle in full.

        Prefiltering scans ``events`` again. A large batch skips it if it would broadcast at least
        as many keys as are stored for its sparse days, as with a backlog of new days.
        """
        stored = self.batches.read(before)
        if not stored.inputFiles():
            return stored.select(key)
        daily_counts = (
            events.groupBy(self.day)
            .count()
            .select(F.col(self.day).cast("string"), "count")
        )
        sorted_counts = sorted(daily_counts.collect(), key=lambda row: row["count"])
        days = [day for day, _ in sorted_counts]
        num_sparse_days = sum(
            n <= MAX_BROADCAST_KEYS for n in accumulate(n for _, n in sorted_counts)
        )

        sparse_days_filter = self._on_days(days[:num_sparse_days])
        num_broadcast_keys = sum(n for _, n in sorted_counts[:num_sparse_days])
        if (
            num_sparse_days < len(days)
            and stored.filter(sparse_days_filter).count() <= num_broadcast_keys
        ):
            return stored.filter(self._on_days(days)).select(key)
        broadcast_keys = F.broadcast(
            self._with_month(events).filter(sparse_days_filter).select(key)
        )
        matched_keys = (
            stored.filter(sparse_days_filter)
            .select(key)
            .join(broadcast_keys, key, "left_semi")
        )
        return matched_keys.unionByName(
            stored.filter(self._on_days(days[num_sparse_days:])).select(key)
        )

    def _with_month(self, events: DataFrame) -> DataFrame:
        return events.withColumn("month", month_start(self.day))

    def _on_days(self, days: list[str | None]) -> str:
        """Build a SQL predicate with one literal per day, to prune partitions and row groups."""
        null_date_filter = "month IS NULL" if None in days else "false"
        dates = [f"DATE '{day}'" for day in days if day]
        if not dates:
            return null_date_filter
        months = ", ".join(f"trunc({date}, 'month')" for date in dates)
        return f"month IN ({months}) AND {self.day} IN ({', '.join(dates)}) OR {null_date_filter}"
