"""Split the inputs into valid rows for certification and quarantined rows tagged with a reason."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and

from tallyseal.operators.skew import skewed_lookup
from tallyseal.operators.versions import flag_latest
from tallyseal.session import run_concurrently
from tallyseal.settings import ReportingPeriod
from tallyseal.sources.schemas import FEEDS, ID_COLUMN, SCHEMAS
from tallyseal.sources.scratch import stored
from tallyseal.sources.tables import TableFolder, TableProvider
from tallyseal.warehouse.dimensions import PLAN_LIST_PRICES

KEPT = "kept"


def _get_validation_rules(feed: str, period: ReportingPeriod) -> dict[str, str]:
    """Return the SQL conditions a valid row must satisfy, keyed by quarantine reason, in evaluation order."""
    plans = ", ".join(f"'{plan}'" for plan in PLAN_LIST_PRICES)
    rules_by_feed = {
        "usage_events": {
            "unknown_user": "user_id IS NOT NULL AND is_stranger IS NULL",
            "bad_date": f"CAST(event_ts AS DATE) BETWEEN DATE '{period.first_day}' AND DATE '{period.last_day}'",
        },
        "subscriptions": {
            "unknown_plan": f"plan_id IN ({plans})",
            "bad_date": "day(period_month) = 1",
            "null_amount": "mrr_amount IS NOT NULL",
        },
    }
    return {
        "null_id": f"{ID_COLUMN[feed]} IS NOT NULL",
        "superseded": "is_newest",
        **rules_by_feed.get(feed, {}),
    }


def screen(inputs: TableProvider, feed: str, period: ReportingPeriod) -> DataFrame:
    """Return every row of a feed with an added ``reason`` column: the first validation rule it fails, or ``kept``.

    The latest version of each id is selected before validation. If it is invalid, there is no fallback to an older one.
    """
    df = raw_df = inputs[feed]
    if feed == "usage_events":
        flagged_df = skewed_lookup(
            raw_df, _find_unknown_users(raw_df, inputs["users"]), ["user_id"]
        )
        # Restore the table's column order, which determines how ties between versions are broken.
        df = flagged_df.select(*raw_df.columns, "is_stranger")
    df = flag_latest(df, ID_COLUMN[feed], "is_newest")
    cases = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in _get_validation_rules(feed, period).items()
    )
    return df.selectExpr(
        *raw_df.columns, f"CASE {' '.join(cases)} ELSE '{KEPT}' END AS reason"
    )


def _find_unknown_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user ids that appear in ``events`` but not in ``users``.

    Unlike the full users table, the result is usually small enough to join without a shuffle.
    """
    user_ids = events.selectExpr("user_id", "true AS in_events").union(
        users.selectExpr("user_id", "false")
    )
    return stored(
        user_ids.groupBy("user_id")
        .agg(bool_and("in_events").alias("is_stranger"))
        .filter("is_stranger")
    )


@dataclass(frozen=True)
class ScreenedInputs:
    """Screened feeds on storage, partitioned by ``reason``. ``screened[feed]`` returns the valid rows."""

    folder: TableFolder

    def __getitem__(self, feed: str) -> DataFrame:
        return self._read(feed).filter(f"reason = '{KEPT}'").drop("reason")

    def quarantined(self, feed: str) -> DataFrame:
        """Return a feed's quarantined rows with all original columns and the ``reason``."""
        return self._read(feed).filter(f"reason != '{KEPT}'")

    def _read(self, feed: str) -> DataFrame:
        return self.folder.spark.read.schema(f"{SCHEMAS[feed]}, reason string").parquet(
            self.folder.path(feed)
        )


def screen_inputs(
    spark: SparkSession, inputs: TableProvider, output_dir: str, period: ReportingPeriod
) -> ScreenedInputs:
    """Screen all four feeds, storing each feed's valid and quarantined rows in a single write."""
    output = TableFolder(spark, output_dir)

    def screen_and_write(feed: str) -> None:
        output.write(feed, screen(inputs, feed, period), partition_by="reason")

    run_concurrently(spark, [partial(screen_and_write, feed) for feed in FEEDS])
    return ScreenedInputs(output)
