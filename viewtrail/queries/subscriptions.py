"""Queries on the archive of subscriber exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.operators import subscriptions
from viewtrail.operators.relational import union_all
from viewtrail.plans.history import RegistryHistory
from viewtrail.queries.audience import MONTHLY_SEGMENTS_SQL
from viewtrail.session import new_scratch_path
from viewtrail.sources.tables import Tables

_CALENDAR_SQL = """
SELECT export_date, row_number() OVER w AS export_no, lead(export_date) OVER w AS next_export
FROM (SELECT DISTINCT export_date FROM registry_exports) WINDOW w AS (ORDER BY export_date)
"""


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history from older exports, merge the latest, and union it with the enriched events."""
    tables = Tables(spark, folder)
    history = RegistryHistory(spark, new_scratch_path(spark, "registry-history"))
    history.update(
        tables.exports.filter(
            F.col("export_date").isin(subscriptions.export_dates(tables.exports)[:-1])
        )
    )
    history.update(tables.exports)
    history.enrich(tables.log)
    datasets = {"history": history.read(), "enriched": history.enriched()}
    return union_all(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )


REGISTRY_HISTORY_SQL = f"""
WITH listings AS (
    SELECT userid, device_type, export_date, max(days)::BIGINT AS days FROM registry_exports GROUP BY ALL
), runs AS (
    SELECT *, export_date - DATE '1970-01-01' - days AS joined,
           export_no - row_number() OVER (PARTITION BY userid, device_type, joined ORDER BY export_date) AS run
    FROM listings JOIN ({_CALENDAR_SQL}) USING (export_date)
), history AS (
    SELECT userid, device_type, min(days) AS days, min(export_date) AS valid_from,
           last(next_export ORDER BY export_date) AS valid_to
    FROM runs GROUP BY userid, device_type, joined, run
)
SELECT 'history' AS dataset, * FROM history
UNION ALL BY NAME
SELECT 'enriched' AS dataset, * REPLACE (days + (sessiontimestamp::DATE - valid_from) AS days)
FROM history JOIN lake_log USING (userid)
WHERE valid_from <= sessiontimestamp::DATE AND coalesce(sessiontimestamp::DATE < valid_to, true)
"""


def cancellations_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the next-month cancellation rate per behaviour segment and tenure band."""
    tables = Tables(spark, folder)
    return subscriptions.cancellations_by_segment(
        tables.exports, tables.log, tables.rules
    )


CANCELLATIONS_BY_SEGMENT_SQL = f"""
WITH members AS (
    SELECT userid, date_trunc('month', export_date)::DATE AS month_start, max(days) AS days FROM registry_exports
    WHERE export_date IN (SELECT max(export_date) FROM registry_exports GROUP BY date_trunc('month', export_date))
    GROUP BY ALL
), later AS (SELECT userid, (month_start - INTERVAL 1 MONTH)::DATE AS month_start, true AS stays FROM members),
groups AS (
    SELECT month_start, coalesce(segment, 'inactive_no_log') AS segment,
           CASE WHEN days < 30 THEN 'new_user' WHEN days < 180 THEN 'mid_user' ELSE 'loyal_user' END
               AS customer_segment,
           count(*) AS subscribers, count(*) - count(stays) AS cancelled
    FROM members LEFT JOIN later USING (userid, month_start)
    LEFT JOIN ({MONTHLY_SEGMENTS_SQL}) USING (userid, month_start)
    WHERE month_start IN (SELECT month_start FROM later) GROUP BY ALL
)
SELECT *, cancelled / subscribers AS cancel_rate,
       cancel_rate / nullif(sum(cancelled) OVER w / sum(subscribers) OVER w, 0) AS lift
FROM groups WINDOW w AS (PARTITION BY month_start)
"""


def subscriber_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over subscription tenure for each device type."""
    return subscriptions.subscriber_survival(Tables(spark, folder).exports)


SUBSCRIBER_SURVIVAL_SQL = f"""
WITH entries AS (
    SELECT DISTINCT ON (userid) userid, device_type, days::BIGINT AS entry, export_date AS entered
    FROM registry_exports WHERE days >= 0 ORDER BY userid, export_date, days DESC, device_type
), lives AS (
    SELECT device_type, entry, entry + (coalesce(next_export, export_date) - entered) AS tenure_days,
           next_export IS NOT NULL AS cancels
    FROM entries JOIN (SELECT userid, max(export_date) AS export_date FROM registry_exports GROUP BY ALL) USING (userid)
    JOIN ({_CALENDAR_SQL}) USING (export_date)
), losses AS (SELECT device_type, tenure_days, count(*) AS cancelled FROM lives WHERE cancels GROUP BY ALL),
risks AS (
    SELECT c.device_type, c.tenure_days, count(*) AS at_risk, cancelled FROM losses c JOIN lives l
      ON l.device_type = c.device_type AND l.entry < c.tenure_days AND c.tenure_days <= l.tenure_days GROUP BY ALL
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY device_type ORDER BY tenure_days) AS survival FROM risks
"""
