"""Queries on data quality and quality of service."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import faults, quality
from viewtrail.queries.behavior import EVENT_ORDER_SQL
from viewtrail.queries.cleaning import KEPT_REGISTRY_LINES_SQL
from viewtrail.sources.tables import Tables


def audit_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Label each subscriber export line with a status: dropped, duplicate, conflicting, invalid tenure or ok."""
    return quality.audit_registry(Tables(spark, folder).registry_lines)


AUDIT_REGISTRY_SQL = f"""
SELECT line_no, userid, device_type, days, count(userid) OVER (PARTITION BY userid) AS registry_rows,
       CASE WHEN userid IS NULL THEN 'dropped'
            WHEN row_number() OVER (PARTITION BY userid, device_type, days ORDER BY line_no) > 1 THEN 'repeated'
            WHEN row_number() OVER (PARTITION BY userid ORDER BY line_no) > 1 THEN 'conflict'
            WHEN days IS NULL OR days < 0 THEN 'bad_days' ELSE 'ok' END AS status
FROM registry_lines LEFT JOIN ({KEPT_REGISTRY_LINES_SQL}) USING (line_no)
"""


def profile_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in the event log per day.

    Covers duplicates, null and unregistered users, unknown events, negative play times and tied timestamps.
    """
    tables = Tables(spark, folder)
    return quality.profile_log_quality(tables.log, tables.users, tables.rules)


PROFILE_LOG_QUALITY_SQL = """
SELECT sessiontimestamp::DATE AS event_date, count(*) AS row_count,
       count(*) - count(DISTINCT (userid, appname, logid, event, itemid, realtimeplaying, sessiontimestamp, millis))
           AS repeated_rows,
       count(*) - count(userid) AS null_user_rows,
       count(userid) FILTER (userid NOT IN (SELECT userid FROM lake_users)) AS unregistered_rows,
       count(*) FILTER (event IS NULL OR event NOT IN (SELECT event FROM event_services)) AS unknown_event_rows,
       count(*) FILTER (realtimeplaying < 0) AS negative_play_rows,
       count(userid) FILTER (sessiontimestamp IS NOT NULL AND in_second > 1) AS tied_rows
FROM (SELECT *, count(*) OVER (PARTITION BY userid, sessiontimestamp) AS in_second FROM lake_log)
GROUP BY 1
"""


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records in each raw log file that are malformed, missing a timestamp, late or future-dated."""
    return quality.delivery_lateness(Tables(spark, folder).log_lines)


def playtime_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile measured session duration with device-reported play time, per device type and service."""
    tables = Tables(spark, folder)
    return quality.playtime_reconciliation(tables.log, tables.users)


PLAYTIME_RECONCILIATION_SQL = f"""
WITH steps AS (
    SELECT userid, lag(event) OVER w || '>' || event AS step, realtimeplaying AS reported,
           epoch(sessiontimestamp) - epoch(lag(sessiontimestamp) OVER w) AS measured
    FROM lake_log WHERE userid IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
), kinds(step, service) AS (
    VALUES ('PlayVOD>StopVOD', 'VOD'), ('StartVOD>StopVOD', 'VOD'), ('StartChannel>StopChannel', 'IPTV'),
           ('StartTimeshift>StopTimeshift', 'Timeshift')
)
SELECT device_type, service, count(*) AS session_count, sum(measured) AS measured_sec, sum(reported) AS reported_sec,
       count(*) FILTER (reported = 0 AND measured > 5) AS unreported_sessions,
       count(*) FILTER (reported <> 0 AND abs(reported - measured) > 5) AS misreported_sessions,
       count(*) FILTER (measured > 86400) AS overlong_sessions,
       coalesce(sum(measured) FILTER (measured > 86400), 0) AS overlong_sec
FROM steps JOIN kinds USING (step) LEFT JOIN (SELECT DISTINCT userid, device_type FROM lake_users) USING (userid)
WHERE measured IS NOT NULL GROUP BY ALL
"""


def drm_failure_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily failure rate of DRM key requests per device type and flag spikes."""
    tables = Tables(spark, folder)
    return faults.drm_failure_spikes(tables.log, tables.users)


DRM_FAILURE_SPIKES_SQL = """
WITH daily AS (
    SELECT sessiontimestamp::DATE AS event_date, device_type, count(*) AS request_count,
           count(*) FILTER (event = 'GetDRMKeyFailed') AS failure_count
    FROM lake_log LEFT JOIN (SELECT DISTINCT userid, device_type FROM lake_users) USING (userid)
    WHERE event IN ('GetDRMKeySuccessful', 'GetDRMKeyFailed') AND sessiontimestamp IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, d.failure_count / d.request_count AS failure_rate,
       sum(b.failure_count) / sum(b.request_count) AS baseline_rate,
       coalesce(d.failure_count >= 5
                AND d.failure_count * sum(b.request_count) > 3 * sum(b.failure_count) * d.request_count,
                false) AS spike
FROM daily d LEFT JOIN daily b
  ON b.device_type IS NOT DISTINCT FROM d.device_type AND d.event_date - b.event_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
"""


def firmware_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed starts and unparseable values per firmware version."""
    return faults.firmware_fault_rates(Tables(spark, folder).log_lines)
