"""Queries on user journeys and event sequences."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import journeys, playbacks, visits, walks
from viewtrail.queries.behavior import CLASSIFY_SERVICE_SQL, EVENT_ORDER_SQL
from viewtrail.sources.tables import Tables

ATTRIBUTABLE_SQL = f"""
SELECT * FROM ({CLASSIFY_SERVICE_SQL}) WHERE userid IS NOT NULL AND sessiontimestamp IS NOT NULL
"""


def viewing_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps of more than 30 minutes."""
    tables = Tables(spark, folder)
    return visits.viewing_visits(tables.log, tables.rules)


VIEWING_VISITS_SQL = f"""
WITH gaps AS (
    SELECT *, row_number() OVER w AS n, epoch(sessiontimestamp) - epoch(lag(sessiontimestamp) OVER w) AS gap
    FROM ({ATTRIBUTABLE_SQL}) WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY userid ORDER BY n) AS visit_no
    FROM gaps
)
SELECT userid, visit_no, min(sessiontimestamp) AS start_ts, max(sessiontimestamp) AS end_ts,
       first(event ORDER BY n) AS entry_event, last(event ORDER BY n) AS exit_event, count(*) AS event_count,
       sum(realtimeplaying) AS play_sec, first(service ORDER BY service_rows DESC, service) AS main_service
FROM (SELECT *, count(*) OVER (PARTITION BY userid, visit_no, service) AS service_rows FROM numbered)
GROUP BY ALL
"""


def ordered_vod_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily VOD funnel, counting only steps that occur in order."""
    return journeys.ordered_vod_funnel(Tables(spark, folder).log)


ORDERED_VOD_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT *, row_number() OVER w AS n, count(*) FILTER (event = 'EnterVOD') OVER w AS attempt
    FROM (SELECT DISTINCT * FROM ({ATTRIBUTABLE_SQL}))
    WHERE event IN ('EnterVOD', 'StartVOD', 'PlayVOD', 'StopVOD')
    WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
), stories AS (
    SELECT min(sessiontimestamp)::DATE AS enter_date, string_agg(event ORDER BY n) AS story
    FROM steps WHERE attempt > 0 GROUP BY userid, attempt
)
SELECT enter_date, count(*) AS attempts, count(*) FILTER (story LIKE '%Start%') AS started,
       count(*) FILTER (story LIKE '%Start%Play%') AS played,
       count(*) FILTER (story LIKE '%Start%Play%Stop%') AS stopped, stopped / attempts AS completion
FROM stories GROUP BY enter_date
"""


def search_to_play(spark: SparkSession, folder: str) -> DataFrame:
    """Match each catalogue search to the first title the user played within ten minutes, if any."""
    return journeys.search_to_play(Tables(spark, folder).log)


SEARCH_TO_PLAY_SQL = f"""
SELECT s.userid, search_ts, p.sessiontimestamp AS play_ts, p.itemid,
       date_diff('second', search_ts, play_ts) AS wait_sec
FROM (SELECT DISTINCT userid, sessiontimestamp AS search_ts FROM ({ATTRIBUTABLE_SQL}) WHERE event = 'SearchVOD') s
LEFT JOIN (SELECT * FROM lake_log WHERE event = 'PlayVOD') p
  ON p.userid = s.userid AND p.sessiontimestamp BETWEEN search_ts AND search_ts + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY s.userid, search_ts ORDER BY play_ts, p.itemid NULLS LAST) = 1
"""


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, probability and median time gap of each transition between consecutive user events."""
    return journeys.event_transitions(Tables(spark, folder).log)


EVENT_STEPS_SQL = f"""
SELECT userid, event, lead(event) OVER w AS next_event,
       epoch(lead(sessiontimestamp) OVER w) - epoch(sessiontimestamp) AS gap
FROM ({ATTRIBUTABLE_SQL}) WHERE event IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY {EVENT_ORDER_SQL})
"""

EVENT_TRANSITIONS_SQL = f"""
SELECT event, next_event, count(*) AS transition_count, count(DISTINCT userid) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event) AS probability, median(gap) AS median_gap_sec
FROM ({EVENT_STEPS_SQL}) WHERE next_event IS NOT NULL GROUP BY event, next_event
"""


def vod_playbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct VOD playbacks across pauses, with measured and reported play time."""
    return playbacks.vod_playbacks(Tables(spark, folder).log)


VOD_PLAYBACKS_SQL = f"""
WITH steps AS (
    SELECT *, count(*) FILTER (event = 'StopVOD') OVER w - (event = 'StopVOD')::INT AS piece,
           lead(event) OVER w AS next_event, epoch(lead(sessiontimestamp) OVER w) - epoch(sessiontimestamp) AS gap
    FROM (SELECT DISTINCT * FROM ({ATTRIBUTABLE_SQL}))
    WHERE event IN ('PlayVOD', 'PauseVOD', 'StopVOD') AND itemid IS NOT NULL
    WINDOW w AS (PARTITION BY userid, itemid ORDER BY {EVENT_ORDER_SQL})
)
SELECT userid, itemid, row_number() OVER (PARTITION BY userid, itemid ORDER BY piece) AS playback_no,
       min(sessiontimestamp) FILTER (event = 'PlayVOD') AS start_ts,
       min(sessiontimestamp) FILTER (event = 'StopVOD') AS end_ts,
       count(*) FILTER (event = 'PauseVOD') AS pause_count,
       coalesce(sum(gap) FILTER (event = 'PlayVOD' AND next_event IN ('PauseVOD', 'StopVOD')), 0) AS played_sec,
       min(realtimeplaying) FILTER (event = 'StopVOD') AS reported_sec
FROM steps GROUP BY userid, itemid, piece HAVING start_ts IS NOT NULL
"""


def title_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute playback and viewer counts, median and total play time, and bounce rate per VOD title."""
    return playbacks.title_scorecard(vod_playbacks(spark, folder))


TITLE_SCORECARD_SQL = f"""
SELECT itemid, count(*) AS playback_count, count(*) - count(end_ts) AS unfinished_count, sum(played_sec) AS played_sec,
       avg((played_sec < 120)::INT) FILTER (end_ts IS NOT NULL) AS bounce_rate, count(DISTINCT userid) AS user_count,
       median(played_sec) FILTER (end_ts IS NOT NULL) AS median_sec
FROM ({VOD_PLAYBACKS_SQL}) GROUP BY itemid
"""


def binge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more VOD playbacks with gaps of at most 15 minutes."""
    return playbacks.binge_runs(vod_playbacks(spark, folder))


BINGE_RUNS_SQL = f"""
WITH watched AS (
    SELECT * REPLACE (coalesce(end_ts, start_ts + to_seconds(played_sec)) AS end_ts) FROM ({VOD_PLAYBACKS_SQL})
), openers AS (
    SELECT DISTINCT userid, start_ts FROM watched w ANTI JOIN watched e
      ON e.userid = w.userid AND e.start_ts < w.start_ts AND w.start_ts <= e.end_ts + INTERVAL 900 SECOND
)
SELECT w.userid, o.start_ts, max(end_ts) AS end_ts, count(*) AS playback_count, sum(played_sec) AS played_sec
FROM watched w ASOF JOIN openers o ON o.userid = w.userid AND w.start_ts >= o.start_ts
GROUP BY ALL HAVING count(*) >= 3
"""


def current_favorites(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's current favourites by replaying add and remove events."""
    return journeys.current_favorites(Tables(spark, folder).log)


CURRENT_FAVORITES_SQL = f"""
WITH edits AS (
    SELECT *, row_number() OVER (PARTITION BY userid, itemid ORDER BY {EVENT_ORDER_SQL}) AS n
    FROM ({ATTRIBUTABLE_SQL}) WHERE event IN ('InsertFavorite', 'RemoveFavorite') AND itemid IS NOT NULL
), favorites AS (
    SELECT userid, itemid, min(sessiontimestamp) AS added_ts FROM edits e
    WHERE NOT EXISTS (
        FROM edits r WHERE r.userid = e.userid AND r.itemid = e.itemid AND r.event = 'RemoveFavorite' AND r.n >= e.n
    )
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM lake_log p
    WHERE p.userid = f.userid AND p.itemid = f.itemid AND event = 'PlayVOD' AND sessiontimestamp >= added_ts
) AS played_since
FROM favorites f
"""


def play_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of reaching VOD playback from each event before the visit ends."""
    return walks.play_probability(Tables(spark, folder).log)
