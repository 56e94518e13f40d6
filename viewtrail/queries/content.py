"""Queries for the content catalogue: top charts, rankings and co-viewing."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import charts, coviewing, walks
from viewtrail.queries.journeys import ATTRIBUTABLE_SQL
from viewtrail.sources.tables import Tables

_TITLE_VIEWERS_SQL = """
SELECT DISTINCT userid, itemid FROM lake_log WHERE event = 'PlayVOD' AND userid IS NOT NULL AND itemid IS NOT NULL
"""


def weekly_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top ten items per service (VOD, IPTV, timeshift), with the previous week's rank."""
    tables = Tables(spark, folder)
    return charts.weekly_top_items(tables.log, tables.rules)


WEEKLY_TOP_ITEMS_SQL = f"""
WITH entries AS (
    SELECT date_trunc('week', sessiontimestamp)::DATE AS week_start, service, itemid,
           count(DISTINCT userid) AS user_count, sum(realtimeplaying) AS play_sec
    FROM ({ATTRIBUTABLE_SQL}) WHERE itemid IS NOT NULL AND service IN ('VOD', 'IPTV', 'Timeshift') GROUP BY ALL
), charts AS (
    SELECT week_start, service,
           row_number() OVER (PARTITION BY week_start, service ORDER BY user_count DESC, itemid)::INT AS place,
           itemid, user_count, play_sec
    FROM entries
)
SELECT c.*, p.place AS previous_place
FROM charts c LEFT JOIN charts p
  ON p.service = c.service AND p.itemid = c.itemid AND p.week_start = c.week_start - 7
WHERE c.place <= 10
"""


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar titles for each VOD title, by Jaccard similarity of their audiences."""
    return coviewing.similar_titles(coviewing.title_viewers(Tables(spark, folder).log))


SIMILAR_TITLES_SQL = f"""
WITH viewers AS (SELECT *, count(*) OVER (PARTITION BY itemid) AS audience FROM ({_TITLE_VIEWERS_SQL})),
shared AS (
    SELECT a.itemid, b.itemid AS similar_item, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM viewers a JOIN viewers b ON a.userid = b.userid AND a.itemid <> b.itemid
    GROUP BY a.itemid, b.itemid, a.audience, b.audience HAVING count(*) >= 2
)
SELECT itemid, row_number() OVER (PARTITION BY itemid ORDER BY jaccard DESC, similar_item)::INT AS place,
       similar_item, shared_users, jaccard
FROM shared QUALIFY place <= 10
"""


def title_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster VOD titles into connected components of the co-viewing graph, such as episodes of a series."""
    return coviewing.title_families(coviewing.title_viewers(Tables(spark, folder).log))


TITLE_FAMILIES_SQL = f"""
WITH RECURSIVE closest AS MATERIALIZED (SELECT itemid, similar_item FROM ({SIMILAR_TITLES_SQL}) WHERE place <= 3),
links AS MATERIALIZED (SELECT * FROM closest INTERSECT SELECT similar_item, itemid FROM closest),
reachable(itemid, relative) AS (
    SELECT itemid, itemid FROM ({_TITLE_VIEWERS_SQL})
    UNION
    SELECT r.itemid, l.similar_item FROM reachable r JOIN links l ON l.itemid = r.relative
)
SELECT itemid, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY itemid
"""


def frequent_title_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four VOD titles played by the same users."""
    return coviewing.frequent_title_sets(
        coviewing.title_viewers(Tables(spark, folder).log)
    )


FREQUENT_TITLE_SETS_SQL = f"""
WITH RECURSIVE viewers AS MATERIALIZED (
    SELECT *, count(DISTINCT userid) OVER () AS everyone FROM ({_TITLE_VIEWERS_SQL})
), played(userid, itemids, everyone) AS (
    SELECT userid, [itemid], everyone FROM viewers
    UNION ALL
    SELECT v.userid, list_append(p.itemids, v.itemid), v.everyone
    FROM played p JOIN viewers v ON v.userid = p.userid AND v.itemid > p.itemids[-1]
    WHERE len(p.itemids) < 4
    QUALIFY count(*) OVER (PARTITION BY p.itemids, v.itemid) >= greatest(3, v.everyone / 100)
)
SELECT itemids, len(itemids)::INT AS set_size, count(*) AS user_count, count(*) / everyone AS support
FROM played WHERE len(itemids) > 1 GROUP BY itemids, everyone
"""


def item_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels and titles by a random walk over viewers' item-to-item transitions."""
    return walks.item_rank(Tables(spark, folder).log)
