"""Jobs over the web addresses that a crawler fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import redirects
from tidemark.plans.common import raw

PAGE_REDIRECTS_SQL = """
WITH RECURSIVE seen AS (
    SELECT split_part(url, '#', 1) AS url, fetch_id,
           coalesce(nullif(split_part(redirect_to, '#', 1), ''), nullif(split_part(canonical, '#', 1), '')) AS target
    FROM page_fetches
), last AS (SELECT url, target FROM seen QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1),
links AS (SELECT url, target FROM last WHERE target <> url),
reached AS (SELECT url, target AS place FROM links UNION SELECT r.url, l.target FROM reached r JOIN links l ON r.place = l.url),
ends AS (SELECT url, place FROM reached WHERE place NOT IN (SELECT url FROM links)),
loops AS (SELECT r.url, min(r.place) AS place FROM reached r JOIN reached c ON c.url = r.place AND c.place = r.place GROUP BY r.url)
SELECT url, coalesce(e.place, l.place, url) AS final_url, l.place IS NOT NULL AS ends_in_loop
FROM last LEFT JOIN ends e USING (url) LEFT JOIN loops l USING (url)
"""


def page_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page that each fetched address finally stands for, so that a decision on it reaches its aliases."""
    return redirects.final_pages(redirects.targets(raw(spark, data_dir, "page_fetches")))
