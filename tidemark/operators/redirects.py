"""Where web addresses lead, over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.sources.sinks import write_table

#: Addresses that more than one open path in this many has reached are looked up by broadcast.
CROWD = 1000


def page_address(url: str | Column) -> Column:
    """The address without its ``#`` part; null if nothing is left."""
    return F.nullif(F.substring_index(url, "#", 1), F.lit(""))


def targets(fetches: DataFrame) -> DataFrame:
    """``url, target``: where each address led when it was last fetched.

    A redirect counts before a canonical link. An address that leads nowhere,
    or to itself, has a null target.
    """
    led = F.coalesce(page_address("redirect_to"), page_address("canonical"))
    seen = fetches.select(F.substring_index("url", "#", 1).alias("url"), "fetch_id", led.alias("target"))
    last = seen.groupBy("url").agg(F.max(F.struct("fetch_id", "target"))["target"].alias("target"))
    return last.select("url", F.nullif("target", "url").alias("target"))


def final_pages(links: DataFrame) -> DataFrame:
    """The page at the end of each address's chain: ``url, final_url, ends_in_loop``.

    ``links`` has one row ``url, target`` an address. A chain that runs into a
    loop ends at the loop's smallest address.

    Every path is followed for twice as many steps in each pass, so a chain of
    n steps takes about log2(n) passes. ``least`` is the smallest address that
    a path has led to. Once a pass ends no path, brings none to fewer places and
    lowers no ``least``, the paths still open are inside loops, and what a
    place there has for ``least`` is the smallest address of its loop.
    """
    spark = links.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, session.work_path(spark, name))

    links = kept(links, "page-links")
    first = links.where("target IS NOT NULL").select("url", F.col("target").alias("at"), F.col("target").alias("least"))
    paths = kept(first.withColumn("ended", F.lit(False)).withColumn("lowered", F.lit(False)), "page-paths")
    before = None
    while True:
        going = paths.where("NOT ended")
        state = going.agg(F.count("*"), F.count_distinct("at"), F.count_if("lowered")).first()
        if state[0] == 0 or (before is not None and state[:2] == before[:2] and state[2] == 0):
            break
        before = state
        least = F.least("least", F.coalesce("next.least", "least"))
        further = _looked_up(going, paths, state[0]).select(
            "url", F.coalesce("next.at", "at").alias("at"), least.alias("least"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"), (least < F.col("least")).alias("lowered"),
        )
        paths = kept(paths.where("ended").union(further), "page-paths")

    loops = _looked_up(paths.where("NOT ended"), paths, state[0])
    ends = paths.where("ended").select("url", F.col("at").alias("final_url"), F.lit(False).alias("ends_in_loop")).union(
        loops.select("url", "next.least", F.lit(True))
    )
    still = links.where("target IS NULL").select("url", F.col("url").alias("final_url"), F.lit(False).alias("ends_in_loop"))
    return ends.union(still)


def _looked_up(going: DataFrame, paths: DataFrame, count: int) -> DataFrame:
    """``going`` with the path ``next`` that starts where each of its paths has got to, if any.

    Places that very many paths have reached are fewer than ``CROWD``, so what
    follows them is broadcast and no task holds all paths of one place.
    """
    crowds = going.groupBy(F.col("at").alias("url")).agg(F.count("*").alias("n"))
    crowds = F.broadcast(crowds.where(F.col("n") * CROWD > count).select("url"))
    steps = paths.select("url", F.struct("at", "least", "ended").alias("next"))
    place = F.col("going.at") == F.col("steps.url")

    def joined(rows: DataFrame, following: DataFrame) -> DataFrame:
        return rows.alias("going").join(following.alias("steps"), place, "left").select("going.*", "next")

    here = going["at"] == crowds["url"]
    crowded = joined(going.join(crowds, here, "left_semi"), F.broadcast(steps.join(crowds, "url", "left_semi")))
    return crowded.union(joined(going.join(crowds, here, "left_anti"), steps))
