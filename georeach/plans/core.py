"""The core jobs: region lookup, block table, per-user IP tables, studies and
the member email audience.

Every function takes a SparkSession and the folder of input tables and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audience, regions, studies
from ..session import work_dir
from ..sources import files
from ..sources.publish import new_run_id, publish_table, publish_tables, stage_table
from .common import DEFAULT_AREA, Inputs


def metro_zipcodes(spark: SparkSession, root: str, area: str = DEFAULT_AREA, out_dir: str | None = None, zip_csv: str | None = None) -> DataFrame:
    """Build a region's ZIP lookup, hand it off as CSV and reload it with zeros intact.

    The national list comes from the CSV at `zip_csv`, if given, else from its table.
    The national list is read as text only, filtered to PRIMARY and ACCEPTABLE
    places on the region's city list (exact text, city under its own state),
    ZIPs shorter than five characters are zero-padded, and duplicates removed.
    """
    inp = Inputs(spark, root)
    lookup = regions.metro_zipcodes(files.read_zip_source(spark, zip_csv) if zip_csv else files.as_text(inp.t.zip_source), inp.t.metro_cities, area)
    path = out_dir or work_dir(spark, "metro_zipcodes")
    files.export_csv(lookup, path)
    return files.load_metro_zipcodes(spark, path)


def ip_location(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the block table into the typed 14-column range table.

    Reads the blocks with a declared schema, writes the range table, audits
    the load per file and checks the stored row count against rows loaded.
    """
    raw = spark.read.schema(files.IP_BLOCKS_SCHEMA).parquet(os.path.join(root, "ip_blocks.parquet"))
    from ..operators.blocks import ip_location as build

    path = out_dir or work_dir(spark, "ip_location")
    build(raw).write.mode("errorifexists").parquet(path)
    table = spark.read.schema(files.ip_location_schema()).parquet(path)
    parsed = files.load_report(raw).agg(F.sum("rows_parsed")).first()[0] or 0
    stored = files.row_count(table).first()["rows"]
    if parsed != stored:  # rows with an invalid network are kept too
        raise RuntimeError(f"range table holds {stored} rows but the files have {parsed}")
    return table


def ip_location_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-file audit of the block load with an error limit of one."""
    raw = spark.read.schema(files.IP_BLOCKS_SCHEMA).parquet(os.path.join(root, "ip_blocks.parquet"))
    return files.load_report(raw)


def published(df: DataFrame, name: str) -> DataFrame:
    """Stage `df` completely, make it live as `name` (the table before it stays as `<name>_old`), and return it."""
    spark = df.sparkSession
    publish_table(spark, name, stage_table(df, name, new_run_id()))
    return spark.table(name)


def user_event_ip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the events per resolved user and IP, ranked per user (counts doubled)."""
    return published(Inputs(spark, root).user_event_ip_counts, "user_event_ip_counts")


def user_top_ip(spark: SparkSession, root: str) -> DataFrame:
    """Publish each user's busiest IP."""
    return published(Inputs(spark, root).user_top_ip, "user_top_ip")


def user_purchase_ip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the distinct successful purchases of identified users with address and account email."""
    return published(Inputs(spark, root).user_purchase_ip, "user_purchase_ip")


def refresh_user_ip_tables(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the three per-user IP tables, stage all, then publish all at one instant.

    The top-IP table is derived from the staged count table, so both come
    from the same run. Returns (table, rows) of the tables now live.
    """
    inp = Inputs(spark, root)
    run = run_id or new_run_id()
    counts_gen = stage_table(inp.user_event_ip_counts, "user_event_ip_counts", run)
    staged_counts = spark.table(counts_gen)
    top = staged_counts.where(F.col("num_events_rank") == 1).select("user_id", "ip", "ipv4", "num_events")
    gens = {
        "user_event_ip_counts": counts_gen,
        "user_top_ip": stage_table(top, "user_top_ip", run),
        "user_purchase_ip": stage_table(inp.user_purchase_ip, "user_purchase_ip", run),
    }
    publish_tables(spark, gens, "user_ip_tables")
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name in gens]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purchase_agreement(spark: SparkSession, root: str, published: bool = False) -> DataFrame:
    """One-row study: busiest IP against latest located purchase, by address and ZIP."""
    inp = Inputs(spark, root, published)
    return studies.purchase_agreement(inp.user_top_ip, inp.user_purchase_ip, inp.ip_location)


def signup_majority(spark: SparkSession, root: str, published: bool = False) -> DataFrame:
    """One-row study: users by share of events at their latest signup IP."""
    inp = Inputs(spark, root, published)
    counts = inp.user_event_ip_counts if published else inp.event_counts  # the study needs no ranks
    return studies.signup_majority(counts, inp.t.signups)


def member_emails(
    spark: SparkSession, root: str, area: str = DEFAULT_AREA, published: bool = False, published_locations: bool = False
) -> DataFrame:
    """Emails of current members located in the region by any purchase or busiest address.

    With `published=True` the busiest addresses and purchases come from the
    live tables of the last `refresh_user_ip_tables` run; with
    `published_locations=True` blocks and ZIPs come from those of `refresh_location_tables`.
    """
    inp = Inputs(spark, root, published, published_locations)
    return audience.contact_emails(inp.audience(area, "any"), inp.users)


def member_emails_purchase_first(
    spark: SparkSession, root: str, area: str = DEFAULT_AREA, published: bool = False
) -> DataFrame:
    """Emails of members judged by purchases, falling back to the busiest address."""
    inp = Inputs(spark, root, published)
    return audience.contact_emails(inp.audience(area, "purchase_first"), inp.users)
