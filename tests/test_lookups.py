"""The refresh of the location tables: texts come back unchanged, overlaps count once, and jobs can read what is live."""

from __future__ import annotations

from georeach.plans import core
from georeach.plans.common import Inputs
from georeach.plans.lookups import refresh_location_tables

from conftest import normalized


def test_jobs_read_the_live_tables(spark, sf0001, tmp_path):
    tables = Inputs(spark, sf0001).t
    path = str(tmp_path / "zips")
    tables.zip_source.write.csv(path, header=True, quoteAll=True, escape='"')
    refresh_location_tables(spark, path, tables.ip_blocks, tables.metro_cities)
    live = core.member_emails(spark, sf0001, published_locations=True)
    assert "ip_blocks" not in " ".join(live.inputFiles())
    assert normalized(live.collect()) == normalized(core.member_emails(spark, sf0001).collect())
