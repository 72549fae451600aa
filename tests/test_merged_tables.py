"""Tables merged hour by hour, in any order and repeatedly, equal those built at once."""

import pytest
from pyspark.sql import functions as F

from tagflow.plans import tables
from tagflow.plans.archive import HOUR_MS
from tagflow.sources.tables import archive_records


@pytest.mark.parametrize("query", [tables.dedup_tweets, tables.latest_author_profiles,
                                   tables.hourly_incremental_totals])
def test_merging_hours_equals_one_run(spark, sf_dir, tmp_path, query):
    recs = archive_records(spark, sf_dir)
    hours = sorted(r.h for r in recs.select((F.floor(F.col("ts_ms") / HOUR_MS) * HOUR_MS).alias("h")).distinct()
                   .collect())
    assert len(hours) > 2
    folder = str(tmp_path / "table")
    later_first = [hours[1:], hours[:1], hours[1:2]]  # the last one is merged a second time
    for part in later_first:
        merged = query(spark, sf_dir, folder, part)
    whole = query(spark, sf_dir)
    assert merged.columns == whole.columns
    assert merged.count() == whole.count() > 0
    assert merged.exceptAll(whole).count() == 0
