"""Physical plans: column pruning, no Python in pure-SQL queries, bounded ranking."""

import contextlib
import io

from tagflow.plans import archive, people


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_counts_prune_columns_and_stay_in_jvm(spark, sf_dir):
    text = _explain(archive.hashtag_counts(spark, sf_dir))
    assert "ReadSchema: struct<partition:int,offset:bigint,hashtags:array<string>>" in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    # One exchange removes copies of a record, one groups by hashtag.
    assert text.count("Exchange (") == 2


def test_top_ranking_limits_before_shuffle(spark, sf_dir):
    # A global top-k becomes a distributed take-ordered; the window sees k rows.
    assert "TakeOrderedAndProject" in _explain(people.top_authors(spark, sf_dir))
    assert "WindowGroupLimit" in _explain(archive.top_hashtags(spark, sf_dir))


def test_snapshots_scan_the_archive_at_most_twice(spark, sf_dir):
    for query in (archive.count_snapshots, archive.partition_snapshots):
        text = _explain(query(spark, sf_dir))
        assert "NestedLoop" not in text and text.count("Scan parquet") <= 2
