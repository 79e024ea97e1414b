"""Features of snapshots that have the election region."""

from curul.plans import jobs


def test_rows_of_a_snapshot_are_not_brought_together_for_the_region(spark, sf001, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.features_with_region(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
