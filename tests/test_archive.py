"""Archives of pages kept as files."""

from curul.sources import archive


def test_large_archives_are_read_in_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "FEW_TASKS", 2)
    folder = tmp_path / "pages" / "kind=profile"
    folder.mkdir(parents=True)
    for i in range(40):
        (folder / f"{i}.html").write_bytes(b"<p>made up for the test</p>")
    spark.range(40).withColumnRenamed("id", "page_id").write.parquet(str(tmp_path / "index"))
    found = archive.archived_pages(spark, str(tmp_path), "profile")
    assert found.rdd.getNumPartitions() == 2 and sorted(r.page_id for r in found.collect()) == list(range(40))
