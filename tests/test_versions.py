import pytest

from seqfeed.sources.storage import Storage
from seqfeed.sources.versions import VersionedFolder, VersionedTable


def test_uncommitted_version_is_not_listed(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.publish(note="first"):
        pass
    with pytest.raises(InterruptedError), folder.publish(note="second") as version:
        spark.range(1).write.parquet(version.path)
        raise InterruptedError
    assert [(v.number, v.details) for v in folder.newest_first()] == [
        (1, {"note": "first"})
    ]


def test_retention_only_deletes_versions_published_by_same_instance(spark, tmp_path):
    earlier = VersionedFolder(spark, str(tmp_path))
    current = VersionedFolder(spark, str(tmp_path))
    for folder in (earlier, current, current, current):
        with folder.publish():
            pass
    current.keep_newest(-1)
    assert [version.number for version in current.newest_first()] == [4, 3, 2, 1]
    current.keep_newest(1)
    assert [version.number for version in current.newest_first()] == [4, 1]


def test_upserts_replace_whole_rows_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    def create_df(values):
        return spark.sql(
            f"SELECT int(key), string(value) FROM VALUES {values} AS t(key, value)"
        )

    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.write(create_df("(1, 'a'), (2, 'b'), (NULL, 'c')"), batch_id=0)
    table.write(create_df("(2, NULL), (NULL, 'd')"), batch_id=1)
    assert dict(table.read().collect()) == {1: "a", 2: None, None: "d"}

    table.compact()
    assert all("v00000003" in file for file in table.read().inputFiles())
    table.write(create_df("(1, 'offered again')"), batch_id=1)
    monkeypatch.setattr("seqfeed.sources.versions._MAX_LAYERS", 1)
    table.write(create_df("(3, 'e')"), batch_id=2)
    reopened = VersionedTable(spark, str(tmp_path))
    assert all("v00000005" in file for file in reopened.read().inputFiles())
    assert dict(reopened.read().collect()) == {1: "a", 2: None, 3: "e", None: "d"}


def test_opening_table_after_multiple_appends_reads_one_commit_marker(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    read_json = Storage.read_json
    calls = []
    for n_rows in range(6):
        table.write(spark.range(n_rows))
    monkeypatch.setattr(
        Storage, "read_json", lambda *args: calls.append(args) or read_json(*args)
    )
    assert VersionedTable(spark, str(tmp_path)).read().count() == 15
    assert len(calls) == 1
