import json

import pyarrow as pa
import pytest

from seqfeed.sources.arrow_dataset import read_arrow_dataset, write_arrow_dataset
from seqfeed.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows

ARRAYS = [None, [], [1, None], [65535], *([i] * (i % 7) for i in range(196))]
FEATURES = {
    "input_ids": {
        "feature": {"dtype": "uint16", "_type": "Value"},
        "_type": "Sequence",
    },
    "tissue": {"names": ["lung"], "_type": "ClassLabel"},
}


def save(
    dataset_dir, files, new_writer=pa.ipc.new_stream, legacy=False, features=FEATURES
):
    """Write a dataset as external tools do. ``files`` maps file names, in order, to their arrays."""
    dataset_dir.mkdir(exist_ok=True)
    for name, arrays in files.items():
        tissue = pa.array(["lung"] * len(arrays), pa.string()).dictionary_encode()
        ids = pa.array(arrays, pa.large_list(pa.uint16()))
        table = pa.table({"tissue": tissue, "input_ids": ids})
        options = pa.ipc.IpcWriteOptions(use_legacy_format=legacy, compression="zstd")
        with new_writer(
            str(dataset_dir / name), table.schema, options=options
        ) as writer:
            writer.write_table(table, max_chunksize=9)
    manifest = {"_data_files": [{"filename": name} for name in files]}
    (dataset_dir / "state.json").write_text(json.dumps(manifest))
    (dataset_dir / "dataset_info.json").write_text(json.dumps({"features": features}))
    return str(dataset_dir)


def build_numbered_rows(arrays):
    return [
        {"row_ordinal": ordinal, "input_ids": ids} for ordinal, ids in enumerate(arrays)
    ]


@pytest.mark.parametrize(
    ("new_writer", "legacy"),
    [(pa.ipc.new_stream, False), (pa.ipc.new_stream, True), (pa.ipc.new_file, False)],
)
def test_single_file_is_split_across_tasks(spark, tmp_path, new_writer, legacy):
    path = save(tmp_path / "my corpus", {"dataset.arrow": ARRAYS}, new_writer, legacy)
    df = read_arrow_dataset(spark, path, task_bytes=3000)
    rows = collect_rows(df.selectExpr("*", "spark_partition_id() AS task"))
    assert len({row.pop("task") for row in rows}) > 2
    assert_same_rows(rows, build_numbered_rows(ARRAYS))


def test_files_are_read_in_manifest_order(spark, tmp_path):
    path = save(
        tmp_path, {"z.arrow": ARRAYS[:50], "m.arrow": [], "a.arrow": ARRAYS[50:]}
    )
    assert_same_rows(
        collect_rows(read_arrow_dataset(spark, path)), build_numbered_rows(ARRAYS)
    )


def test_dataset_without_files_is_empty(spark, tmp_path):
    assert read_arrow_dataset(spark, save(tmp_path, {})).collect() == []


def test_write_round_trips_and_rejects_overwrite(spark, odd, odd_dir, tmp_path):
    cells_df = read_table(spark, odd_dir, "cells")
    write_arrow_dataset(cells_df, str(tmp_path), "sample_id", batch_rows=10)
    sorted_cells = sorted(odd["cells"], key=lambda cell: cell["sample_id"])
    expected = [
        {"row_ordinal": ordinal, **cell} for ordinal, cell in enumerate(sorted_cells)
    ]
    assert_same_rows(
        collect_rows(read_arrow_dataset(spark, str(tmp_path), cells_df.columns)),
        expected,
    )
    with pytest.raises(FileExistsError):
        write_arrow_dataset(cells_df, str(tmp_path), "sample_id")


def test_missing_data_file_raises(spark, tmp_path):
    save(tmp_path, {"a.arrow": ARRAYS})
    (tmp_path / "state.json").write_text(
        json.dumps({"_data_files": [{"filename": "b.arrow"}]})
    )
    with pytest.raises(FileNotFoundError, match="b.arrow"):
        read_arrow_dataset(spark, str(tmp_path))


def test_missing_input_ids_feature_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="input_ids"):
        read_arrow_dataset(spark, save(tmp_path, {"a.arrow": ARRAYS}, features={}))


def test_truncated_file_raises(spark, tmp_path):
    path = save(tmp_path, {"a.arrow": ARRAYS})
    # Truncate the file to simulate an incomplete download.
    (tmp_path / "a.arrow").write_bytes((tmp_path / "a.arrow").read_bytes()[:-30])
    with pytest.raises(Exception, match="ends inside a message"):
        read_arrow_dataset(spark, path)
