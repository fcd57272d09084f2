from pathlib import Path
from unittest.mock import Mock

import pytest

from seqfeed.session import (
    materialize,
    session_options,
    shared_folder,
    materialize_to_parquet,
    work_folder,
)


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(work_folder(spark, "feed")).parent == Path(checkpoint_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_materialize_to_parquet_writes_to_checkpoint_dir(spark):
    materialized_df = materialize_to_parquet(
        spark.range(100, numPartitions=1), "numbers"
    )
    (file,) = materialized_df.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert materialized_df.count() == 100


def test_session_options_are_restored_after_exception(spark):
    options = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_options = {name: spark.conf.get(name, None) for name in options}
    with pytest.raises(InterruptedError), session_options(spark, options):
        assert {name: spark.conf.get(name) for name in options} == options
        raise InterruptedError
    assert {name: spark.conf.get(name, None) for name in options} == original_options
