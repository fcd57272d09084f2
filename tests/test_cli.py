"""End-to-end CLI tests that chain commands, each reading the output of an earlier one."""

import pytest

from seqfeed.cli import main
from seqfeed.plans.annotate import read_annotations
from seqfeed.plans.feed import read_feed
from seqfeed.plans.history import read_history
from seqfeed.sources.arrow_dataset import write_arrow_dataset
from seqfeed.sources.tables import read_table
from seqfeed.sources.versions import VersionedFolder
from seqfeed.streaming.files import read_output
from tests import odd_tables
from tests.support import group_rows, is_valid

SETTINGS = """
max_duration = "2ep"
eval_interval = "2ep"
[paths]
input = "{folder}/shards"
dictionary = "{tables}/token_dictionary.parquet"
registry = "{folder}/registry"
[feed]
world_size = 3
train_batch_size = 100
[model]
width = 8
layers = 1
feed_forward = 8
[checkpoints]
interval = "1ep"
keep = -1
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("project")


@pytest.fixture(scope="module")
def run(spark, odd_dir, folder):
    """Prepare a corpus that has no ``sample_id`` column and return a CLI runner for it."""
    settings_path = folder / "settings.toml"
    settings_path.write_text(SETTINGS.format(folder=folder, tables=odd_dir))

    def run_command(command, output, *overrides):
        main(
            [command, str(settings_path), f"paths.output={folder}/{output}", *overrides]
        )
        return f"{folder}/{output}"

    cells_df = read_table(spark, odd_dir, "cells")
    write_arrow_dataset(
        cells_df, f"{folder}/download", "sample_id", keep_order_column=False
    )
    run_command("prepare", "shards", f"paths.input={folder}/download", "seed=1")
    return run_command


def saved_model_overrides(data_dir):
    return f"paths.weights={data_dir}/full_weights.parquet", "model.checkpoint_name=ep5"


def test_feed_reads_prepared_shards(spark, odd, run):
    feed_df = read_feed(spark, run("feed", "feed")).filter("epoch = 1")
    assert feed_df.count() == sum(map(is_valid, odd["cells"]))


def test_sharded_training_saves_one_shard_per_rank_for_inference(spark, folder, run):
    train_dir = run("pretrain-sharded", "sharded")
    checkpoints = (folder / "sharded" / "checkpoints").iterdir()
    assert [len(list(version.glob("*.parquet"))) for version in checkpoints] == [3, 3]
    scores_dir = run(
        "infer-sharded", "sharded-scores", f"paths.weights={train_dir}/model"
    )
    assert spark.read.parquet(f"{scores_dir}/scores").filter("loss > 0").count() > 0
    with pytest.raises(FileExistsError):
        run("pretrain-sharded", "sharded")


def test_continued_training_checkpoint_can_be_evaluated(spark, odd_dir, run):
    overrides = f"paths.input={odd_dir}/score_requests.parquet", *saved_model_overrides(
        odd_dir
    )
    train_dir = run("continue", "continued", *overrides, "max_duration=1ba")
    eval_dir = run(
        "evaluate", "continued-measures", f"paths.weights={train_dir}/checkpoints"
    )
    assert spark.read.parquet(f"{eval_dir}/scores").first().checkpoint_name == "ba1"


def test_scoring_requires_only_a_registered_model(spark, odd, odd_dir, folder, run):
    input_arg = f"paths.input={odd_dir}/cells.parquet"
    model_arg = "model.registered_name=stable"
    run("infer", "stable-scores", model_arg, *saved_model_overrides(odd_dir))
    scores_dir = run(
        "score",
        "corpus-scores",
        input_arg,
        model_arg,
        "paths.dictionary=none",
        "seed=3",
    )
    assert read_annotations(spark, scores_dir).count() == len(odd["cells"])
    expected = {
        "model_name": "stable",
        "model_version": 1,
        "seed": 3,
        "mlm_probability": 0.15,
    }
    assert VersionedFolder(spark, scores_dir).latest().details == expected
    assert len(list((folder / "registry" / "stable").iterdir())) == 1
    for invalid_args in (
        [model_arg, "model.registered_version=2"],
        ["model.registered_name=other"],
    ):
        with pytest.raises(LookupError):
            run("score", "no-scores", input_arg, *invalid_args)


def test_cells_are_embedded_or_quarantined(spark, odd, odd_dir, run):
    output_dir = run(
        "embed",
        "vectors",
        f"paths.input={odd_dir}/cells.parquet",
        *saved_model_overrides(odd_dir),
    )
    n_valid = sum(map(is_valid, odd["cells"]))
    assert read_annotations(spark, output_dir).count() == n_valid
    assert (
        read_annotations(spark, output_dir, "set_aside").count()
        == len(odd["cells"]) - n_valid
    )


def test_merge_log_deduplicates_by_run_and_step(spark, odd, odd_dir, run):
    history_dir = run("merge-log", "history", f"paths.input={odd_dir}/run_log.parquet")
    assert read_history(spark, history_dir).count() == len(
        group_rows(odd["run_log"], "run_id", "step")
    )


@pytest.mark.parametrize(
    ("command", "table", "result", "column"),
    [
        ("stream-cells", "cells", "counts", "verdict"),
        ("stream-shards", "shard_rows", "table", "masked_ids"),
        ("stream-requests", "score_requests", "table", "status"),
        ("stream-progress", "run_log", "table", "furthest_step"),
        ("stream-throughput", "run_log", "table", "window_start"),
        ("stream-metrics", "scored_tokens", "table", "perplexity"),
        ("stream-alerts", "scored_tokens", "table", "paired_at"),
    ],
)
def test_stream_command_processes_available_data_and_exits(
    spark, odd, odd_dir, run, tmp_path, command, table, result, column
):
    odd_tables.write(table, odd[table], tmp_path / "0.parquet")
    output_dir = run(
        command, command, f"paths.input={tmp_path}", *saved_model_overrides(odd_dir)
    )
    assert read_output(spark, output_dir, result).select(column).dropna().count() > 0


def test_query_prints_results_without_output_path(spark, odd_dir, capsys):
    main(["query", "read_vocab", f"paths.input={odd_dir}"])
    assert "vocab_size" in capsys.readouterr().out


def test_missing_path_error_includes_config_key(spark):
    with pytest.raises(SystemExit, match="paths.input"):
        main(["prepare"])


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "mask_rate_audit: Check, day by day" in capsys.readouterr().out
