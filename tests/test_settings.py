from pathlib import Path

import pytest

from seqfeed.settings import SHARDED_TRIAL, Settings, load_settings

FILES = {
    "settings.toml": 'seed = 7\nmax_duration = "3ep"\n[optimizer]\nlr = 0.1\neps = 1e-8\n',
    "settings.json": '{"seed": 7, "max_duration": "3ep", "optimizer": {"lr": 0.1, "eps": 1e-8}}',
    "settings.yaml": "seed: 7\nmax_duration: 3ep\noptimizer:\n  lr: 0.1\n  eps: 1e-8\n",
}


@pytest.mark.parametrize("name", FILES)
def test_precedence_is_overrides_then_file_then_defaults(tmp_path, name):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(FILES[name])
    overrides = ["optimizer.lr=2e-3", "eval_interval=none", "checkpoints.sharded=true"]
    settings = load_settings(str(tmp_path / name), overrides)
    assert (settings.seed, settings.max_duration, settings.eval_interval) == (
        7,
        "3ep",
        None,
    )
    assert (settings.optimizer.lr, settings.optimizer.eps) == (2e-3, 1e-8)
    assert settings.checkpoints.sharded is True
    assert settings.feed == Settings().feed


def test_overrides_preserve_other_preset_values():
    settings = load_settings(None, ["optimizer.lr=1", "paths.input=a=b"], SHARDED_TRIAL)
    assert (settings.optimizer.name, settings.optimizer.lr) == ("adamw", 1.0)
    assert settings.paths.input == "a=b"


@pytest.mark.parametrize(
    ("override", "message"),
    [
        ("optimizer.name=sgd", "Unknown optimizer"),
        ("scheduler.name=polynomial", "Unknown scheduler"),
        ("scheduler.t_warmup=6%", "Malformed duration"),
        ("max_duration=10 epochs", "Malformed duration"),
        ("feed.world=8", "Unknown setting feed.world"),
        ("feed=8", "is a section"),
        ("seed=1.5", "must be of type int"),
        ("checkpoints.sharded=maybe", "must be of type bool"),
        ("seed", "key=value"),
    ],
)
def test_rejects_invalid_override(override, message):
    with pytest.raises(ValueError, match=message):
        load_settings(None, [override])


def test_example_config_matches_defaults():
    example = load_settings(
        str(Path(__file__).parents[1] / "examples" / "pretrain.toml")
    )
    assert example == Settings(paths=example.paths)
