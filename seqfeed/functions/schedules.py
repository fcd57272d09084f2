"""Column expressions for durations and learning-rate schedules in recorded run settings.

Recorded settings are free text, so malformed values yield null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, floor, try_multiply

from seqfeed.functions.scalars import extract_number
from seqfeed.model.schedule import COUNT_PATTERN, FRACTION_PATTERN, LINEAR_DECAY_STEPS


def duration_to_steps(
    duration: str, steps_per_epoch: str, total_steps: str = "NULL"
) -> Column:
    """Convert ``150ba`` (steps), ``10ep`` (epochs) or ``0.06dur`` (of ``total_steps``) to steps."""
    steps = extract_number(duration, rf"^({COUNT_PATTERN})ba\z")
    epochs = extract_number(duration, rf"^({COUNT_PATTERN})ep\z")
    fraction = extract_number(duration, rf"^({FRACTION_PATTERN})dur\z", "double")
    return coalesce(
        steps,
        try_multiply(epochs, steps_per_epoch),
        floor(fraction * expr(total_steps)),
    )


def schedule_factor(
    scheduler: str, step: str, warmup: str, total: str, alpha_f: str
) -> Column:
    """Return the scheduled learning rate at ``step`` as a fraction of the peak rate."""
    progress = f"least(1D, ({step} - {warmup}) / ({total} - {warmup}))"
    cosine = f"(1 + cos(pi() * {progress})) / 2"
    after_warmup = f"""CASE {scheduler}
        WHEN 'constant_with_warmup' THEN 1D
        WHEN 'cosine_with_warmup' THEN {alpha_f} + (1 - {alpha_f}) * {cosine}
        WHEN 'linear_decay_with_warmup' THEN 1 + ({alpha_f} - 1) * {progress}
    END"""
    return expr(f"""CASE
            WHEN {scheduler} = 'linear' THEN greatest(0D, 1 - {step} / {LINEAR_DECAY_STEPS})
            WHEN ({total} > {warmup}) IS NOT TRUE THEN NULL
            WHEN {step} >= {warmup} THEN {after_warmup}
            WHEN {after_warmup} IS NOT NULL THEN try_divide({step}, {warmup})
        END""")
