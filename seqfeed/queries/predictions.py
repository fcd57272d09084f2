"""Queries on the prediction logs of earlier scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from seqfeed.analysis import predictions
from seqfeed.queries.inputs import stored_rows
from seqfeed.sources.tables import read_table

TARGETS_CTE = """logged AS (
    SELECT DISTINCT *, coalesce(top_ids[1] = label_id, false)::INT AS hit,
           coalesce(label_id IS NOT NULL AND isfinite(label_logprob), false) AS usable
    FROM scored_tokens),
targets AS (SELECT * FROM logged WHERE usable)"""


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing rows, changed predictions and drift between a model and its registered copy."""
    return predictions.compare_predictions(_read_scored_tokens(spark, data_dir))


COMPARE_PREDICTIONS_SQL = """
WITH a AS (SELECT DISTINCT * FROM scored_tokens WHERE scorer = 'direct'),
b AS (SELECT DISTINCT * FROM scored_tokens WHERE scorer = 'registered'),
pairs AS (
    SELECT sample_id, token_pos, a.scorer AS first, b.scorer AS second,
           a.top_ids IS DISTINCT FROM b.top_ids AS changed,
           IF(isfinite(a.label_logprob) AND isfinite(b.label_logprob),
              abs(a.label_logprob - b.label_logprob), NULL) AS gap
    FROM a FULL JOIN b USING (sample_id, token_pos))
SELECT sample_id, token_pos,
       CASE WHEN second IS NULL THEN 'only_direct' WHEN first IS NULL THEN 'only_registered'
            WHEN changed THEN 'top_changed' WHEN gap IS NULL THEN 'unscored'
            WHEN gap > 1e-4 THEN 'drift' ELSE 'same' END AS status, gap
FROM pairs
"""


def mlm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, perplexity and accuracy over masked positions for each scoring run."""
    return predictions.mlm_metrics(_read_scored_tokens(spark, data_dir))


MLM_METRICS_SQL = f"""
WITH {TARGETS_CTE}
SELECT scorer, count(DISTINCT sample_id) FILTER (usable) AS n_samples,
       count(*) FILTER (usable) AS n_targets, count(*) FILTER (NOT usable) AS n_skipped,
       avg(-label_logprob) FILTER (usable) AS loss, exp(loss) AS perplexity,
       avg(hit) FILTER (usable) AS accuracy,
       avg(coalesce(list_contains(top_ids, label_id), false)::INT) FILTER (usable) AS top5_accuracy
FROM logged GROUP BY scorer
"""


def gene_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, recall and the most frequent misclassification for each gene."""
    dictionary_df = read_table(spark, data_dir, "token_dictionary")
    return predictions.gene_metrics(_read_scored_tokens(spark, data_dir), dictionary_df)


GENE_METRICS_SQL = f"""
WITH {TARGETS_CTE},
direct AS (SELECT *, top_ids[1] AS guess FROM targets WHERE scorer = 'direct'),
genes AS (
    SELECT label_id, count(*) AS n_targets, avg(-label_logprob) AS loss, avg(hit) AS recall
    FROM direct GROUP BY label_id),
guesses AS (SELECT guess AS label_id, count(*) AS n_predicted FROM direct GROUP BY guess),
mistakes AS (
    SELECT label_id, guess, count(*) AS n FROM direct WHERE guess != label_id GROUP BY ALL),
commonest AS (
    SELECT * FROM mistakes
    QUALIFY row_number() OVER (PARTITION BY label_id ORDER BY n DESC, guess) = 1)
SELECT label_id, token, n_targets, loss, recall, coalesce(n_predicted, 0) AS n_predicted,
       guess AS confused_with, coalesce(n, 0) AS n_confused
FROM genes LEFT JOIN guesses USING (label_id) LEFT JOIN commonest USING (label_id)
LEFT JOIN token_dictionary ON token_id = label_id
"""


def position_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy by position decile, from most to least expressed genes."""
    return predictions.position_metrics(
        _read_scored_tokens(spark, data_dir), stored_rows(spark, data_dir)
    )


POSITION_METRICS_SQL = f"""
WITH {TARGETS_CTE}
SELECT scorer, (10 * token_pos::BIGINT // len(input_ids))::INT AS decile, count(*) AS n_targets,
       avg(-label_logprob) AS loss, avg(hit) AS accuracy
FROM targets JOIN shard_rows USING (sample_id)
WHERE token_pos >= 0 AND token_pos < len(input_ids) GROUP BY scorer, decile
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean top-1 confidence with accuracy in each confidence bin."""
    return predictions.prediction_calibration(_read_scored_tokens(spark, data_dir))


PREDICTION_CALIBRATION_SQL = f"""
WITH {TARGETS_CTE}
SELECT scorer, least(9, floor(10 * exp(top_logprobs[1])))::INT AS band, count(*) AS n_targets,
       avg(exp(top_logprobs[1])) AS mean_confidence, avg(hit) AS accuracy,
       count(*) / sum(count(*)) OVER (PARTITION BY scorer) AS target_share
FROM logged WHERE label_id IS NOT NULL AND isfinite(top_logprobs[1]) GROUP BY scorer, band
"""


def hardest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-loss cells for each scoring run, with their shard locations."""
    return predictions.hardest_samples(
        _read_scored_tokens(spark, data_dir), stored_rows(spark, data_dir)
    )


HARDEST_SAMPLES_SQL = f"""
WITH {TARGETS_CTE},
samples AS (
    SELECT scorer, sample_id, count(*) AS n_targets, avg(-label_logprob) AS loss,
           first(token_pos ORDER BY label_logprob, token_pos) AS worst_pos
    FROM targets GROUP BY scorer, sample_id)
SELECT samples.*, shard, shard_row FROM samples LEFT JOIN shard_rows USING (sample_id)
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY loss DESC, sample_id) <= 20
"""


def bootstrap_loss_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the loss difference between the new and old models."""
    return predictions.bootstrap_loss_gap(_read_scored_tokens(spark, data_dir))


def _read_scored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_tokens")
