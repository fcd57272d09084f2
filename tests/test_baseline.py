import numpy as np
import pytest

from seqfeed.model.baseline import Baseline
from seqfeed.queries.inputs import stored_rows, vocabulary
from tests.odd_tables import VOCAB
from tests.support import group_rows, collect_rows, create_table_df


@pytest.mark.parametrize("split", ["train", "none"])
def test_predicted_distribution_is_independent_of_label(
    spark, odd_dir, tmp_path, split
):
    masked_ids = [VOCAB.mask_id, 4, VOCAB.size - 1, VOCAB.pad_id, *[VOCAB.mask_id] * 5]
    requests = [
        {
            "request_id": label,
            "input_ids": masked_ids,
            "labels": [label] * len(masked_ids),
        }
        for label in range(VOCAB.size)
    ]
    baseline = Baseline.fit(stored_rows(spark, odd_dir, split), VOCAB)
    predictions_df = baseline.predict(
        create_table_df(spark, "score_requests", requests, tmp_path / "requests")
    )
    for position_rows in group_rows(collect_rows(predictions_df), "token_pos").values():
        logprobs = {row["label_id"]: row["label_logprob"] for row in position_rows}
        ((top_id, top_logprob),) = {
            (row["predicted_id"], row["top_logprob"]) for row in position_rows
        }
        assert np.exp(list(logprobs.values())).sum() == pytest.approx(1)
        assert top_logprob == logprobs[top_id] == max(logprobs.values())
