"""A count-based baseline for masked gene prediction, used to benchmark pretrained encoders.

Each cell's genes are ranked by expression, so position is a strong predictor of gene identity.
The model learns one distribution over the vocabulary per position bucket (0, 1-2, 3-6, ...).
Each is smoothed towards the overall gene frequencies in proportion to the number of distinct
genes in the bucket (Witten and Bell, 1991). An unmasked input id is then used as evidence:
masking leaves a target unchanged just as often as it replaces it with a random id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from seqfeed.functions.scalars import sql_to_columns
from seqfeed.functions.tokens import MAX_LENGTH, NO_LABEL
from seqfeed.operators.samples import filter_usable_samples
from seqfeed.session import materialize
from seqfeed.vocabulary import Vocabulary

_POSITION_BUCKETS = range(MAX_LENGTH.bit_length())
# The extra 0.5 avoids floating-point rounding errors in log2 at powers of two.
_POSITION_BUCKET_EXPR = "int(log2(token_pos + 1.5D))"


@dataclass(frozen=True)
class Baseline:
    """A fitted baseline. ``priors`` has one row per token id, with its probability per bucket."""

    priors: DataFrame
    vocab: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, vocab: Vocabulary) -> "Baseline":
        """Fit on the usable rows in one pass. A task emits at most one count per id and bucket."""
        counts = (
            filter_usable_samples(df, vocab)
            .selectExpr("posexplode(input_ids) AS (token_pos, token_id)")
            .groupBy("token_id", expr(f"{_POSITION_BUCKET_EXPR} AS band"))
            .count()
            .union(df.sparkSession.range(vocab.size).selectExpr("int(id)", "0", "0L"))
            .groupBy("token_id")
            .agg(
                *sql_to_columns(
                    *(
                        f"sum(IF(band = {b}, count, 0)) AS n{b}"
                        for b in _POSITION_BUCKETS
                    )
                )
            )
        )
        counts = materialize(counts)
        (bucket_stats,) = counts.selectExpr(
            *(f"struct(sum(n{b}), count_if(n{b} > 0) + 1)" for b in _POSITION_BUCKETS)
        ).collect()
        n_tokens = sum(total for total, _ in bucket_stats)
        unigram_prob = f"({' + '.join(f'n{b}' for b in _POSITION_BUCKETS)} + 1) / {n_tokens + vocab.size}"
        bucket_probs = ", ".join(
            f"(n{b} + {n_distinct} * overall) / {total + n_distinct}"
            for b, (total, n_distinct) in enumerate(bucket_stats)
        )
        priors = counts.selectExpr("*", f"{unigram_prob} AS overall")
        return cls(
            priors.selectExpr("token_id", f"array({bucket_probs}) AS shares"), vocab
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return the top prediction and the label's log-probability for each target position."""
        (top_ids,) = self.priors.selectExpr(
            *(
                f"min_by(token_id, struct(-shares[{b}], token_id))"
                for b in _POSITION_BUCKETS
            )
        ).collect()
        targets = (
            requests.selectExpr(
                "request_id",
                f"""inline(filter(
                    transform(labels, (label_id, token_pos) -> IF(label_id = {NO_LABEL}, NULL,
                        struct(token_pos, label_id, input_ids[token_pos] AS shown_id))),
                    target -> target IS NOT NULL))""",
            )
            .selectExpr("*", f"{_POSITION_BUCKET_EXPR} AS band")
            .selectExpr(
                "*", f"array({', '.join(map(str, top_ids))})[band] AS favourite_id"
            )
        )
        for role in ("label", "shown", "favourite"):
            # Safe to broadcast: one row per token id, and Vocabulary limits the number of ids.
            priors = broadcast(self.priors).toDF(f"{role}_id", f"{role}_shares")
            targets = targets.join(priors, f"{role}_id")

        uniform_prob = f"{1 / self.vocab.size!r}D"

        def posterior_sql(role: str) -> str:
            evidence = f"(int({role}_id = shown_id) + {uniform_prob}) / (shown_shares[band] + {uniform_prob})"
            return f"{role}_shares[band] * IF(shown_id = {self.vocab.mask_id}, 1, {evidence})"

        # Evidence only boosts the observed id, so the argmax is that id or the bucket's top id.
        return targets.selectExpr(
            "*",
            *(
                f"{posterior_sql(role)} AS {role}"
                for role in ("label", "shown", "favourite")
            ),
        ).selectExpr(
            "request_id",
            "token_pos",
            "label_id",
            "IF(shown > favourite, shown_id, favourite_id) AS predicted_id",
            "ln(greatest(shown, favourite)) AS top_logprob",
            "ln(label) AS label_logprob",
        )
