"""Token dictionary validation and the vocabulary metadata used by masking and the model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

PAD_TOKEN = "<pad>"
MASK_TOKEN = "<mask>"

# The model has one matrix row per token, so a larger dictionary indicates invalid input.
MAX_VOCAB_SIZE = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Size and special token ids of a validated dictionary with contiguous ids ``0..size-1``."""

    size: int
    pad_id: int
    mask_id: int

    @property
    def n_genes(self) -> int:
        return self.size - 2

    @classmethod
    def of(cls, dictionary: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a ``(token, token_id)`` table; raise ``ValueError`` if invalid."""
        entries = dictionary.limit(MAX_VOCAB_SIZE + 1).toArrow()
        if entries.num_rows > MAX_VOCAB_SIZE:
            raise ValueError(f"The dictionary has over {MAX_VOCAB_SIZE} tokens")
        token_to_id = dict(
            zip(entries["token"].to_pylist(), entries["token_id"].to_pylist())
        )
        for special_token in (PAD_TOKEN, MASK_TOKEN):
            if special_token not in token_to_id:
                raise ValueError(f"The dictionary lacks {special_token}")
        if None in token_to_id or len(token_to_id) < entries.num_rows:
            raise ValueError("The dictionary has a null or repeated token")
        if set(token_to_id.values()) != set(range(len(token_to_id))):
            raise ValueError("The dictionary has a repeated id or a gap in its ids")
        return cls(len(token_to_id), token_to_id[PAD_TOKEN], token_to_id[MASK_TOKEN])


def describe_dictionary(dictionary: DataFrame) -> DataFrame:
    """Validate a dictionary and return one row of ``vocab_size, n_genes, pad_id, mask_id``."""
    Vocabulary.of(dictionary)
    return dictionary.selectExpr(
        "count(*) AS vocab_size",
        f"count_if(token NOT IN ('{PAD_TOKEN}', '{MASK_TOKEN}')) AS n_genes",
        f"max(token_id) FILTER (WHERE token = '{PAD_TOKEN}') AS pad_id",
        f"max(token_id) FILTER (WHERE token = '{MASK_TOKEN}') AS mask_id",
    )


def with_token_names(df: DataFrame, dictionary: DataFrame, id_column: str) -> DataFrame:
    """Left join the dictionary on ``id_column`` to add ``token``, which is null for unknown ids."""
    return df.join(
        dictionary.selectExpr(f"token_id AS {id_column}", "token"), id_column, "left"
    )
