"""Registry of named, versioned models callable from SQL and the DataFrame API."""

import re
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from seqfeed.model.architecture import Model
from seqfeed.sources.tables import read_with_schema
from seqfeed.sources.versions import VersionedFolder
from seqfeed.vocabulary import Vocabulary

_MODEL_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class RegisteredModel:
    """A registered model version and its token dictionary."""

    version: int
    model: Model
    vocab: Vocabulary
    dictionary: DataFrame
