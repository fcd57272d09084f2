"""Near-duplicate detection with 64-bit SimHash fingerprints, matched through anchor points."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from xxhash import xxh64_intdigest

from seqfeed.llm import arrays
from seqfeed.llm.arrays import Batches
from seqfeed.llm.components import connected_components
from seqfeed.llm.corpus import repartition_if_small, select_document_texts
from seqfeed.llm.covering import select_lowest_cost_codes, find_spanning_edges
from seqfeed.operators.joins import fits_broadcast, skew_safe_join
from seqfeed.session import materialize, ship_package

_HASH_SEED = 42
_CHUNK_BYTES = 1 << 21
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and the ``component_id`` of its cluster.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    Each cluster is a connected component, identified by its smallest ``doc_id``.

    Null and empty texts have fingerprint 0 and so form one cluster. Rows with a null ``doc_id`` are
    dropped, duplicate rows count once, and other columns are ignored.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    # Deduplicate fingerprints before they are replicated or compared.
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    codes = select_lowest_cost_codes(distinct_fingerprints.count(), max_distance)
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, codes
    )
    for endpoint in ("a", "b"):
        first_doc_ids = distinct_fingerprints.selectExpr(
            f"fingerprint AS {endpoint}", f"first AS first_{endpoint}"
        )
        edges = edges.join(first_doc_ids, endpoint).drop(endpoint)
    components = materialize(
        distinct_fingerprints.join(
            connected_components(edges), expr("first = node"), "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, first) AS root")
    )
    return skew_safe_join(
        doc_fingerprints,
        components,
        "fingerprint",
        "xxhash64(doc_id)",
        fits_broadcast(components),
    ).selectExpr("doc_id", "fingerprint", "coalesce(root, doc_id) AS component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``doc_id`` with its SimHash, as a signed 64-bit ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0.
    Shingles are ASCII-lowercased words joined by single spaces. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    ship_package(docs.sparkSession)
    return repartition_if_small(select_document_texts(docs)).mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def _compute_fingerprints(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunk_batches(batches, "text", _CHUNK_BYTES):
        hashes, n_shingles = _hash_shingles(batch["text"], shingle_words)
        # A 256-bin histogram per document and byte is far cheaper than counting individual bits.
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, n_shingles)
        bit_counts = np.hstack(
            [
                np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
        )
        bits = np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little")
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8")}
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the number of shingles per text."""
    words, bounds = arrays.split_words(pc.ascii_lower(texts))
    joined, byte_offsets = arrays.join_words(words)
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = arrays.ranges(bounds[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    byte_ranges = zip(
        memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
    )
    hashes = (
        xxh64_intdigest(joined[start:stop], _HASH_SEED) for start, stop in byte_ranges
    )
    return np.fromiter(hashes, "<u8", len(starts)), n_shingles
