"""SentencePiece encoding with Gumbel top-k sampling, and decoding.

Training on several segmentations of a text makes a model robust to tokenisation (subword regularisation;
Kudo, ACL 2018). Sampling without replacement avoids duplicates across epochs, and the inclusion
probabilities provide importance weights for unbiased estimates (Kool, van Hoof and Welling, ICML 2019).

Each row is encoded independently with its own seed, so no shuffle is needed and samples are
deterministic regardless of partitioning or task retries.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm import arrays
from reelwise.llm.batches import sliced_udf
from reelwise.llm.piece_lattice import GumbelSearch, Lattice
from reelwise.llm.piece_vocabulary import PieceVocabulary

SAMPLES = 3
ALPHA = 0.5

# Texts in the same lattice share computation for common words. Sampling uses about 100x their size in memory.
TEXT_BYTES_PER_LATTICE = 2**19

_SAMPLE_TYPE = "struct<ids: array<int>, log_prob: double, perturbed: double, log_inclusion: double, lossless: boolean>"


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    k: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Add or replace `segmentations` with `k` distinct samples per full text, or all of them if fewer exist.

    A segmentation's weight is the product of its piece probabilities raised to `alpha`; 0 samples uniformly.
    Each sample has `ids`, `log_prob`, the `perturbed` score used for ordering, and `log_inclusion`, its
    log-probability of being in the top `k`. `lossless` is true if the ids decode to the original text,
    which fails only if normalisation changes the text or the model cannot represent a character.

    A null or empty text has a single empty segmentation. Sampling is seeded by `seed` and the row's
    nullable `key` column, so duplicate rows get identical samples. Empty input gives empty output.
    """
    if k < 1:
        raise ValueError("At least one segmentation must be sampled.")
    vocabulary = PieceVocabulary(model_file)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _sample(vocabulary, texts, seeds.to_numpy().view(np.uint64), k, alpha)

    sample_udf = sliced_udf(
        sample_batch, f"array<{_SAMPLE_TYPE}>", TEXT_BYTES_PER_LATTICE
    )
    return docs.withColumn(
        "segmentations", sample_udf("text", F.xxhash64(F.lit(seed), key))
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode a column of piece id arrays to text.

    Null arrays stay null. Control ids are skipped, null or out-of-range ids decode as the unknown
    piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = PieceVocabulary(model_file)
    return sliced_udf(lambda id_lists: vocabulary.decode(id_lists), "string")(ids)


def _sample(
    vocabulary: PieceVocabulary,
    texts: pa.Array,
    seeds: np.ndarray,
    k: int,
    alpha: float,
) -> pa.Array:
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [GumbelSearch(lattice, seed) for seed in seeds.tolist()]
    row_samples = [[] for _ in seeds]
    for rank in range(k):
        for search, samples, path in zip(
            searches, row_samples, lattice.draw_paths(arrays.random_bits(seeds, rank))
        ):
            if search.best_left > -np.inf:
                samples.append(search.emit(path, still_needed=k - rank))

    sample_offsets = arrays.lengths_to_offsets(list(map(len, row_samples)))
    rows = arrays.parent_indices(sample_offsets)
    paths, log_probs, perturbed = zip(
        *(sample for samples in row_samples for sample in samples)
    )
    ids = arrays.build_list_array(
        np.concatenate(paths), arrays.lengths_to_offsets(list(map(len, paths)))
    )
    thresholds = np.array([search.best_left for search in searches])
    samples = arrays.build_struct_array(
        ids=ids,
        log_prob=np.array(log_probs, np.float64),
        perturbed=np.array(perturbed),
        log_inclusion=_gumbel_log_survival(np.array(log_probs) - thresholds[rows]),
        lossless=pc.equal(vocabulary.decode(ids), texts.fill_null("").take(rows)),
    )
    return arrays.build_list_array(samples, sample_offsets)


def _gumbel_log_survival(location: np.ndarray) -> np.ndarray:
    """Compute the Gumbel log-survival, log(1 - exp(-exp(location))), approximated by `location` when very negative."""
    return np.where(
        location < -30, location, np.log(-np.expm1(-np.exp(location.clip(-30, 30))))
    )
