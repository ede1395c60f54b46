"""Per-term log-odds for a binary label, smoothed with Dirichlet priors."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hoopmart.llm.tokens import hash_terms, terms
from hoopmart.llm.workers import map_batches, map_texts
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import Scratch
from hoopmart.operators.projection import passthrough

# MinHash multipliers. Each is odd, so it defines a permutation of the 64-bit integers.
MINHASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(bytes([seed])) | 1 for seed in range(8)], np.uint64
)
# Texts sharing this many MinHashes are near-duplicates; one common line rarely yields as many.
MIN_SHARED_HASHES = 3
# Terms above these log-odds get the prior's pseudo-count in negative texts, to avoid zero probability.
MIN_INFORMATIVE_LOG_ODDS = 0.05
# Weights are multiples of 1 / WEIGHT_SCALE, so their sums are exact in any order.
WEIGHT_SCALE = 2**24


@dataclass(frozen=True)
class MixturePrior:
    """A mixture of two Dirichlet priors on the class distribution of texts containing a term.

    Both are centred on the overall class distribution. Most terms are neutral, with a strong prior
    of `neutral_texts` pseudo-counts. A fraction `telling_share` is informative, with a weak prior
    of `telling_texts` pseudo-counts that the observed counts soon outweigh. Rare terms are thus
    shrunk towards zero without a hard frequency cutoff.
    """

    telling_share: float = 0.01
    telling_texts: float = 0.5
    neutral_texts: float = 10_000.0

    def __post_init__(self):
        if (
            not 0 < self.telling_share < 1
            or min(self.telling_texts, self.neutral_texts) <= 0
        ):
            raise ValueError(f"Invalid prior: {self}")

    def log_odds(self, positives: float, negatives: float, share: float) -> float:
        """Return the log-odds averaged over both priors, weighted by posterior probability."""
        log_weights = np.log([self.telling_share, 1 - self.telling_share])
        odds = []
        for i, concentration in enumerate((self.telling_texts, self.neutral_texts)):
            a = concentration * share
            b = concentration * (1 - share)
            log_weights[i] += _log_beta(a + positives, b + negatives) - _log_beta(a, b)
            odds.append(math.log1p(positives / a) - math.log1p(negatives / b))
        return float(np.exp(log_weights - np.logaddexp(*log_weights)) @ odds)


@dataclass(frozen=True)
class Lexicon:
    """The contribution of each training term to the log-odds of label 1.

    Terms are looked up in the sorted `hashes`. Terms with identical counts form a group, and
    `kinds` maps each term to its group id, which indexes the other arrays; the last group is for
    unseen terms. `chances` is the probability that a token of a negative text belongs to each
    group. `left_out[label]` holds the leave-one-out log-odds with one text of that label removed,
    so that a training text can be scored as if it were held out.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    log_odds: np.ndarray
    left_out: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table, prior: MixturePrior) -> "Lexicon":
        """Build a lexicon from per-`term` counts.

        `marked` and `other` are the document frequencies in positive and negative texts, and
        `uses` is the number of occurrences in negative texts.
        """
        hashes = counts["term"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        positives, negatives = (counts[name].to_numpy() for name in ("marked", "other"))
        share = float(
            (positives.sum(dtype=float) + 1)
            / ((positives + negatives).sum(dtype=float) + 2)
        )
        pairs, group_ids = np.unique(positives + 1j * negatives, return_inverse=True)
        doc_freqs = [(pair.real, pair.imag) for pair in (*pairs.tolist(), 0j)]
        log_odds, *leave_one_out = (
            [
                prior.log_odds(max(pos - drop_pos, 0), max(neg - drop_neg, 0), share)
                for pos, neg in doc_freqs
            ]
            for drop_pos, drop_neg in ((0, 0), (0, 1), (1, 0))
        )
        pseudo_counts = (
            prior.telling_texts
            * (1 - share)
            * (np.array(log_odds)[group_ids] > MIN_INFORMATIVE_LOG_ODDS)
        )
        token_counts = np.append(
            np.bincount(group_ids, counts["uses"].to_numpy() + pseudo_counts), 1
        )
        tables = (
            np.array(log_odds),
            np.array(leave_one_out),
            token_counts / token_counts.sum(),
        )
        return cls(hashes[order], group_ids[order].astype(np.int32), *tables)

    def kinds_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the group id of each term."""
        group_ids = np.full(len(vocabulary), len(self.log_odds) - 1)
        hashes = hash_terms(vocabulary)
        positions = np.searchsorted(self.hashes, hashes)
        matched = np.flatnonzero(positions < len(self.hashes))
        matched = matched[self.hashes[positions[matched]] == hashes[matched]]
        group_ids[matched] = self.kinds[positions[matched]]
        return group_ids


def fit_lexicon(examples: DataFrame, prior: MixturePrior, max_terms: int) -> Lexicon:
    """Fit a lexicon on rows of `doc_id`, `text` and `label`. The number of ids must be bounded.

    A term counts once per text, and a group of near-duplicates counts as one text, so neither
    repeated words nor duplicated texts inflate the evidence. `max_terms` bounds the lexicon size,
    at twelve bytes per term; more distinct terms than that raise a `ValueError`.
    """
    with Scratch(examples.sparkSession) as scratch:
        schema = "term long, marked double, other double, uses double"
        batch_counts = map_batches(
            _with_duplicate_weights(examples, scratch), _count_terms, schema
        )
        # Round so that the weights of a group of duplicates sum to exactly one.
        sums = (
            F.round(F.sum(name), 4).cast("float").alias(name)
            for name in batch_counts.columns[1:]
        )
        counts = scratch.write(batch_counts.groupBy("term").agg(*sums))
        if counts.count() > max_terms:
            raise ValueError(
                f"The examples have more than {max_terms} terms; learn from fewer"
            )
        return Lexicon.of(counts.toArrow(), prior)


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _with_duplicate_weights(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `weight`: one over the text's estimated near-duplicate count, including itself."""
    hashes = F.posexplode(map_texts(F.col("text"), _compute_minhashes, "array<long>"))
    signatures = scratch.write(
        examples.select("doc_id", hashes.alias("shuffle", "hash"))
        .groupBy("doc_id", "shuffle")
        .agg(F.min("hash").alias("hash"), F.count("*").alias("texts"))
    )
    bucket_sizes = signatures.groupBy("shuffle", "hash").agg(
        F.sum("texts").alias("sharers")
    )
    collisions = lookup_join(
        signatures, bucket_sizes.filter("sharers > 1"), passthrough("shuffle", "hash")
    )
    num_copies = F.get(
        F.sort_array(F.collect_list("sharers"), asc=False), MIN_SHARED_HASHES - 1
    )
    duplicate_counts = (
        collisions.dropna().groupBy("doc_id").agg(num_copies.alias("copies"))
    )
    # Safe to broadcast: at most one row per id in the bounded sample.
    joined = examples.join(F.broadcast(duplicate_counts), "doc_id", "left")
    scaled_weight = F.ceil(WEIGHT_SCALE / F.coalesce("copies", F.lit(1)))
    return joined.select(
        "text", "label", (scaled_weight / WEIGHT_SCALE).alias("weight")
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over three-term shingles for each of `MINHASH_MULTIPLIERS`."""
    tokens = terms(texts)
    hashes = hash_terms(tokens.vocabulary)[tokens.ids]
    minhashes = []
    for shingles in np.split(hashes, tokens.offsets[1:-1]):
        if len(shingles) > 2:
            shingles = (
                shingles[:-2] * MINHASH_MULTIPLIERS[0]
                ^ shingles[1:-1] * MINHASH_MULTIPLIERS[1]
                ^ shingles[2:]
            )
        minhashes.append(
            np.outer(MINHASH_MULTIPLIERS, shingles)
            .view(np.int64)
            .min(axis=1, initial=2**63 - 1)
        )
    return pa.array(minhashes, pa.list_(pa.int64()))


def _count_terms(examples: pa.RecordBatch) -> pa.RecordBatch:
    tokens = terms(examples["text"])
    doc_indices, term_ids, term_freqs = tokens.counted_by(np.arange(len(examples)))
    weights, labels = (
        examples[name].to_numpy()[doc_indices] for name in ("weight", "label")
    )
    positives = weights * labels
    negatives = weights * (1 - labels)
    columns = {"marked": positives, "other": negatives, "uses": negatives * term_freqs}
    counts = {
        name: np.bincount(term_ids, values).astype(float)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"term": hash_terms(tokens.vocabulary).view(np.int64), **counts}
    )
