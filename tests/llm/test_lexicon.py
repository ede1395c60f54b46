"""Tests that the fitted lexicon does not depend on the order in which examples are aggregated."""

import numpy as np

from hoopmart.llm.lexicon import MixturePrior, fit_lexicon
from tests.support.league import create_df


def test_count_at_rounding_boundary_is_order_independent(spark):
    # Synthetic duplicate groups. Their only shared term has a positive count of 3 + 1/32 = 3.03125.
    groups = [
        ("red fox", 10, 10),
        ("old map", 7, 7),
        ("wet sand", 49, 49),
        ("tin cup", 32, 1),
    ]
    rows = [
        (f"{words} common", int(copy_index < num_positive))
        for words, num_copies, num_positive in groups
        for copy_index in range(num_copies)
    ]

    def fit_log_odds(labeled_rows: list[tuple[str, int]]) -> np.ndarray:
        rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(labeled_rows)]
        examples_df = create_df(
            spark, "doc_id bigint, text string, label int", rows_with_ids
        ).coalesce(1)
        lexicon = fit_lexicon(examples_df, MixturePrior(), max_terms=100)
        return lexicon.log_odds[lexicon.kinds]

    assert np.array_equal(fit_log_odds(rows), fit_log_odds(rows[::-1]))
