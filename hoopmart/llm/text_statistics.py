"""Per-text statistics and a heuristic filter for short or repetitive texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hoopmart.llm.tokens import Tokens, words
from hoopmart.llm.workers import map_texts

STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Compute a struct of counts, all 0 for null or empty text. Words split on ASCII whitespace.

    `n_words` and `word_chars` count the words and their code points, and `n_symbols` the characters
    matching `SYMBOL_PATTERN`. `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words covered by any trigram that occurs more than once.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTIC_FIELDS)
    return map_texts(text, _compute_statistics, f"struct<{fields}>")


def is_short_or_repetitive(
    statistics: Column, min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    is_repetitive = (
        100 * statistics.n_repeat_words > max_repeat_percent * statistics.n_words
    )
    return (statistics.n_words < min_words) | is_repetitive


def _compute_statistics(texts: pa.Array) -> pa.Array:
    tokens = words(texts)
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    has_word = np.asarray(pc.match_substring_regex(lines.vocabulary, WORD_CHAR_PATTERN))
    text_indices, line_ids, counts = lines.counted_by(np.arange(len(texts)))
    columns = (
        tokens.sizes,
        tokens.total(pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.ids]),
        pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
        np.bincount(text_indices, (counts - 1) * has_word[line_ids], len(texts)),
        tokens.total(tokens.in_repeated_window(WINDOW_WORDS)),
    )
    return pc.make_struct(
        *(column.astype(np.int64) for column in columns), field_names=STATISTIC_FIELDS
    )
