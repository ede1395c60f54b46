"""Language-agnostic document features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopmart.llm.tokens import Tokens, get_bytes_and_offsets, words

# Each class is measured as a fraction of the text's bytes.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "\n",
    " ",
    ".",
    ",;:",
    "!?",
    "\"'`",
    "()[]{}",
    "-_=~+^",
    "#*$%&@",
    "|<>/\\",
)
# Smoothing terms added to the ratio denominators so that short texts do not produce extreme values.
PRIOR_WORDS = 5
PRIOR_BYTES = 30
LONG_WORD_CHARS = 20
NUM_FEATURES = len(CHARACTER_CLASSES) + 12


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `NUM_FEATURES` values per text, mostly between 0 and 1."""
    tokens = words(texts)
    ratios = np.column_stack([_character_class_ratios(texts), _word_ratios(tokens)])
    return np.column_stack([ratios, np.log1p(tokens.sizes) / 10])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    class_mask = np.array(
        [
            [chr(byte) in char_class for char_class in CHARACTER_CLASSES]
            for byte in range(256)
        ]
    )
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    # The square root stabilizes variance across rare and common characters.
    return np.sqrt(byte_counts @ class_mask / (np.diff(offsets)[:, None] + PRIOR_BYTES))


def _word_ratios(tokens: Tokens) -> np.ndarray:
    vocabulary = tokens.vocabulary
    token_ids = tokens.ids
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_features = (
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alpha(vocabulary),
        pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        lengths <= 3,
        lengths > LONG_WORD_CHARS,
        np.minimum(lengths / LONG_WORD_CHARS, 1),
    )
    text_indices, _, counts = tokens.counted_by(np.arange(len(tokens.sizes)))
    max_repeats = np.zeros(len(tokens.sizes), np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    is_consecutive_repeat = (np.diff(token_ids, prepend=-1) == 0) & (
        np.diff(tokens.owners, prepend=-1) == 0
    )
    totals = [
        *(tokens.total(np.asarray(feature)[token_ids]) for feature in word_features),
        np.bincount(text_indices, counts - 1, len(tokens.sizes)),
        max_repeats,
        tokens.total(is_consecutive_repeat),
        tokens.total(tokens.in_repeated_window(3)),
    ]
    return np.column_stack(totals) / (tokens.sizes[:, None] + PRIOR_WORDS)
