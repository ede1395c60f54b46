"""Tests for per-document text statistics and cross-document boilerplate removal."""

import random
import re
from collections import Counter

import regex

from hoopmart.llm import queries
from hoopmart.llm.boilerplate import BoilerplateThresholds, remove_frequent_lines
from hoopmart.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support.league import values
from tests.support.session import NO_BROADCAST_CONF, get_physical_plan, settings

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines", "depleted")


def reference_statistics(text: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_clean_lines(
    rows: list[tuple], limits: BoilerplateThresholds
) -> list[tuple]:
    """Compute `RESULT_COLUMNS` for (id, text, host) rows from per-host line document frequencies."""

    def normalize(line: str) -> str:
        return re.sub("[1-9]", "0", regex.sub(r"[^\p{L}\p{N}]", "", line.lower()))

    host_sizes = Counter(host for _, _, host in set(rows))
    doc_freqs = Counter()
    cleaned = []
    for _, text, host in set(rows):
        doc_freqs.update(
            {(host, normalize(line)) for line in text.split("\n") if normalize(line)}
        )
    for doc_id, text, host in rows:
        max_freq = min(
            limits.max_documents,
            max(limits.safe_documents, limits.max_share * host_sizes[host]),
        )
        kept_lines = [
            line
            for line in text.split("\n")
            if doc_freqs[host, normalize(line)] <= max_freq
        ]
        removed_chars = len(normalize(text)) - len(normalize("".join(kept_lines)))
        depleted = removed_chars > limits.max_removed_share * len(normalize(text))
        cleaned.append(
            (
                doc_id,
                "\n".join(kept_lines),
                text.count("\n") + 1 - len(kept_lines),
                depleted,
            )
        )
    return sorted(cleaned)


def test_line_removal_matches_reference(spark):
    rng = random.Random(35)
    limits = BoilerplateThresholds(max_documents=25, max_share=0.2)
    common_lines = [f"{generate_text(rng, 4)} {n}" for n in range(30)]
    rows = []
    for n in range(300):
        lines = [
            *rng.choices(common_lines, range(1, 31), k=4),
            generate_text(rng, 8),
            "--",
            "",
        ]
        variants = (rng.choice([line, line.upper(), f"{line}!"]) for line in lines)
        rows.append(
            (n, "\n".join(variants), rng.choice(["a", "a", "a", "a", "b", "b", None]))
        )
    rows += rows[:20]
    cleaned_df = remove_frequent_lines(
        documents(spark, rows, "source string"), limits=limits
    )
    expected = reference_clean_lines(rows, limits)
    assert (
        values(cleaned_df, *RESULT_COLUMNS) == expected
        and 0 < sum(row[3] for row in expected) < 200
    )


def test_rejects_otherwise_valid_document_that_is_mostly_boilerplate(spark, tmp_path):
    rng = random.Random(36)
    footer = generate_text(rng, 80)
    rows = [
        (n, f"{generate_text(rng, 10 if n == 0 else 200)}\n{footer}", "host")
        for n in range(8)
    ]
    documents(spark, rows, "source string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(
        queries.line_quality(spark, tmp_path), "doc_id", "base_failed", "kept"
    )
    assert actual == [(n, False, n > 0) for n in range(8)]


def test_text_statistics_match_reference(spark):
    rng = random.Random(20)
    texts = [
        "".join(rng.choices("aé#  \n\r", k=rng.randint(0, 60))) for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(rng, 200_000),
    ]
    df = documents(spark, list(enumerate(texts)))
    actual = sorted(df.select("doc_id", text_statistics(df.text)).collect())
    assert [tuple(counts) for _, counts in actual] == [
        reference_statistics(text) for text in texts
    ]


def test_removes_line_only_from_hosts_where_it_exceeds_document_limit(spark):
    rows = [
        (1, "Page 1 of 9\nthe first story\n---", "busy"),
        (2, "the second story\n---\nPAGE 2, of 9!\npage 3 of 9\nand its end", "busy"),
        (None, "page 7 of 8\n---\nhi", "busy"),
        *[(4, "Page 1 of 9\nPage 1 of 9\nPage 1 of 9", "quiet")] * 3,
        *[(n, "menu", None) for n in (5, 6, 7, 7)],
        (8, None, "busy"),
        (9, "", "busy"),
    ]
    corpus_df = with_colliding_columns(documents(spark, rows, "source string"))
    with settings(spark, NO_BROADCAST_CONF):
        cleaned_df = remove_frequent_lines(
            corpus_df, limits=BoilerplateThresholds(max_documents=2)
        )
        actual = values(cleaned_df, *RESULT_COLUMNS)
    assert actual == [
        (None, "---\nhi", 1, True),
        (1, "the first story\n---", 1, False),
        (2, "the second story\n---\nand its end", 2, False),
        *[(4, rows[3][1], 0, False)] * 3,
        *[(n, "", 1, True) for n in (5, 6, 7, 7)],
        (8, None, 0, False),
        (9, "", 0, False),
    ]
    assert_colliding_columns_unchanged(cleaned_df)


def test_share_threshold_depends_on_host_size(spark):
    rng = random.Random(21)
    host_sizes = {"small": 10, "large": 60, "tiny": 5}
    rows = [
        (n, generate_text(rng, 30) + "\nfooter" * (n < 6), host)
        for host, size in host_sizes.items()
        for n in range(size)
    ]
    corpus_df = documents(spark, rows, "site string")
    cleaned_df = remove_frequent_lines(
        corpus_df, "site", BoilerplateThresholds(max_share=0.1)
    )
    assert values(cleaned_df.filter("n_removed_lines > 0"), "site") == ["small"] * 6


def test_handles_text_with_many_lines_and_empty_table(spark):
    rows = [(1, "menu\nits own line\n" * 50_000, "a"), (2, "menu", "a")]
    limits = BoilerplateThresholds(max_documents=1)
    cleaned_df = remove_frequent_lines(
        documents(spark, rows, "source string"), limits=limits
    )
    assert values(cleaned_df, *RESULT_COLUMNS)[0] == (
        1,
        "its own line\n" * 50_000,
        50_000,
        False,
    )
    assert remove_frequent_lines(documents(spark, [], "source string")).isEmpty()


def test_keeps_valid_documents_in_sample_corpus(spark, samples):
    corpus = read_sample_table(samples, "sf0.01", "documents").sort_values("doc_id")
    actual = sorted(queries.line_quality(spark, samples / "sf0.01").collect())
    assert [row[1:6] for row in actual] == [
        reference_statistics(text) for text in corpus.text
    ]
    rows = list(zip(corpus.doc_id, corpus.text, corpus.source))
    removed_counts = [
        row[2] for row in reference_clean_lines(rows, BoilerplateThresholds())
    ]
    assert [row.n_removed_lines for row in actual] == removed_counts and any(
        removed_counts
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed


def test_line_quality_query_does_not_shuffle_text(spark, samples):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(queries.line_quality(spark, samples / "sf0.001"))
    above_exchange, _, below_exchange = plan.partition("Exchange")
    assert (
        "Join" in above_exchange
        and "text#" not in above_exchange
        and "text#" in below_exchange
    )
