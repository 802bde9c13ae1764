import random
import re

import numpy as np
import pytest

from tallyworks.llm import periodic_runs, synchronising
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents_df,
    generate_text,
)


def reference_find_runs(words, min_words=24, min_periods=3):
    """Return `(start, length, period)` for each run by checking every period at every position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // 3 + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], codes[period:] != codes[:-period], [True]])
        )
        for i in np.flatnonzero(np.diff(breaks) > 2 * period):
            min_period_by_span.setdefault(
                (int(breaks[i]), int(breaks[i + 1] - breaks[i]) - 1 + period), period
            )
    runs = [
        (*run, period)
        for run, period in min_period_by_span.items()
        if run[1] >= max(min_words, min_periods * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_find_and_trim_runs(text, *rule):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = reference_find_runs(words, *rule)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def generate_nested_repeats(rng, depth):
    """Generate nested periodic runs, some just below three periods long and some with a mismatched symbol."""
    if depth == 0:
        return rng.choices(range(rng.choice([2, 3, 50])), k=rng.randint(1, 9))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    size = rng.choice(
        [3 * len(unit) - 1, 3 * len(unit), rng.randint(len(unit), 7 * len(unit))]
    )
    repeated = (unit * 7)[:size]
    if rng.random() < 0.2:
        repeated[rng.randrange(size)] = 99
    return repeated + generate_nested_repeats(rng, 0)[: rng.randint(0, 3)]


def get_detected_runs(symbols):
    runs = synchronising.find_runs(np.array([-1, *symbols, -2]), len(symbols) // 3)
    return [(start - 1, end - start, period) for start, end, period in runs.tolist()]


def results(runs_df):
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.runs)), row.collapsed)
        for row in runs_df.collect()
    )


@pytest.mark.parametrize(
    "hash_values", [2**64 - 1, 6], ids=["good_hash", "colliding_hash"]
)
def test_nested_runs_match_brute_force(monkeypatch, hash_values):
    original_scramble = synchronising.scramble
    monkeypatch.setattr(
        synchronising,
        "scramble",
        lambda values: original_scramble(values) % hash_values,
    )
    monkeypatch.setattr(synchronising, "COMPARISONS_PER_STEP", 3000)
    rng = random.Random(0)
    for _ in range(400):
        symbols = generate_nested_repeats(rng, rng.randint(1, 4))[:1500]
        assert get_detected_runs(symbols) == reference_find_runs(symbols, 0)


def test_detects_every_period_at_three_repeats_but_not_fewer():
    for period in range(1, 200):
        for unit in (list(range(period)), [0] * (period - 1) + [1]):
            assert (0, 3 * period, period) in get_detected_runs(unit * 3)
            assert all(run[2] < period for run in get_detected_runs((unit * 3)[1:]))


def test_self_similar_sequences_match_brute_force():
    fibonacci = [0]
    while len(fibonacci) < 3000:
        fibonacci = [
            symbol for previous in fibonacci for symbol in ([0, 1], [0])[previous]
        ]
    assert len(get_detected_runs(fibonacci)) > 100 and get_detected_runs(
        fibonacci
    ) == reference_find_runs(fibonacci, 0)
    assert get_detected_runs([i.bit_count() % 2 for i in range(8192)]) == []


@pytest.mark.parametrize("scale", [4, 8, 32])
def test_synchronising_positions_are_consistent_and_absent_only_from_highly_periodic_text(
    scale,
):
    rng = random.Random(scale)
    symbols = [
        symbol for _ in range(12) for symbol in generate_nested_repeats(rng, 2)
    ] + [7] * 200
    window_hashes = np.array(
        [
            hash(tuple(symbols[pos : pos + scale]))
            for pos in range(len(symbols) - scale + 1)
        ]
    )
    runs = np.array(
        [
            (start, start + length, period)
            for start, length, period in reference_find_runs(symbols, 0)
        ]
    )
    selected = set(
        synchronising.synchronising_positions(
            window_hashes.view(np.uint64), scale, runs
        )
    )
    selected_by_context = {}
    for pos in range(len(symbols) - 2 * scale + 1):
        assert selected_by_context.setdefault(
            tuple(symbols[pos : pos + 2 * scale]), pos in selected
        ) == (pos in selected)
    for pos in range(len(symbols) - 3 * scale + 2):
        segment = symbols[pos : pos + 3 * scale - 1]
        is_periodic = any(
            segment[period:] == segment[:-period] for period in range(1, scale // 3 + 1)
        )
        assert selected.isdisjoint(range(pos, pos + scale)) == is_periodic


@pytest.mark.parametrize("rule", [(24, 3), (5, 4)])
def test_runs_match_brute_force_and_respect_document_boundaries(spark, rule):
    rng = random.Random(1)
    texts = [
        rng.choice(" \n\t").join(
            f"wö{symbol}" for symbol in generate_nested_repeats(rng, 3)
        )
        for _ in range(80)
    ]
    rows = list(
        enumerate(
            texts + [generate_text(1, 20)] * 5 + ["ha " * 23, "ha " * 24, "ha Ha " * 11]
        )
    )
    runs_df = periodic_runs.find(
        create_documents_df(spark, rows), periodic_runs.RunRule(*rule)
    )
    assert results(runs_df) == [
        (doc_id, *reference_find_and_trim_runs(text, *rule)) for doc_id, text in rows
    ]


def test_collapse_repeats_preserves_whitespace_of_retained_words(spark):
    def reference_collapse_repeats(text):
        runs = reference_find_and_trim_runs(text)[1]
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        return "".join(token for pos, token in enumerate(tokens) if pos not in dropped)

    def join_with_random_whitespace(symbols):
        text = "".join(
            f"{rng.choice(separators)}w\xa0\x1c{symbol}" for symbol in symbols
        ) + rng.choice(separators)
        return text.strip() if rng.random() < 0.5 else text

    rng = random.Random(2)
    separators = [" ", "\n\n", "\t", " \r\n", "\v\f"]
    rows = [
        (i, join_with_random_whitespace(generate_nested_repeats(rng, 3)))
        for i in range(60)
    ]
    expected = [(doc_id, reference_collapse_repeats(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            periodic_runs.collapse_repeats(create_documents_df(spark, rows))
        )
        == expected
        != rows
    )


def test_very_long_runs(spark):
    rows = [
        (1, "la " * 1_000_000),
        (2, f"intro {(generate_text(2, 100_000) + ' ') * 3} end"),
    ]
    assert results(periodic_runs.find(create_documents_df(spark, rows))) == [
        (1, 1_000_000, [(0, 1_000_000, 1)], "la"),
        (2, 300_002, [(1, 300_000, 100_000)], f"intro {generate_text(2, 100_000)} end"),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    repetitive_row = (20, f"Say\n{'it again ' * 30}now")
    docs_df = create_edge_case_documents_df(spark, [repetitive_row])
    expected = sort_rows(
        (doc_id, *reference_find_and_trim_runs(text))
        for doc_id, text in [*EDGE_CASE_ROWS, repetitive_row]
    )
    assert results(periodic_runs.find(docs_df)) == expected
    collapsed_df = periodic_runs.collapse_repeats(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert collect_sorted_rows(collapsed_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (20, "Say\nit again now")]
    )
    assert (
        periodic_runs.find(create_documents_df(spark, [])).isEmpty()
        and periodic_runs.collapse_repeats(create_documents_df(spark, [])).isEmpty()
    )
