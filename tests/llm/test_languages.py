import math
import random
import re
from collections import Counter
from itertools import groupby, pairwise, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import languages, queries
from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.viterbi import decode_spans
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)

# Three synthetic languages; the last uses the Cyrillic script.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ach ber gez wyr ich".split(),
    "cc": "да не то ка ми ро".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(5)
    ]
    rows += [(None, "aa"), ("123", "no letters"), (generate_text(9), None)]
    return languages.fit(spark.createDataFrame(rows, "text string, lang string"))


def reference_word_features(text):
    """Yield `(start, end, is_cyrillic, features)` per word. Only feature hashing reuses production code, word by word."""
    for word in re.finditer("[a-z]+|[а-я]+", text):
        hashed = languages._LetterRuns.of(pa.array([word[0]]))
        yield *word.span(), not word[0].isascii(), np.concatenate(
            [hashed.word_features, *hashed.letter_features]
        )


def reference_identify_language(text, counts):
    def score_word(lang, is_cyrillic, features):
        frequencies = [
            [count[feature] / count.total() for count in counts.values()]
            for feature in features
        ]
        probs = (
            0.98 * row[list(counts).index(lang)] + 0.02 * (sum(row) + 2**-17) / 4
            for row in frequencies
        )
        return (
            0.25 * sum(map(math.log, probs))
            if is_cyrillic == (lang == "cc")
            else -math.inf
        )

    words, best = list(reference_word_features(text)), {
        lang: (0.0, []) for lang in counts
    }
    scores = [{lang: score_word(lang, *word[2:]) for lang in counts} for word in words]
    for emissions in scores:
        predecessors = {
            lang: max(
                (score - 12 * (prev != lang), path)
                for prev, (score, path) in best.items()
            )
            for lang in emissions
        }
        best = {
            lang: (score + emissions[lang], [*path, lang])
            for lang, (score, path) in predecessors.items()
        }
    path = max(best.values())[1]
    spans = []
    letter_counts = Counter()
    weighted_confidence = Counter()
    for lang, indices in groupby(range(len(words)), path.__getitem__):
        indices = list(indices)
        totals = {
            candidate: sum(scores[i][candidate] for i in indices)
            for candidate in counts
        }
        size = sum(words[i][1] - words[i][0] for i in indices)
        spans.append((lang, words[indices[0]][0], words[indices[-1]][1]))
        letter_counts[lang] += size
        weighted_confidence[lang] += size / sum(
            math.exp(total - totals[lang]) for total in totals.values()
        )
    top_lang = min(letter_counts, key=lambda lang: (-letter_counts[lang], lang))
    return (
        top_lang,
        pytest.approx(weighted_confidence[top_lang] / letter_counts.total(), abs=1e-5),
        spans,
    )


@pytest.mark.parametrize("window", [2**21, 50], ids=["whole_texts", "small_windows"])
def test_mixed_language_texts_match_reference(spark, model, monkeypatch, window):
    monkeypatch.setattr(languages, "SCORES_PER_WINDOW", window)
    counts = {lang: Counter() for lang in LANGUAGES}
    for lang, seed in product(LANGUAGES, range(5)):
        counts[lang].update(
            feature
            for word in reference_word_features(
                generate_text(seed, 200, LANGUAGES[lang])
            )
            for feature in word[3]
        )
    rng = random.Random(0)
    syllable_sets = [*LANGUAGES.values(), list("cheiru")]
    parts = (
        generate_text(seed, rng.choice([1, 2, 5, 20]), rng.choice(syllable_sets))
        for seed in range(1000)
    )
    texts = [
        rng.choice(["", " "]).join(next(parts) for _ in range(rng.randint(1, 5)))
        for _ in range(25)
    ]
    predictions = sorted(
        languages.identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert [tuple(row[1:]) for row in predictions] == [
        reference_identify_language(text, counts) for text in texts
    ]


def test_splits_words_at_script_boundaries(spark):
    # Both sentences are synthetic test data.
    english = "The new phone went on sale today"
    chinese = "今天开始在全国各地的商店里出售了"
    model = languages.fit(
        spark.createDataFrame(
            [(english, "en"), (chinese, "zh")], "text string, lang string"
        )
    )
    prediction = languages.identify_languages(
        create_documents_df(spark, [(1, f"iPhone{chinese}")]), model
    ).first()
    assert (prediction.lang_pred, prediction.spans) == (
        "zh",
        [("en", 0, 6), ("zh", 6, 22)],
    )


@pytest.mark.parametrize("window", [1, 2, 4, 5, 100])
def test_viterbi_finds_best_path_for_each_text(window):
    def score_path(scores, path):
        return scores[np.arange(len(path)), list(path)].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    offsets = sizes_to_offsets(np.array([4, 0, 7, 1, 7, 0]))
    scores = np.random.default_rng(0).normal(0, 2, (offsets[-1], 3))
    scores[5, :2] = -np.inf
    span_starts, labels = decode_spans(
        np.split(scores, range(window, len(scores), window)), offsets, 1.5
    )
    paths = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    for start, stop in pairwise(np.unique(offsets)):
        best_path = max(
            product(range(3), repeat=stop - start),
            key=lambda path: score_path(scores[start:stop], path),
        )
        assert tuple(paths[start:stop]) == best_path


def test_detects_spans_in_mixed_language_text(spark, model):
    parts = [
        ("aa", "😀 Kalo misu rati vope daka lomi"),
        ("bb", "schung achber gezwyr ich"),
    ]
    parts += [("cc", "дане"), ("aa", "suka nera")]
    text = ", ".join(part for _, part in parts)
    (prediction,) = languages.identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        (lang, part.removeprefix("😀 ")) for lang, part in parts
    ]
    assert (prediction.lang_pred, prediction.score) == ("aa", pytest.approx(32 / 57))


def test_switch_penalty_suppresses_single_word_span(spark, model):
    (prediction,) = languages.identify_languages(
        create_documents_df(
            spark, [(1, f"{generate_text(20)} ich {generate_text(21)}")]
        ),
        model,
    ).collect()
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_unseen_letters_are_classified_by_script(spark, model):
    assert collect_sorted_rows(
        languages.identify_languages(
            create_documents_df(spark, [(1, "щъж фью")]), model
        ),
        "lang_pred",
        "score",
    ) == [("cc", 1.0)]


def test_edge_case_rows(spark, model):
    assert model.languages == list(LANGUAGES)
    predictions = languages.identify_languages(
        create_edge_case_documents_df(spark, [(11, "́ ...")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(n, 0) for n in (1, 2, 3, -10, 11)}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row.lang_pred for row in predictions if row.doc_id in (4, 5, 7, None)} == {
        "aa"
    }


def test_tie_resolves_to_first_language(spark, model):
    assert collect_sorted_rows(
        languages.identify_languages(
            create_documents_df(spark, [(1, "дане kalo")]), model
        ),
        "lang_pred",
    ) == [("aa",)]


def test_no_training_data_and_empty_input(spark, model):
    docs_df = create_edge_case_documents_df(spark)
    assert set(
        collect_sorted_rows(
            languages.identify_languages(docs_df, languages.fit(docs_df)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0.0)}
    assert languages.identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_model_with_many_languages_stays_small_and_uses_full_feature_space(spark):
    rng = random.Random(0)
    syllable_sets = [
        ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(6)]
        for _ in range(300)
    ]
    rows = [
        (generate_text(i, 60, syllables), str(i))
        for i, syllables in enumerate(syllable_sets)
    ]
    model = languages.fit(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    )
    assert len(model.languages) == 300 and sum(map(len, model.gains)) <= 2**16
    assert max(map(max, model.features)) > 0.99 * languages.FEATURES
    held_out_df = create_documents_df(
        spark,
        [
            (i, generate_text(1000 + i, 20, syllables))
            for i, syllables in enumerate(syllable_sets)
        ],
    )
    assert collect_sorted_rows(
        languages.identify_languages(held_out_df, model), "doc_id", "lang_pred"
    ) == [(n, str(n)) for n in range(300)]


def test_held_out_accuracy(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions_df = queries.document_languages(spark, medium_dir).join(
        docs_df, "doc_id"
    )
    pairs = collect_sorted_rows(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert np.mean([label == predicted for label, predicted in pairs]) > 0.98
