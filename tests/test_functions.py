from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import text, times, units


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return run


TEXTS = [
    "I can't  wait—it's 2015, well-known LOVE!",
    "Roses\nare red; roses cost $100+tax",
    "Café b4by they’re",
    "",
    None,
]


def test_words_strips_punctuation_without_splitting_and_keeps_symbols(evaluate):
    assert evaluate(text.words, TEXTS) == [
        ["cant", "waitits", "wellknown", "love"],
        ["roses", "roses", "cost", "$+tax"],
        ["café", "theyre"],
        [],
        None,
    ]


def test_tokens_split_at_dashes_and_keep_apostrophes(evaluate):
    assert evaluate(lambda body: F.array_join(text.tokens(body), " "), TEXTS) == [
        "i can't wait it's well known love",
        "roses are red roses cost tax",
        "café bby they’re",
        "",
        None,
    ]


def test_word_length_counts_code_points(evaluate):
    assert evaluate(text.words, ["🙂🙂🙂 🙂🙂🙂🙂", "abe\u0301"]) == [
        ["🙂🙂🙂🙂"],
        ["abe\u0301"],
    ]


def test_non_breaking_space_splits_words_but_not_tokens(evaluate):
    assert evaluate(text.words, ["left\u00a0right"]) == [["left", "right"]]
    assert evaluate(text.tokens, ["left\u00a0right"]) == [["leftright"]]


def test_words_handles_very_long_texts_and_words(evaluate):
    assert evaluate(
        lambda body: F.size(text.words(body)), ["word " * 50_000, "é🙂x" * 100_000]
    ) == [50_000, 1]


def test_parse_epoch_accepts_only_one_to_ten_ascii_digits(evaluate):
    valid_cases = {"0": 0, "0000000012": 12, "9999999999": 9_999_999_999}
    invalid_inputs = [
        None,
        "",
        "+1",
        "-1",
        " 1",
        "1\n",
        "1.0",
        "1e3",
        "12345678901",
        "٣",
    ]
    assert evaluate(times.parse_epoch, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_epochs_are_interpreted_in_utc(evaluate):
    assert evaluate(times.time_text, [1420070668, None], "long") == [
        "2015-01-01 00:04:28",
        None,
    ]
    assert evaluate(times.time_text, [0], "long") == ["1970-01-01 00:00:00"]
    assert evaluate(times.month_of, [1425167999, 1425168000], "long") == [
        date(2015, 2, 1),
        date(2015, 3, 1),
    ]


def test_weekday_names(evaluate):
    assert evaluate(times.weekday_name, [1, 7, None], "long") == [
        "Monday",
        "Sunday",
        None,
    ]


def test_to_local_epoch_handles_dst_transitions(evaluate):
    dst_start, dst_end = 1425798000, 1446357600
    epochs = [dst_start - 1, dst_start, dst_end - 1, dst_end]
    hours = evaluate(
        lambda epoch: times.hour_of_day(
            times.to_local_epoch(epoch, "America/New_York")
        ),
        epochs,
        "long",
    )
    assert hours == [1, 3, 1, 1]


def test_floor_division_of_negative_numbers(evaluate):
    assert evaluate(
        lambda value: times.floor_div(value, 10), [-11, -10, -1, 0, 19], "long"
    ) == [-2, -1, -1, 0, 1]


def test_celsius_rounds_half_to_even(evaluate):
    fahrenheit = [32.0, 98.6, -40.0, 31.5, 36.5, 54.5, 27.5, None]
    assert evaluate(units.celsius, fahrenheit, "double") == [
        0,
        37,
        -40,
        0,
        2,
        12,
        -2,
        None,
    ]
