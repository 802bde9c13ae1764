"""Compare sketches with exact results, and models with baselines on held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.models import felt_temperature, gilding, rhythms, topics
from tallyworks.operators import similarity
from tallyworks.plans import estimates, inputs
from tallyworks.plans.inputs_sql import (
    FORECASTS_CTE,
    COMMENT_LOG_CTE,
    NOT_A_STOP_WORD,
    WORDS_EXPR,
)
from tallyworks.sources.tables import read_table
from tests import measures
from tests.awkward_tables import epoch
from tests.compare import collect_sorted_rows

CUTOFF = epoch("2015-05-01")
WORD_OCCURRENCES_SQL = (
    f"(SELECT comment_date, period, unnest({WORDS_EXPR}) AS word FROM timed)"
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return measures.query(data_dir, f"WITH {COMMENT_LOG_CTE} {sql}")


def get_latest_comments(data_dir):
    latest_sql = "FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1"
    return run_exact_query(data_dir, latest_sql).dropna(subset="epoch")


def to_pandas_with_dates(df, date_col):
    return df.toPandas().astype({date_col: "datetime64[us]"})


def test_distinct_authors(spark, data_dir):
    authors_expr = "count(DISTINCT nullif(author, '[deleted]'))"
    exact = run_exact_query(
        data_dir,
        f"SELECT period, community, count(*) n, {authors_expr} authors FROM placed GROUP BY ALL",
    )
    merged = to_pandas_with_dates(
        estimates.approx_distinct_authors(spark, data_dir), "period"
    ).merge(exact, how="outer")
    assert len(merged) == len(exact)
    assert ((merged.n_authors - merged.authors).abs() <= 0.05 * merged.authors).all()


def test_vocabulary_sizes(spark, data_dir):
    span_starts = {"day": "comment_date", "month": "period", "total": "NULL"}
    counts_sql = f"count(*) n_words, count(DISTINCT word) words FROM {WORD_OCCURRENCES_SQL} GROUP BY ALL"
    grain_queries = [
        f"SELECT '{grain}' grain, {start} span_start, {counts_sql}"
        for grain, start in span_starts.items()
    ]
    exact = run_exact_query(data_dir, " UNION ".join(grain_queries))
    merged = to_pandas_with_dates(
        estimates.approx_vocabulary_size(spark, data_dir), "span_start"
    ).merge(exact, how="outer")
    assert len(merged) == len(exact)
    assert ((merged.n_distinct - merged.words).abs() <= 0.05 * merged.words).all()


def test_frequent_words(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        f"SELECT period, word, count(*) n FROM {WORD_OCCURRENCES_SQL} WHERE {NOT_A_STOP_WORD} GROUP BY ALL",
    )
    exact["total"] = exact.groupby("period").n.transform("sum")
    merged = exact.merge(
        to_pandas_with_dates(
            estimates.approx_frequent_words(spark, data_dir), "period"
        ),
        how="outer",
    )
    reported = merged.dropna(subset="n_estimate")
    omitted = merged[merged.n_estimate.isna()]
    assert (omitted.n < 0.002 * omitted.total).all()
    assert (reported.n >= 0.001 * reported.total).all() and (
        reported.n_total == reported.total
    ).all()
    assert ((reported.n_estimate - reported.n).abs() <= 0.001 * reported.total).all()


def test_quantiles(spark, data_dir):
    observations = run_exact_query(
        data_dir, "SELECT period, is_gilded, score, length(body) length FROM timed"
    )
    group_keys = ["period", "is_gilded"]
    groups = (
        observations.melt(group_keys, var_name="measure")
        .dropna()
        .groupby([*group_keys, "measure"])
    )
    actual = to_pandas_with_dates(
        estimates.approx_gilded_quantiles(spark, data_dir), "period"
    )
    assert len(actual) == len(groups)
    for row in actual.itertuples():
        values = groups.get_group((row.period, row.is_gilded, row.measure)).value
        assert row.n == len(values)
        for prob, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert quantile in set(values)
            assert (values <= quantile).mean() >= prob - 0.002 and (
                values < quantile
            ).mean() <= prob + 0.002


def assert_near_optimal_neighbours(actual, data_dir):
    exact = measures.compute_community_similarities(data_dir)
    actual = actual.toPandas().sort_values(["community", "pos"])
    np.testing.assert_allclose(
        actual.cosine,
        [exact.at[pair] for pair in zip(actual.community, actual.other_community)],
    )
    assert actual.cosine.sum() >= 0.9 * np.sort(exact)[:, -5:].sum()
    assert (
        actual.pos
        == actual.groupby("community").cosine.rank(ascending=False, method="first")
    ).all()
    assert actual.pos.max() == 5


def test_similar_communities(spark, data_dir):
    assert_near_optimal_neighbours(
        estimates.approx_similar_communities(spark, data_dir), data_dir
    )


def test_similarity_search_expands_candidates_to_meet_quality_target(spark, medium_dir):
    comments_df = inputs.comments(spark, medium_dir)
    stop_words_df = inputs.stop_words(spark, medium_dir)
    cosine_sum_df = similarity.find_similar_communities(
        comments_df, stop_words_df, champions=1, quality=0.999
    ).agg(F.sum("cosine"))
    assert (
        cosine_sum_df.first()[0]
        >= 0.995
        * np.sort(measures.compute_community_similarities(medium_dir))[:, -5:].sum()
    )


def test_similarity_search_falls_back_to_exact_at_champion_limit(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_CHAMPIONS", 6)
    comments_df = inputs.comments(spark, medium_dir)
    stop_words_df = inputs.stop_words(spark, medium_dir)
    cosine_sum_df = similarity.find_similar_communities(
        comments_df, stop_words_df, champions=1, quality=1.0
    ).agg(F.sum("cosine"))
    assert cosine_sum_df.first()[0] == pytest.approx(
        np.sort(measures.compute_community_similarities(medium_dir))[:, -5:].sum()
    )


def test_gilding_model_beats_score_and_base_rate_baselines(spark, medium_dir):
    comments = get_latest_comments(medium_dir)
    holdout = comments[comments.epoch >= CUTOFF]
    scored = (
        estimates.gilded_prediction(spark, medium_dir)
        .toPandas()
        .merge(holdout, how="outer")
    )
    labels = scored.is_gilded
    base_rate = comments[comments.epoch < CUTOFF].is_gilded.mean()
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert measures.area_under_roc(
        labels, scored.probability
    ) > measures.area_under_roc(labels, scored.score.fillna(0))
    assert measures.log_loss(labels, scored.probability) < measures.log_loss(
        labels, base_rate
    )


def test_saved_gilding_model_reproduces_scores_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    comments_df = inputs.comments(spark, awkward_dir)
    is_holdout = F.col("created_utc").try_cast("long") >= CUTOFF
    relabelled_df = comments_df.withColumn(
        "gilded", F.when(is_holdout, 1).otherwise(F.col("gilded"))
    )
    scores = dict(
        collect_sorted_rows(
            gilding.train_and_score(comments_df, f"{tmp_path}/a"), "id", "probability"
        )
    )
    gilding.train_and_score(relabelled_df, f"{tmp_path}/b")
    saved_model_scores = dict(
        collect_sorted_rows(
            gilding.score_comments(
                comments_df, read_table(spark, f"{tmp_path}/b", "gilding_model")
            )
        )
    )
    assert scores == pytest.approx(
        {comment_id: saved_model_scores[comment_id] for comment_id in scores}
    )


def test_gilding_model_without_positive_examples(spark, awkward_dir, tmp_path):
    scored_df = gilding.train_and_score(
        inputs.comments(spark, awkward_dir).withColumn("gilded", F.lit(0)),
        str(tmp_path),
    )
    assert all(
        0 < probability < 0.01
        for (probability,) in collect_sorted_rows(scored_df, "probability")
    )


def test_activity_forecast_is_comparable_to_weekly_mean_without_leakage(
    spark, data_dir
):
    start = epoch("2015-01-01")
    hours = run_exact_query(
        data_dir,
        f"SELECT (epoch - {start}) // 3600 step FROM timed WHERE month(period) BETWEEN 1 AND 4",
    )
    history = pd.Series(np.bincount(hours.step, minlength=(CUTOFF - start) // 3600))
    weekly_mean = (
        history.groupby(history.index % 168)
        .mean()
        .to_numpy()[(len(history) + np.arange(744)) % 168]
    )
    forecast = (
        estimates.activity_forecast(spark, data_dir)
        .toPandas()
        .sort_values("hour_start")
    )
    assert (forecast.predicted >= 0).all()
    assert np.linalg.norm(forecast.n - forecast.predicted) <= 1.05 * np.linalg.norm(
        forecast.n - weekly_mean
    )

    train_df = inputs.comments(spark, data_dir).where(
        F.col("created_utc").try_cast("long") < CUTOFF
    )
    train_only_forecast = (
        rhythms.forecast_activity(train_df).toPandas().sort_values("hour_start")
    )
    np.testing.assert_allclose(train_only_forecast.predicted, forecast.predicted)


def test_clustering_cost_does_not_exceed_peak_quarter_day_baseline(spark, data_dir):
    profiles = measures.compute_hourly_profiles(data_dir)
    clusters = (
        estimates.community_rhythm_clusters(spark, data_dir)
        .toPandas()
        .set_index("community")
        .cluster_no
    )
    peak_quarters = (
        profiles.to_numpy().reshape(-1, 4, 6).sum(axis=2).round(12).argmax(axis=1)
    )
    assert (
        sorted(clusters.index) == sorted(profiles.index)
        and clusters.between(1, 4).all()
    )
    assert (
        measures.compute_clustering_cost(profiles, clusters)
        <= measures.compute_clustering_cost(profiles, peak_quarters) + 1e-12
    )


def test_community_classifier_beats_majority_class_baseline(spark, medium_dir):
    comments = get_latest_comments(medium_dir)
    class_counts = (
        comments[comments.epoch < CUTOFF]
        .groupby("community")
        .size()
        .sort_values(ascending=False, kind="stable")
    )
    holdout = comments[
        (comments.epoch >= CUTOFF) & comments.community.isin(class_counts.index[:25])
    ]
    scored = (
        estimates.community_from_text(spark, medium_dir)
        .toPandas()
        .merge(holdout, how="outer")
    )
    assert (
        len(scored) == len(holdout)
        and scored.predicted.isin(class_counts.index[:25]).all()
    )
    assert (scored.predicted != scored.community).sum() <= 0.75 * (
        scored.community != class_counts.index[0]
    ).sum()
    assert (scored.groupby("body", dropna=False).predicted.nunique() == 1).all()


def test_topics_separate_disjoint_daily_vocabularies(spark):
    vocab_by_day = {
        "2015-02-14": ["roses", "hearts", "dinner", "wine"],
        "2015-02-27": ["dress", "blue", "gold", "stripes"],
    }
    rng = np.random.default_rng(0)
    texts = [
        (str(epoch(day)), " ".join([*rng.choice(vocab_by_day[day], 12), "about"]))
        for day in list(vocab_by_day) * 300
    ]
    comments_df = spark.createDataFrame(
        [*texts, (texts[0][0], "a b")], "created_utc string, body string"
    )
    actual = topics.extract_topics(
        comments_df, spark.sql("SELECT 'about' AS word"), topics=2, leading=4
    ).toPandas()
    np.testing.assert_allclose(actual.groupby("comment_date").share.sum(), 1)
    top_words = {
        str(row.comment_date): set(row.leading_words.split())
        for row in actual[actual.share > 0.8].itertuples()
    }
    assert top_words == {day: set(words) for day, words in vocab_by_day.items()}


def test_topics_include_days_with_only_rare_words_or_no_tokens(spark):
    common_words = ["".join(letters) for letters in product("abcdefghijk", repeat=4)]
    texts = [
        ("2015-02-01", " ".join(common_words[start : start + 200] * 2))
        for start in range(0, len(common_words), 100)
    ]
    texts += [("2015-02-02", "zebra zoology zenith"), ("2015-02-03", "ok")]
    rows = [(str(epoch(day)), body) for day, body in texts]
    comments_df = spark.createDataFrame(rows, "created_utc string, body string")
    actual = topics.extract_topics(
        comments_df, spark.sql("SELECT 'about' AS word"), topics=3, passes=2
    ).toPandas()
    shares = actual.pivot(
        index="comment_date", columns="topic_no", values="share"
    ).to_numpy()
    assert len(common_words) > 10_000 and shares.sum(axis=1) == pytest.approx([1, 1, 1])
    assert shares[1] != pytest.approx(shares[2])


def test_topics_cover_every_day_in_sample_data(spark, small_dir):
    actual = estimates.comment_topics(spark, small_dir).toPandas()
    days_with_text_sql = (
        "SELECT DISTINCT comment_date FROM timed WHERE body IS NOT NULL"
    )
    days = measures.query(small_dir, f"WITH {COMMENT_LOG_CTE} {days_with_text_sql}")
    assert len(actual) == 10 * len(days) and actual.leading_words.nunique() == 10
    np.testing.assert_allclose(actual.groupby("comment_date").share.sum(), 1)


def test_apparent_temperature_matches_least_squares(spark, data_dir):
    feature_cols = ["temperature", "humidity", "wind", "one"]
    records = measures.query(
        data_dir, f"WITH {FORECASTS_CTE} SELECT *, 1 one FROM elements"
    ).dropna(subset=feature_cols)
    labelled = records.dropna(subset="apparent")
    unlabelled = records[records.apparent.isna()]
    predicted = (
        unlabelled[feature_cols]
        @ np.linalg.lstsq(labelled[feature_cols], labelled.apparent)[0]
    )
    expected = sorted(zip(unlabelled.response_id, unlabelled.pos, predicted))
    assert collect_sorted_rows(
        estimates.apparent_temperature_model(spark, data_dir)
    ) == [
        (response_id, pos, pytest.approx(value), len(labelled))
        for response_id, pos, value in expected
    ]


def test_apparent_temperature_is_empty_without_training_data(spark):
    payload = (
        '{"hourly": {"data": [{"temperature": 50, "humidity": 0.5, "windSpeed": 3}]}}'
    )
    responses_df = spark.createDataFrame(
        [(1, payload)], "response_id long, payload string"
    )
    assert felt_temperature.impute_apparent_temperature(responses_df).isEmpty()
