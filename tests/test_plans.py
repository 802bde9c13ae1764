"""Test every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.plans import (
    activity,
    activity_sql,
    charts,
    charts_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    matrices,
    matrices_sql,
    streams,
    streams_sql,
    user_code,
    user_code_sql,
    words,
    words_sql,
)
from tallyworks.plans.steps import (
    cells,
    cells_sql,
    comments,
    comments_sql,
    counts,
    counts_sql,
    documents,
    documents_sql,
    texts,
    texts_sql,
)
from tests.compare import assert_matches_sql

JOBS = {
    ingest.comment_ingest: ingest_sql.COMMENT_INGEST,
    ingest.ingest_summary: ingest_sql.INGEST_SUMMARY,
    ingest.dump_typed_load: ingest_sql.FIELD_TYPES,
    ingest.dump_schema_changes: ingest_sql.SCHEMA_CHANGES,
    ingest.dump_sql_run: ingest_sql.EDITING_BY_COMMUNITY,
    ingest.comment_change_history: ingest_sql.CHANGE_HISTORY,
    ingest.comment_upsert: ingest_sql.COMMENT_UPSERT,
    ingest.comment_export_monthly: ingest_sql.COMMENT_EXPORT_MONTHLY,
    ingest.dump_file_audit: ingest_sql.DUMP_FILE_AUDIT,
    ingest.json_schema_profile: ingest_sql.JSON_SCHEMA_PROFILE,
    ingest.sql_view_query: ingest_sql.COMMENT_CALENDAR,
    ingest.thread_depth: ingest_sql.THREAD_DEPTH,
    ingest.thread_summary: ingest_sql.THREAD_SUMMARY,
    ingest.comment_custom_fields: ingest_sql.CUSTOM_FIELDS,
    charts.monthly_chart: charts_sql.MONTHLY_CHART,
    charts.monthly_chart_local_zone: charts_sql.NEW_YORK_MONTHLY_CHART,
    charts.community_author_retention: charts_sql.AUTHOR_RETENTION,
    charts.monthly_ranking_refresh: charts_sql.FULL_MONTHLY_RANKING,
    charts.overall_chart: charts_sql.OVERALL_CHART,
    charts.rolling_week_chart: charts_sql.ROLLING_WEEK_CHART,
    charts.chart_dropouts: charts_sql.CHART_DROPOUTS,
    charts.chart_history: charts_sql.CHART_HISTORY,
    charts.community_trends: charts_sql.COMMUNITY_TRENDS,
    charts.community_peak_hours: charts_sql.COMMUNITY_PEAK_HOURS,
    charts.community_gilding_rates: charts_sql.COMMUNITY_GILDING_RATES,
    charts.community_audience_overlap: charts_sql.COMMUNITY_AUDIENCE_OVERLAP,
    activity.activity_report: activity_sql.ACTIVITY_REPORT,
    activity.comment_reports_run: activity_sql.REPORT_SIZES,
    activity.hourly_activity: activity_sql.HOURLY_ACTIVITY,
    activity.ingested_hourly_activity: activity_sql.RAW_HOURLY_ACTIVITY,
    activity.gilded_hourly_activity: activity_sql.GILDED_HOURLY_ACTIVITY,
    activity.weekday_profile: activity_sql.WEEKDAY_PROFILE,
    activity.gilded_weekday_profile: activity_sql.GILDED_WEEKDAY_PROFILE,
    activity.gilded_profile_comparison: activity_sql.GILDED_PROFILE_COMPARISON,
    activity.count_by_second: activity_sql.COUNT_BY_SECOND,
    activity.hourly_activity_local_zone: activity_sql.LOCAL_HOURLY_ACTIVITY,
    activity.hourly_activity_smoothed: activity_sql.SMOOTHED_HOURLY_ACTIVITY,
    activity.unusual_days: activity_sql.ANOMALOUS_DAYS,
    words.daily_top_words: words_sql.DAILY_TOP_WORDS,
    words.count_by_day_body: words_sql.COUNT_BY_DAY_BODY,
    words.count_by_day_tokens: words_sql.COUNT_BY_DAY_TOKENS,
    words.word_count: words_sql.WORD_COUNT,
    words.day_word_contrast: words_sql.DAY_WORD_CONTRAST,
    words.day_vocabulary_similarity: words_sql.DAY_VOCABULARY_SIMILARITY,
    words.word_bursts: words_sql.WORD_BURSTS,
    words.community_keywords: words_sql.COMMUNITY_KEYWORDS,
    words.frequent_phrases: words_sql.FREQUENT_PHRASES,
    words.word_cooccurrence: words_sql.WORD_COOCCURRENCE,
    words.community_term_matrix: words_sql.COMMUNITY_TERM_MATRIX,
    user_code.user_flat_map: user_code_sql.LINE_TOKENS,
    user_code.user_table_function: user_code_sql.TOKENS_BY_DUMP,
    user_code.user_grouped_fold: user_code_sql.COMMUNITY_SCORES,
    matrices.sparse_validate: matrices_sql.SPARSE_CHECKS,
    matrices.dense_validate: matrices_sql.DENSE_CHECKS,
    matrices.sparse_repair: matrices_sql.REPAIRED_ENTRIES,
    matrices.sparse_to_dense: matrices_sql.SPARSE_TO_DENSE,
    matrices.dense_to_sparse: matrices_sql.DENSE_TO_SPARSE,
    matrices.matrix_cell_grid: matrices_sql.CELL_GRID,
    matrices.matrix_transpose: matrices_sql.TRANSPOSES,
    matrices.matmul_sparse_sparse: matrices_sql.SPARSE_SPARSE_PRODUCTS,
    matrices.matmul_bucketed: matrices_sql.SPARSE_SPARSE_PRODUCTS,
    matrices.matmul_dense_sparse: matrices_sql.DENSE_SPARSE_PRODUCTS,
    matrices.matmul_sparse_dense: matrices_sql.SPARSE_DENSE_PRODUCTS,
    matrices.matmul_dense_dense: matrices_sql.DENSE_DENSE_PRODUCTS,
    matrices.matmul_dense_exact: matrices_sql.DENSE_DENSE_PRODUCTS,
    matrices.matmul_dispatch: matrices_sql.PRODUCT_OUTCOMES,
    matrices.matrix_gram: matrices_sql.GRAM_MATRICES,
    matrices.matrix_power: matrices_sql.MATRIX_CUBES,
    matrices.matrix_norms: matrices_sql.NORMS,
    matrices.matrix_pagerank: matrices_sql.PAGERANK,
    forecasts.city_locations: forecasts_sql.CITY_LOCATIONS,
    forecasts.city_nearest_forecast: forecasts_sql.NEAREST_FORECASTS,
    forecasts.hourly_forecast: forecasts_sql.HOURLY_FORECAST,
    forecasts.forecast_all_fields: forecasts_sql.ALL_HOURLY_FIELDS,
    forecasts.forecast_reports_run: forecasts_sql.CITY_OUTCOMES,
    forecasts.forecast_series: forecasts_sql.FORECAST_SERIES,
    forecasts.metric_range: forecasts_sql.METRIC_RANGE,
    forecasts.forecast_upsert: forecasts_sql.LATEST_HOURLY_FORECASTS,
    forecasts.forecast_daily_summary: forecasts_sql.DAILY_SUMMARY,
    forecasts.forecast_rain_spells: forecasts_sql.RAIN_SPELLS,
    forecasts.forecast_revision_drift: forecasts_sql.REVISION_DRIFT,
    forecasts.forecast_as_of_lookup: forecasts_sql.AS_OF_FORECASTS,
    forecasts.forecast_response_audit: forecasts_sql.RESPONSE_AUDIT,
    streams.stream_comment_ingest: streams_sql.LATEST_COMMENTS,
    streams.stream_hourly_activity: streams_sql.HOURLY_DISTINCT_COMMENTS,
    streams.stream_monthly_chart: streams_sql.MONTHLY_CHARTS,
    streams.stream_daily_words: streams_sql.DAILY_MOST_FREQUENT_WORDS,
    streams.stream_community_bursts: streams_sql.COMMUNITY_BURSTS,
    streams.stream_author_sessions: streams_sql.AUTHOR_SESSIONS,
    streams.stream_latest_forecast: streams_sql.LOCATION_OUTLOOKS,
    streams.stream_city_forecast_join: streams_sql.LOOKUP_MATCHES,
}

STEPS = {
    comments.text_line_scan: comments_sql.DUMP_LINES,
    comments.compressed_line_scan: comments_sql.DUMP_LINES,
    comments.json_declared_scan: comments_sql.MARCH_DUMP,
    comments.json_glob_scan: comments_sql.MATCHING_DUMPS,
    comments.json_field_extract: comments_sql.LINE_FIELDS,
    comments.table_shape: comments_sql.TABLE_SHAPE,
    comments.select_columns: comments_sql.CHART_INPUT,
    comments.filter_gilded: comments_sql.GILDED_COMMENTS,
    comments.filter_month: comments_sql.STUDY_MONTH_COMMENTS,
    comments.filter_days: comments_sql.STUDY_DAY_COMMENTS,
    comments.cast_types: comments_sql.EPOCHS,
    comments.derive_columns: comments_sql.CHART_KEYS,
    comments.epoch_to_string: comments_sql.FORMATTED_TIMESTAMPS,
    comments.epoch_to_timestamp: comments_sql.TIMESTAMPS,
    comments.epoch_to_date: comments_sql.DATES,
    comments.date_parts: comments_sql.DATE_PARTS,
    comments.weekday_name: comments_sql.WEEKDAYS,
    counts.count_by_item_month: counts_sql.MONTHLY_COUNTS,
    counts.result_sink: counts_sql.MONTHLY_COUNTS,
    counts.split_by_key: counts_sql.MONTHLY_COUNTS_BY_PART,
    counts.sort_by_count_desc: counts_sql.DESCENDING_COUNTS,
    counts.rank_within_period: counts_sql.POSITIONS,
    counts.top_k_per_period: counts_sql.TOP_POSITIONS,
    counts.prior_period_join: counts_sql.PREVIOUS_POSITIONS,
    counts.rank_status: counts_sql.RANK_STATUS,
    counts.rank_change: counts_sql.RANK_CHANGE,
    counts.sum_by_day_hour: counts_sql.HOURLY_COUNTS,
    counts.sum_by_weekday_hour: counts_sql.WEEKDAY_COUNTS,
    counts.hour_ordinal: counts_sql.HOUR_ORDINALS,
    counts.sort_by_keys: counts_sql.ORDERED_HOURS,
    counts.sort_by_category: counts_sql.ORDERED_WEEKDAYS,
    counts.concat_label: counts_sql.WEEKDAY_LABELS,
    texts.lower_case: texts_sql.LOWER_CASE,
    texts.dashes_to_space: texts_sql.WITHOUT_DASHES,
    texts.keep_letters: texts_sql.LETTERS_ONLY,
    texts.blank_nonprinting: texts_sql.PRINTABLE_ONLY,
    texts.strip_digits: texts_sql.WITHOUT_DIGITS,
    texts.strip_punctuation: texts_sql.WITHOUT_PUNCTUATION,
    texts.squeeze_blanks: texts_sql.COLLAPSED_WHITESPACE,
    texts.trim_whitespace: texts_sql.TRIMMED,
    texts.split_tokens: texts_sql.TOKEN_LISTS,
    texts.filter_tokens: texts_sql.WORD_LISTS,
    texts.explode_tokens: texts_sql.WORD_OCCURRENCES,
    texts.flatten_key_struct: texts_sql.DAILY_TEXT_COUNTS,
    texts.stopword_anti_join: texts_sql.DAILY_WORDS,
    texts.filter_min_frequency: texts_sql.FREQUENT_DAILY_WORDS,
    cells.entry_ordinal: cells_sql.ENTRY_ORDINALS,
    cells.grid_cells: cells_sql.GRID_CELLS,
    cells.grid_with_entries: cells_sql.GRID_WITH_ENTRIES,
    cells.grid_with_zeros: cells_sql.GRID_WITH_ZEROS,
    cells.shared_index_join: cells_sql.MATRIX_SQUARE_TERMS,
    documents.json_document_scan: documents_sql.LOOKUP_DOCUMENTS,
    documents.reshape_columns: documents_sql.LOCATED_LOOKUPS,
    documents.json_array_to_rows: documents_sql.HOURLY_RECORDS,
    documents.fraction_to_percent: documents_sql.PERCENTAGES,
    documents.fahrenheit_to_celsius: documents_sql.CELSIUS_TEMPERATURES,
    documents.city_forecast_join: documents_sql.CITY_FORECASTS,
}


def run_selected(request, spark, data_dir):
    """Submit the queries of all tests using this fixture concurrently, since Spark is mostly idle on small data."""
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in dependent_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {
        query: pool.submit(lambda query_fn=query: query_fn(spark, data_dir).toArrow())
        for query in queries
    }


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    return run_selected(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return run_selected(request, spark, awkward_dir)


@pytest.mark.parametrize("query", JOBS)
def test_query_matches_sql_on_sample_data(sample_results, small_dir, query):
    assert_matches_sql(sample_results[query].result(), small_dir, JOBS[query])


@pytest.mark.parametrize("query", JOBS | STEPS)
def test_query_matches_sql_on_edge_case_data(awkward_results, awkward_dir, query):
    result = awkward_results[query].result()
    assert len(result) > 0
    assert_matches_sql(result, awkward_dir, (JOBS | STEPS)[query])
