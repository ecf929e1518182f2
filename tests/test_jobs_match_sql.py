"""Every job with a DuckDB statement gives exactly the statement's rows (as multisets).

Run over the smallest tables and over the odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from revlens.plans import app_job, changes, complaints, global_job, quality, reports, steps, storage
from tests.helpers import same_rows

CASES = [
    (global_job.global_bigram_top1000, global_job.GLOBAL_BIGRAM_TOP1000_SQL),
    (global_job.bigram_counts_by_rating, global_job.BIGRAM_COUNTS_BY_RATING_SQL),
    (global_job.distinct_bigram_pairs, global_job.DISTINCT_BIGRAM_PAIRS_SQL),
    (global_job.global_trigram_top1000, global_job.GLOBAL_TRIGRAM_TOP1000_SQL),
    (global_job.bigram_review_frequency, global_job.BIGRAM_REVIEW_FREQUENCY_SQL),
    (global_job.bigram_mentions, global_job.BIGRAM_MENTIONS_SQL),
    (global_job.polarized_bigrams, global_job.POLARIZED_BIGRAMS_SQL),
    (global_job.monthly_top_bigrams, global_job.MONTHLY_TOP_BIGRAMS_SQL),
    (app_job.app_bigram_top10, app_job.APP_BIGRAM_TOP10_SQL),
    (app_job.bigram_counts_by_app_rating, app_job.BIGRAM_COUNTS_BY_APP_RATING_SQL),
    (app_job.latest_app_bigram_top10, app_job.LATEST_APP_BIGRAM_TOP10_SQL),
    (app_job.order_app_report, app_job.ORDER_APP_REPORT_SQL),
    (app_job.app_rating_slice, app_job.APP_RATING_SLICE_SQL),
    (app_job.rating_distribution_by_app, app_job.RATING_DISTRIBUTION_BY_APP_SQL),
    (app_job.app_distinctive_bigrams, app_job.APP_DISTINCTIVE_BIGRAMS_SQL),
    (steps.normalize_reviews, steps.NORMALIZE_REVIEWS_SQL),
    (steps.drop_incomplete_reviews, steps.DROP_INCOMPLETE_REVIEWS_SQL),
    (steps.clean_review_text, steps.CLEAN_REVIEW_TEXT_SQL),
    (steps.drop_short_text, steps.DROP_SHORT_TEXT_SQL),
    (steps.tokenize_reviews, steps.TOKENIZE_REVIEWS_SQL),
    (steps.remove_stop_words, steps.REMOVE_STOP_WORDS_SQL),
    (steps.review_bigrams, steps.REVIEW_BIGRAMS_SQL),
    (steps.bigram_occurrences, steps.BIGRAM_OCCURRENCES_SQL),
    (steps.valid_bigram_occurrences, steps.VALID_BIGRAM_OCCURRENCES_SQL),
    (steps.review_row_counts, steps.REVIEW_ROW_COUNTS_SQL),
    (steps.list_apps, steps.LIST_APPS_SQL),
    (steps.read_review_columns, steps.READ_REVIEW_COLUMNS_SQL),
    (quality.dedupe_exact_rows, quality.DEDUPE_EXACT_ROWS_SQL),
    (quality.latest_review_versions, quality.LATEST_REVIEW_VERSIONS_SQL),
    (quality.late_review_report, quality.LATE_REVIEW_REPORT_SQL),
    (reports.top_bigrams_for_rating, reports.TOP_BIGRAMS_FOR_RATING_SQL),
    (reports.signed_driver_counts, reports.SIGNED_DRIVER_COUNTS_SQL),
    (reports.global_diverging_drivers, reports.GLOBAL_DIVERGING_DRIVERS_SQL),
    (reports.report_csv_roundtrip, global_job.GLOBAL_BIGRAM_TOP1000_SQL),
    (reports.scaling_report, reports.SCALING_REPORT_SQL),
    (reports.stage_time_breakdown, reports.STAGE_TIME_BREAKDOWN_SQL),
    (reports.scaling_forecast, reports.SCALING_FORECAST_SQL),
    (complaints.app_complaint_similarity, complaints.APP_COMPLAINT_SIMILARITY_SQL),
    (complaints.complaint_causes_by_app, complaints.COMPLAINT_CAUSES_BY_APP_SQL),
    (complaints.release_regressions, complaints.RELEASE_REGRESSIONS_SQL),
    (changes.stop_list_impact, changes.STOP_LIST_IMPACT_SQL),
    (changes.phrase_example_reviews, changes.PHRASE_EXAMPLE_REVIEWS_SQL),
    (changes.reply_rating_change, changes.REPLY_RATING_CHANGE_SQL),
    (storage.write_reviews_parquet, "SELECT * FROM app_reviews"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, duck_factory, folder, job, sql):
    root = f"{data_dir}/{folder}"
    con = duck_factory(root)
    ok, got, want = same_rows(job(spark, root), con, sql)
    assert ok, (len(got), len(want), sorted(set(got) - set(want), key=repr)[:3], sorted(set(want) - set(got), key=repr)[:3])


def test_flagship_matches_sql_at_sf001(spark, data_dir, duck_factory):
    root = f"{data_dir}/sf0.01"
    con = duck_factory(root)
    ok, got, want = same_rows(global_job.global_bigram_top1000(spark, root), con, global_job.GLOBAL_BIGRAM_TOP1000_SQL)
    assert ok and len(got) == 1000
