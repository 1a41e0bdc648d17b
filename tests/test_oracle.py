"""Each job that SQL can state is compared with DuckDB over the same tables,
on the regular tables and on the small tables with nulls and repeated rows."""

from __future__ import annotations

import pytest

from contrail.plans import bookings_profile as bp
from contrail.plans import bookings_profile_sql as bp_sql
from contrail.plans import conversion as cv
from contrail.plans import conversion_sql as cv_sql
from contrail.plans import loading as ld
from contrail.plans import loading_sql as ld_sql
from contrail.plans import markets as mk
from contrail.plans import markets_sql as mk_sql
from contrail.plans import text_mining as tm
from contrail.plans import text_mining_sql as tm_sql
from contrail.plans import text_trends as tt
from contrail.plans import text_trends_sql as tt_sql
from tests.oracle import assert_same

CASES = [
    (tm.review_tokens, tm_sql.REVIEW_TOKENS_SQL),
    (tm.review_ngrams, tm_sql.REVIEW_NGRAMS_SQL),
    (tm.class_balance, tm_sql.CLASS_BALANCE_SQL),
    (tm.term_frequency_by_class, tm_sql.TERM_FREQUENCY_BY_CLASS_SQL),
    (tm.distinctive_words, tm_sql.DISTINCTIVE_WORDS_SQL),
    (tm.distinctive_bigrams, tm_sql.DISTINCTIVE_BIGRAMS_SQL),
    (tm.distinctive_trigrams, tm_sql.DISTINCTIVE_TRIGRAMS_SQL),
    (tm.distinctive_fourgrams, tm_sql.DISTINCTIVE_FOURGRAMS_SQL),
    (tm.positive_vocabulary, tm_sql.POSITIVE_VOCABULARY_SQL),
    (tm.negative_vocabulary, tm_sql.NEGATIVE_VOCABULARY_SQL),
    (tm.vocabulary_union, tm_sql.VOCABULARY_UNION_SQL),
    (tm.positive_phrase_counts, tm_sql.POSITIVE_PHRASE_COUNTS_SQL),
    (tm.negative_phrase_counts, tm_sql.NEGATIVE_PHRASE_COUNTS_SQL),
    (tm.phrase_frequency_histogram, tm_sql.PHRASE_FREQUENCY_HISTOGRAM_SQL),
    (tm.keyword_class_counts, tm_sql.KEYWORD_CLASS_COUNTS_SQL),
    (tm.keyword_drilldown_business_class, tm_sql.KEYWORD_DRILLDOWN_BUSINESS_CLASS_SQL),
    (tm.keyword_drilldown_website, tm_sql.KEYWORD_DRILLDOWN_WEBSITE_SQL),
    (tm.distinctive_words_by_status, tm_sql.DISTINCTIVE_WORDS_BY_STATUS_SQL),
    (bp.booking_value_counts, bp_sql.BOOKING_VALUE_COUNTS_SQL),
    (bp.booking_missing_count, bp_sql.BOOKING_MISSING_COUNT_SQL),
    (bp.lead_time_histogram, bp_sql.LEAD_TIME_HISTOGRAM_SQL),
    (bp.lead_time_density, bp_sql.LEAD_TIME_DENSITY_SQL),
    (bp.flight_duration_density, bp_sql.FLIGHT_DURATION_DENSITY_SQL),
    (bp.route_conversion_rates, bp_sql.ROUTE_CONVERSION_RATES_SQL),
    (bp.nonfinite_rows, bp_sql.NONFINITE_ROWS_SQL),
    (cv.stratified_split, cv_sql.STRATIFIED_SPLIT_SQL),
    (cv.stratified_folds, cv_sql.STRATIFIED_FOLDS_SQL),
    (cv.dummy_levels, cv_sql.DUMMY_LEVELS_SQL),
    (cv.booking_features_basic, cv_sql.BOOKING_FEATURES_BASIC_SQL),
    (cv.booking_features_log, cv_sql.BOOKING_FEATURES_LOG_SQL),
    (cv.booking_features_trimmed, cv_sql.BOOKING_FEATURES_TRIMMED_SQL),
    (cv.sensitivity_specificity, cv_sql.SENSITIVITY_SPECIFICITY_SQL),
    (cv.roc_auc, cv_sql.ROC_AUC_SQL),
    (cv.regular_grids, cv_sql.REGULAR_GRIDS_SQL),
    (mk.market_adjusted_drivers, mk_sql.MARKET_ADJUSTED_DRIVERS_SQL),
    (tt.term_rating_effect, tt_sql.TERM_RATING_EFFECT_SQL),
    (ld.load_bookings, ld_sql.CLEAN_BOOKINGS_SQL),
    (ld.load_review_export, ld_sql.LABELLED_REVIEWS_SQL),
]
IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001, digits=6)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), sql, odd, digits=6)
