"""Every job that has an equivalent SQL statement returns the same bag of rows as DuckDB does."""

from __future__ import annotations

import pytest

from tabulon.plans import absence, complaints, cup, fuel, graphs, medals, members, messages, streams, subscribers

from support import assert_same_bag, duck_rows, spark_rows

CASES = [
    (fuel.fuel_load_table, fuel.FUEL_LOAD_TABLE_SQL),
    (fuel.fuel_volume_by_distributor, fuel.FUEL_VOLUME_BY_DISTRIBUTOR_SQL),
    (fuel.fuel_top_volume, fuel.FUEL_TOP_VOLUME_SQL),
    (fuel.fuel_bottom_volume, fuel.FUEL_BOTTOM_VOLUME_SQL),
    (fuel.fuel_low_margin, fuel.FUEL_LOW_MARGIN_SQL),
    (fuel.distributor_top_volume, fuel.DISTRIBUTOR_TOP_VOLUME_SQL),
    (fuel.fuel_total_volume, fuel.FUEL_TOTAL_VOLUME_SQL),
    (fuel.fuel_volume_by_year, fuel.FUEL_VOLUME_BY_YEAR_SQL),
    (complaints.complaint_counts_by_company, complaints.COMPLAINT_COUNTS_BY_COMPANY_SQL),
    (fuel.fuel_stable_sort, fuel.FUEL_STABLE_SORT_SQL),
    (fuel.fuel_field_counts, fuel.FUEL_FIELD_COUNTS_SQL),
    (fuel.fuel_line_multiplicity, fuel.FUEL_LINE_MULTIPLICITY_SQL),
    (medals.medal_load_table, medals.MEDAL_LOAD_TABLE_SQL),
    (medals.medal_sport_totals_by_country, medals.MEDAL_SPORT_TOTALS_BY_COUNTRY_SQL),
    (medals.medal_country_totals_by_year, medals.MEDAL_COUNTRY_TOTALS_BY_YEAR_SQL),
    (medals.medal_totals_by_country, medals.MEDAL_TOTALS_BY_COUNTRY_SQL),
    (medals.medal_sport_years, medals.MEDAL_SPORT_YEARS_SQL),
    (medals.medal_athletes_by_country, medals.MEDAL_ATHLETES_BY_COUNTRY_SQL),
    (medals.medal_athletes_by_country_long, medals.MEDAL_ATHLETES_BY_COUNTRY_LONG_SQL),
    (members.member_row_cells_long, members.MEMBER_ROW_CELLS_LONG_SQL),
    (messages.message_author_sessions, messages.MESSAGE_AUTHOR_SESSIONS_SQL),
    (complaints.complaint_monthly_trend, complaints.COMPLAINT_MONTHLY_TREND_SQL),
    (graphs.compact_mutual_friends, graphs.COMPACT_MUTUAL_FRIENDS_SQL),
    (streams.message_live_language_windows, streams.MESSAGE_LIVE_LANGUAGE_WINDOWS_SQL),
    (cup.cup_team_records, cup.CUP_TEAM_RECORDS_SQL),
    (members.member_table_migration, members.MEMBER_TABLE_MIGRATION_SQL),
    (subscribers.subscriber_history, subscribers.SUBSCRIBER_HISTORY_SQL),
    (graphs.friend_suggestions, graphs.FRIEND_SUGGESTIONS_SQL),
    (subscribers.subscriber_type_moves, subscribers.SUBSCRIBER_TYPE_MOVES_SQL),
    (messages.message_watchlist_trend, messages.MESSAGE_WATCHLIST_TREND_SQL),
    (members.courses_taken_together, members.COURSES_TAKEN_TOGETHER_SQL),
    (medals.medal_facets, medals.MEDAL_FACETS_SQL),
    (medals.medal_total_squares, medals.MEDAL_TOTAL_SQUARES_SQL),
    (medals.parity_count, medals.PARITY_COUNT_SQL),
    (medals.sort_integer_tokens, medals.SORT_INTEGER_TOKENS_SQL),
    (cup.cup_matches_typed, cup.CUP_MATCHES_TYPED_SQL),
    (cup.cup_matches_in_year, cup.CUP_MATCHES_IN_YEAR_SQL),
    (cup.cup_team_stage_appearances, cup.CUP_TEAM_STAGE_APPEARANCES_SQL),
    (cup.cup_finals, cup.CUP_FINALS_SQL),
    (cup.cup_stage_team_crosstab, cup.CUP_STAGE_TEAM_CROSSTAB_SQL),
    (cup.cup_attendance_summary, cup.CUP_ATTENDANCE_SUMMARY_SQL),
    (cup.cup_max_away_goals_by_year, cup.CUP_MAX_AWAY_GOALS_BY_YEAR_SQL),
    (cup.cup_home_goals_by_team, cup.CUP_HOME_GOALS_BY_TEAM_SQL),
    (cup.cup_matches_with_host, cup.CUP_MATCHES_WITH_HOST_SQL),
    (cup.cup_top_host_goals, cup.CUP_TOP_HOST_GOALS_SQL),
    (cup.cup_host_won, cup.CUP_HOST_WON_SQL),
    (cup.cup_zero_years, cup.CUP_ZERO_YEARS_SQL),
    (cup.cup_tournament_year, cup.CUP_TOURNAMENT_YEAR_SQL),
    (cup.cup_most_matches, cup.CUP_MOST_MATCHES_SQL),
    (complaints.complaint_slices_union, complaints.COMPLAINT_SLICES_UNION_SQL),
    (complaints.complaint_slices_join, complaints.COMPLAINT_SLICES_JOIN_SQL),
    (complaints.complaint_sorted_by_zip, complaints.COMPLAINT_SORTED_BY_ZIP_SQL),
    (complaints.complaint_zip_stats, complaints.COMPLAINT_ZIP_STATS_SQL),
    (complaints.complaint_distinct, complaints.COMPLAINT_DISTINCT_SQL),
    (complaints.complaint_row_multiplicity, complaints.COMPLAINT_ROW_MULTIPLICITY_SQL),
    (complaints.complaint_thirteenth_row, complaints.COMPLAINT_THIRTEENTH_ROW_SQL),
    (complaints.complaint_table_save, complaints.COMPLAINT_TABLE_SAVE_SQL),
    (messages.message_table_load, messages.MESSAGE_TABLE_LOAD_SQL),
    (messages.message_counts_per_user, messages.MESSAGE_COUNTS_PER_USER_SQL),
    (messages.message_languages, messages.MESSAGE_LANGUAGES_SQL),
    (messages.message_non_english_users, messages.MESSAGE_NON_ENGLISH_USERS_SQL),
    (messages.message_word_count, messages.MESSAGE_WORD_COUNT_SQL),
    (messages.message_words_by_length, messages.MESSAGE_WORDS_BY_LENGTH_SQL),
    (messages.message_char_count, messages.MESSAGE_CHAR_COUNT_SQL),
    (messages.message_token_stats, messages.MESSAGE_TOKEN_STATS_SQL),
    (members.member_cells_put, members.MEMBER_CELLS_PUT_SQL),
    (members.member_cells_after_put, members.MEMBER_CELLS_AFTER_PUT_SQL),
    (members.member_cells_current, members.MEMBER_CELLS_CURRENT_SQL),
    (members.member_cells_versions, members.MEMBER_CELLS_VERSIONS_SQL),
    (members.member_row_get, members.MEMBER_ROW_GET_SQL),
    (members.member_family_get, members.MEMBER_FAMILY_GET_SQL),
    (members.member_cell_get, members.MEMBER_CELL_GET_SQL),
    (members.member_cells_scan, members.MEMBER_CELLS_SCAN_SQL),
    (members.member_scan_where, members.MEMBER_SCAN_WHERE_SQL),
    (members.member_scan_where_or_missing, members.MEMBER_SCAN_WHERE_OR_MISSING_SQL),
    (members.member_friend_edges, members.MEMBER_FRIEND_EDGES_SQL),
    (subscribers.subscribers_of_type, subscribers.SUBSCRIBERS_OF_TYPE_SQL),
    (subscribers.subscriber_paid_activity, subscribers.SUBSCRIBER_PAID_ACTIVITY_SQL),
    (subscribers.subscriber_apply_changes, subscribers.SUBSCRIBER_APPLY_CHANGES_SQL),
    (subscribers.subscriber_lookup, subscribers.SUBSCRIBER_LOOKUP_SQL),
    (graphs.mutual_friends, graphs.MUTUAL_FRIENDS_SQL),
    (graphs.sparse_matmul, graphs.SPARSE_MATMUL_SQL),
    (graphs.dimensioned_matmul, graphs.DIMENSIONED_MATMUL_SQL),
    (absence.absence_features, absence.ABSENCE_FEATURES_SQL),
    (absence.absence_label_index, absence.ABSENCE_LABEL_INDEX_SQL),
    (absence.absence_categorical_features, absence.ABSENCE_CATEGORICAL_FEATURES_SQL),
    (absence.absence_rule_metrics, absence.ABSENCE_RULE_METRICS_SQL),
    (streams.stream_message_landing, streams.STREAM_MESSAGE_LANDING_SQL),
    (streams.stream_word_count_per_batch, streams.STREAM_WORD_COUNT_PER_BATCH_SQL),
    (streams.stream_tracked_messages, streams.STREAM_TRACKED_MESSAGES_SQL),
    (streams.stream_tracked_word_count, streams.STREAM_TRACKED_WORD_COUNT_SQL),
    (streams.stream_words_by_length, streams.STREAM_WORDS_BY_LENGTH_SQL),
    (streams.stream_windowed_word_count, streams.STREAM_WINDOWED_WORD_COUNT_SQL),
    (streams.stream_batch_top_words, streams.STREAM_BATCH_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf_dir, job, sql):
    got = job(spark, sf_dir)
    want = duck_rows(duck, sql)
    assert_same_bag(spark_rows(got), want, job.__name__)
    assert len(got.columns) == len(duck.execute(sql).description)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_duck, odd_dir, job, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    got = job(spark, odd_dir)
    assert_same_bag(spark_rows(got), duck_rows(odd_duck, sql), job.__name__)
