"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparkworks.cli import find_queries
from sparkworks.plans.staging import checkpoint
from sparkworks.queries import (
    corpus,
    employees,
    links,
    matrices,
    movies,
    points,
    products,
    quality,
    trips,
    videos,
)
from sparkworks.session import derived_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, assert_rows

SQL_BY_QUERY = {
    corpus.word_count_job: corpus.WORD_COUNT_SQL,
    corpus.stream_word_count: corpus.WORD_COUNT_SQL,
    corpus.word_count_single_space_job: corpus.SPACE_PIECE_COUNT_SQL,
    corpus.sorted_word_dictionary: corpus.WORD_DICTIONARY_SQL,
    corpus.line_byte_offsets: corpus.LINE_OFFSETS_SQL,
    corpus.word_postings_true_offsets: corpus.BYTE_OFFSET_POSTINGS_SQL,
    corpus.word_postings_nominal_offsets: corpus.NOMINAL_POSTINGS_SQL,
    corpus.inverted_index_job: corpus.INVERTED_INDEX_SQL,
    corpus.word_index_incremental_merge: corpus.WORD_FILE_INDEX_SQL,
    corpus.top_words: corpus.TOP_WORDS_SQL,
    corpus.corpus_file_summary: corpus.FILE_SUMMARY_SQL,
    corpus.distinctive_words_per_file: corpus.DISTINCTIVE_WORDS_SQL,
    corpus.word_collocations: corpus.COLLOCATIONS_SQL,
    corpus.keyword_file_search: corpus.KEYWORD_SEARCH_SQL,
    corpus.phrase_search: corpus.PHRASE_SEARCH_SQL,
    movies.genre_count_job: movies.GENRE_COUNT_SQL,
    movies.genre_pair_counts: movies.GENRE_PAIRS_SQL,
    movies.top_genres_per_year: movies.TOP_GENRES_PER_YEAR_SQL,
    videos.category_mean_ratings: videos.CATEGORY_RATINGS_SQL,
    videos.stream_top_rated_categories: videos.CATEGORY_RANKING_SQL,
    videos.top_rated_categories_job: videos.TOP_CATEGORIES_SQL,
    videos.top_videos_per_category: videos.TOP_VIDEOS_SQL,
    employees.salary_selection_job: employees.HIGH_SALARIES_SQL,
    employees.stream_salary_selection: employees.HIGH_SALARY_LINES_SQL,
    employees.top_paid_employees_job: employees.TOP_PAID_DISTINCT_SQL,
    employees.top_paid_keeping_repeats: employees.TOP_PAID_WITH_REPEATS_SQL,
    employees.stream_top_paid_current: employees.TOP_PAID_CURRENT_SQL,
    employees.employee_table_upsert: employees.CURRENT_EMPLOYEES_SQL,
    employees.top_paid_per_department: employees.TOP_PAID_PER_DEPARTMENT_SQL,
    employees.department_payroll: employees.DEPARTMENT_PAYROLL_SQL,
    employees.salary_change_history: employees.SALARY_HISTORY_SQL,
    products.product_lookup_side_file_job: products.SIDE_FILE_LOOKUP_SQL,
    products.product_lookup_without_broadcast: products.SIDE_FILE_LOOKUP_SQL,
    products.product_lookup_shared_folder_job: products.SHARED_FOLDER_LOOKUP_SQL,
    products.product_lookup_code_order_job: products.CODE_ORDER_LOOKUP_SQL,
    products.stream_product_lookup: products.NAMED_PRODUCT_LINES_SQL,
    products.product_code_four_joins_job: products.FOUR_JOINS_SQL,
    products.tagged_relations_secondary_sort: products.TAGGED_BY_CODE_SQL,
    products.code_table_upsert: products.CURRENT_CODES_SQL,
    products.category_price_summary: products.PRICE_SUMMARY_SQL,
    products.priciest_products_per_code: products.PRICIEST_PER_CODE_SQL,
    products.unmatched_code_audit: products.CODE_AUDIT_SQL,
    trips.weekday_trip_totals_job: trips.WEEKDAY_TOTALS_SQL,
    trips.stream_weekday_trip_totals: trips.WEEKDAY_TOTALS_DEDUPLICATED_SQL,
    trips.stream_weekly_trip_windows: trips.WEEKLY_TOTALS_SQL,
    trips.trip_table_load: trips.TRIP_LINE_STATUS_SQL,
    trips.daily_trip_table_merge: trips.DAILY_TOTALS_SQL,
    trips.trip_delivery_report: trips.DELIVERY_REPORT_SQL,
    trips.busiest_weekday_per_region: trips.BUSIEST_WEEKDAY_SQL,
    trips.region_running_trips: trips.RUNNING_TRIPS_SQL,
    matrices.matrix_add_job: matrices.MATRIX_SUM_SQL,
    matrices.stream_matrix_sum: matrices.MATRIX_SUM_SQL,
    matrices.matrix_multiply_job: matrices.MATRIX_PRODUCT_SQL,
    matrices.matrix_partial_products: matrices.PARTIAL_PRODUCTS_SQL,
    matrices.matrix_multiply_add: matrices.MULTIPLY_ADD_SQL,
    matrices.matrix_product_hot_spots: matrices.PRODUCT_HOT_SPOTS_SQL,
    matrices.matrix_gram: matrices.GRAM_SQL,
    matrices.matrix_power_iteration: matrices.POWER_ITERATION_SQL,
    links.pagerank_job: links.THREE_STEP_RANKS_SQL,
    links.pagerank_from_written_ranks: links.CONTINUED_RANKS_SQL,
    links.pagerank_resumable: links.TEN_STEP_RANKS_SQL,
    links.top_ranked_pages: links.TOP_PAGES_SQL,
    links.link_rank_contributions: links.RANK_CONTRIBUTIONS_SQL,
    links.page_link_degrees: links.PAGE_DEGREES_SQL,
    links.page_triangle_counts: links.TRIANGLE_COUNTS_SQL,
    points.kmeans_job: points.THREE_PASS_CENTRES_SQL,
    points.kmeans_from_written_centres: points.CONTINUED_CENTRES_SQL,
    points.nearest_centre_assignment: points.NEAREST_CENTRE_SQL,
    points.cluster_member_lists: points.MEMBER_LISTS_SQL,
    points.cluster_outliers: points.OUTLIERS_SQL,
    points.stream_cluster_totals: points.CLUSTER_DRIFT_SQL,
    quality.input_validation_report: quality.VALIDATION_REPORT_SQL,
}
ROWS_FOR_EMPTY_TABLES = {
    corpus.approx_vocabulary_size: [("corpus", "", 0, 0)],
    points.kmeans_job: [(0, 0.0, 0.0, 0), (1, 4.0, 4.0, 0)],
}
# Spark session config used to query each dataset.
CONF_BY_DATASET = {
    "sample": {},
    "odd": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, tmp_path_factory):
    empty_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), rows_per_table=0
    )
    return {"sample": data_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Provide a future per selected test. Queries run concurrently as small jobs leave cores idle."""
    sessions = {
        case: derived_session(spark, conf) for case, conf in CONF_BY_DATASET.items()
    }

    def run_query(case, query):
        return checkpoint(query(sessions[case], folders[case]))

    selected_params = [
        (item.callspec.params["case"], item.callspec.params["query"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {key: pool.submit(run_query, *key) for key in selected_params}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("case", ["sample", "odd"])
def test_query_matches_reference_sql(results, folders, case, query):
    assert_matches_sql(
        results[case, query].result(), SQL_BY_QUERY[query], folders[case]
    )


@pytest.mark.parametrize("query", find_queries().values())
@pytest.mark.parametrize("case", ["empty"])
def test_query_handles_empty_input(results, case, query):
    assert_rows(results[case, query].result(), ROWS_FOR_EMPTY_TABLES.get(query, []))
