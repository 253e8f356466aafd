"""End-to-end job tests, from text input to exact output lines. Malformed lines are synthetic."""

import pytest

from sparkworks.jobs import (
    corpus,
    employees,
    links,
    matrices,
    media,
    points,
    products,
    trips,
)
from sparkworks.jobs.validation import validate_inputs
from sparkworks.sources.records import MalformedLineError
from sparkworks.sources.versions import COMMIT_MARKER
from tests.support import assert_rows, read_part_files, read_output_lines, write_folder

CORPUS = {"a b+%.txt": "to be  or\ncafé to\n", "b.txt": " be To \n\n"}
STAFF = {
    "staff": "1|d1|3500000|on the threshold\n2|d1|3499999|just under\n3|d2| 5000000 |padded\n"
    "4|d2|4200000|tie\n5|d3|4200000|tie\n3|d2|5000000|padded\n6||9000000|short\n7|d1|n/a|bad\n"
}
MOVIES = {
    "movies": "1::A (1995)::Comedy|Drama\n2::B: C (2001)::Drama||Sci-Fi|Drama\n3::cut off\n"
}
VIDEOS = {
    "videos": "v1|x|x|People & Blogs|x|x|4.0\nv2|x|x|Music|x|x|5.0\n"
    "v3|x|x|Music|x|x|4.5\nv4|x||People|x|x|4.0625\n"
}
TRIPS = {
    "trips": "region,date,vehicles,trips\nR1,1/1/2015,10,100\nR1,01/08/2015,5,50\n"
    "R1,1/2/2015,7,70\nR2,1/4/2015,3,x\n"
}
SHOP = {
    "relation_a": "4|40|X\n1|100|K\n3|75|T\n2|250|K\n",
    "relation_b": "K|kitchen\nT|toys\nT|games\nG|garden\n",
}
MATRICES = {
    "matrix_a": "0 0 1\n0 1 2\n1 0 3\n1 1 4\n9\n",
    "matrix_b": "0 0 5\n0 1 -2\n1 0 7\n1 1 8\n",
}
LINKS = {"links": "0 1 2\n1 2 3\n2 1\n3\n"}
RANKS_AFTER_THREE_ITERATIONS = [(1, 0.3946328125), (2, 0.29515625), (3, 0.18890625)]
POINTS = {"points": "0 0\n1 1\n2 2\n4 4\n5 5\n9\n"}


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run(spark, tmp_path, out):
    """Run a job on a folder with the given files and return its output lines."""

    def run_job(job, files, **options):
        job(spark, write_folder(tmp_path / "in", files), out, **options)
        return read_output_lines(out)

    return run_job


def read_quarantine(spark, path):
    return spark.read.parquet(path).select("line", "status")


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (corpus.count_words, ["To\t1", "be\t2", "café\t1", "or\t1", "to\t2"]),
        (
            corpus.count_space_pieces,
            ["(,3)", "(To,1)", "(be,2)", "(café,1)", "(or,1)", "(to,2)"],
        ),
    ],
)
def test_word_count_writes_counts_and_fails_if_output_exists(run, job, expected):
    assert sorted(run(job, CORPUS)) == expected
    with pytest.raises(FileExistsError):
        run(job, CORPUS)


@pytest.mark.parametrize(
    "job",
    [corpus.count_words, corpus.build_inverted_index, products.name_products_in_folder],
)
def test_empty_input_folder_produces_empty_output(run, job):
    assert run(job, {}) == []


def test_inverted_index(run):
    assert sorted(run(corpus.build_inverted_index, CORPUS)) == [
        "To\tb.txt: 3 ",
        "be\ta b+%.txt: 3 b.txt: 0 ",
        "café\ta b+%.txt: 10 ",
        "or\ta b+%.txt: 6 ",
        "to\ta b+%.txt: 0 a b+%.txt: 15 ",
    ]


def test_dictionary_is_globally_sorted_across_part_files(run, out, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [*map(str, range(200)), "Z", "a", "é", "￮", "🌾"]
    lines = run(corpus.publish_dictionary, {"words": " ".join(words)})
    assert lines == [f"{word}\t1" for word in sorted(words, key=str.encode)]
    assert len(read_part_files(out)) > 1


def test_genre_counts_overwrite_previous_output_and_quarantine(spark, run, out):
    run(media.count_genres, {"movies": "9::Old::Western\nold and broken\n"})
    assert sorted(run(media.count_genres, MOVIES)) == [
        "Comedy\t1",
        "Drama\t3",
        "Sci-Fi\t1",
    ]
    assert_rows(
        read_quarantine(spark, f"{out}_quarantine/movies"),
        [("3::cut off", "too_short")],
    )


def test_fail_policy_raises_before_modifying_output(run, out):
    run(media.count_genres, {"movies": "9::Old::Western\n"}, on_error="fail")
    with pytest.raises(MalformedLineError, match="cut off"):
        run(media.count_genres, MOVIES, on_error="fail")
    assert read_output_lines(out) == ["Western\t1"]


def test_output_does_not_overwrite_input_or_unrelated_files(spark, tmp_path):
    movies_path = write_folder(tmp_path / "in", MOVIES)
    notes_path = write_folder(tmp_path / "notes", {"keep.txt": "mine"})
    for output_path in (movies_path, str(tmp_path), f"{notes_path}/../in/"):
        with pytest.raises(ValueError, match="would replace the input"):
            media.count_genres(spark, movies_path, output_path)
    for output_path in (notes_path, f"{notes_path}/keep.txt"):
        with pytest.raises(FileExistsError):
            media.count_genres(spark, movies_path, output_path)
    assert (tmp_path / "notes" / "keep.txt").read_text() == "mine"


def test_job_does_not_overwrite_quarantine_used_as_input(spark, run, out):
    run(media.count_genres, MOVIES)
    with pytest.raises(ValueError, match="would replace the input"):
        media.count_genres(spark, f"{out}_quarantine/movies", out)


def test_top_categories_are_sorted_ascending_and_rounded_half_up(run):
    assert run(media.find_top_categories, VIDEOS) == ["People 4.0313", "Music 4.7500"]
    assert run(media.find_top_categories, VIDEOS, k=1) == ["Music 4.7500"]


def test_salary_selection_skips_short_lines_and_quarantines_bad_values(spark, run, out):
    expected = [
        "1|3500000\t",
        "3|5000000\t",
        "3|5000000\t",
        "4|4200000\t",
        "5|4200000\t",
    ]
    assert sorted(run(employees.select_salaries, STAFF)) == expected
    assert_rows(
        read_quarantine(spark, f"{out}_quarantine/employees"),
        [("7|d1|n/a|bad", "bad_value")],
    )


def test_top_paid_records_are_sorted_by_ascending_salary(run):
    expected = ["5|d3|4200000|tie", "4|d2|4200000|tie", "3|d2|5000000|padded"]
    assert run(employees.find_top_paid, STAFF) == expected


def test_weekday_report(run):
    assert sorted(run(trips.total_trips_by_weekday, TRIPS)) == [
        "R1,FRI\t70,7",
        "R1,THR\t150,15",
    ]


def test_reloading_trips_overwrites_table_and_quarantine(spark, tmp_path, out):
    for _ in range(2):
        trips.load_trips(spark, write_folder(tmp_path / "in", TRIPS), out)
    assert_rows(
        spark.read.parquet(out).select("line_no", "trips"), [(2, 100), (3, 50), (4, 70)]
    )
    expected_rejects = [
        ("region,date,vehicles,trips", "bad_date"),
        ("R2,1/4/2015,3,x", "bad_number"),
    ]
    assert_rows(read_quarantine(spark, f"{out}_quarantine"), expected_rejects)


def test_lookup_from_separate_file(spark, tmp_path, out):
    input_path = write_folder(tmp_path / "in", SHOP)
    products.name_products(
        spark, f"{input_path}/relation_a", f"{input_path}/relation_b", out
    )
    expected = ["1\t100\tkitchen", "2\t250\tkitchen", "3\t75\tgames", "4\t40\tnull"]
    assert sorted(read_output_lines(out)) == expected


def test_lookups_in_shared_folder(run):
    expected = ["1\t100\tkitchen", "2\t250\tkitchen", "3\t75\tgames", "4\t40\t"]
    assert (
        sorted(run(products.name_products_in_folder, SHOP, strategy="shuffle"))
        == expected
    )
    sorted_lines = run(products.name_products_in_code_order, SHOP)
    assert (sorted(sorted_lines[:2]), sorted_lines[2:]) == (expected[:2], expected[2:])


def test_products_can_be_sorted_by_code_across_part_files(run, out, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = run(
        products.name_products_in_code_order, SHOP, across_files=True, strategy="merge"
    )
    assert [line[0] for line in lines] == ["1", "2", "3", "4"]
    assert len(read_part_files(out)) > 1


def test_writes_all_four_join_types(spark, tmp_path, out):
    input_path = write_folder(tmp_path / "in", SHOP)
    paths = (f"{input_path}/relation_a", f"{input_path}/relation_b")
    products.write_all_joins(spark, *paths, out)
    matched = [
        "(K,(id : 1, price : 100, code : K,kitchen))",
        "(K,(id : 2, price : 250, code : K,kitchen))",
        "(T,(id : 3, price : 75, code : T,games))",
        "(T,(id : 3, price : 75, code : T,toys))",
    ]
    right_only = "(G,(null,garden))"
    left_only = "(X,(id : 4, price : 40, code : X,null))"
    assert sorted(read_output_lines(f"{out}_join")) == matched
    assert sorted(read_output_lines(f"{out}_leftOuterJoin")) == [*matched, left_only]
    assert sorted(read_output_lines(f"{out}_rightOuterJoin")) == [right_only, *matched]
    assert sorted(read_output_lines(f"{out}_fullOuterJoin")) == [
        right_only,
        *matched,
        left_only,
    ]
    with pytest.raises(FileExistsError):
        products.write_all_joins(spark, *paths, out)

    products.write_all_joins(spark, *paths, f"{out}2", mark_optional=True)
    assert "(G,(Optional.empty,Optional[garden]))" in read_output_lines(
        f"{out}2_fullOuterJoin"
    )


def test_matrix_sum_and_product(run):
    matrix_sum = run(matrices.add_matrices, MATRICES, on_error="fail")
    assert sorted(matrix_sum) == ["0,0\t6", "0,1\t0", "1,0\t10", "1,1\t12"]
    files_with_backup = {**MATRICES, "matrix_a.bak": "0 0 100\nnot a cell\n"}
    product = run(matrices.multiply_matrices, files_with_backup, on_error="fail")
    assert sorted(product) == ["0,0\t19", "0,1\t14", "1,0\t43", "1,1\t26"]


def test_sorted_output_uses_lexicographic_key_order(run, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = {"cells": "".join(f"{i} 0 1\n" for i in range(30))}
    assert run(matrices.add_matrices, files, sort=True) == sorted(
        f"{i},0\t1" for i in range(30)
    )


def test_page_ranks(run):
    ranks = dict(map(float, line.split("\t")) for line in run(links.rank_pages, LINKS))
    assert ranks == pytest.approx(dict(RANKS_AFTER_THREE_ITERATIONS))


def test_pagerank_resumes_from_last_committed_iteration(spark, tmp_path):
    graph_path = write_folder(tmp_path / "in", LINKS)
    state_dir = tmp_path / "state"
    links.rank_pages_resumably(spark, graph_path, str(state_dir), iterations=2)
    write_folder(
        state_dir / "v000003-step-3" / "ranks", {"part-0.parquet": "half written"}
    )

    assert_rows(
        links.rank_pages_resumably(spark, graph_path, str(state_dir), 3),
        RANKS_AFTER_THREE_ITERATIONS,
    )
    assert_rows(
        links.rank_pages_resumably(spark, graph_path, str(state_dir), 3),
        RANKS_AFTER_THREE_ITERATIONS,
    )
    assert len(list(state_dir.glob(f"*/{COMMIT_MARKER}"))) == 3

    other_graph_path = write_folder(tmp_path / "other", {"links": "0 1\n"})
    with pytest.raises(ValueError, match="another graph"):
        links.rank_pages_resumably(spark, other_graph_path, str(state_dir))


def test_only_non_empty_clusters_are_written(run):
    initial_centroids = {0: (0, 0), 1: (4, 4), 2: (50, 50)}
    assert run(points.cluster_points, POINTS, start=initial_centroids) == [
        "0\t1.0 1.0",
        "1\t4.5 4.5",
    ]
    assert len(run(points.cluster_points, POINTS, k=3)) == 3


def test_validation_writes_report_and_rejected_lines(spark, tmp_path, out):
    inputs = {
        "employee_lines": write_folder(tmp_path / "staff", STAFF),
        "point_lines": write_folder(tmp_path / "points", POINTS),
    }
    validate_inputs(spark, inputs, out)
    expected_report = [
        ("employee_lines", "staff", 8, 6, 1, 1),
        ("point_lines", "points", 6, 5, 1, 0),
    ]
    assert_rows(spark.read.parquet(out), expected_report)
    assert_rows(
        spark.read.parquet(f"{out}_quarantine").select(
            "table_name", "file_name", "line", "status"
        ),
        [
            ("employee_lines", "staff", "6||9000000|short", "too_short"),
            ("employee_lines", "staff", "7|d1|n/a|bad", "bad_value"),
            ("point_lines", "points", "9", "too_short"),
        ],
    )
