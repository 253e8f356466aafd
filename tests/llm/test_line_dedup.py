from sparkworks.llm import queries
from sparkworks.llm.line_dedup import drop_common_lines
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows

MENU = "Home | About"


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.common_line_removal(spark, data_dir)
    assert_matches_sql(result_df, queries.COMMON_LINE_REMOVAL_SQL, data_dir)


def test_edge_case_rows(spark):
    unchanged = {
        1: f"{MENU}\n{MENU}\nnine char\nÉtude number\n{'🌾' * 9}\n{'🌾' * 10}",
        3: "only in this one\nonly in this one\n",
        4: f"étude number\n\xa0{MENU}",
        5: "",
    }
    text_with_duplicates = f"first\n\v HOME | about\r\n nine char \nÉTUDE NUMBER\n{'🌾' * 9}\n{'🌾' * 10}\nlast"
    rows = [
        *unchanged.items(),
        (2, text_with_duplicates),
        (6, None),
        (7, MENU),
        (3, unchanged[3]),
        (None, MENU),
    ]
    expected = [
        (doc_id, text, text.count("\n") + 1, 0) for doc_id, text in unchanged.items()
    ]
    expected += [
        (2, f"first\n nine char \n{'🌾' * 9}\nlast", 7, 3),
        (6, "", 1, 0),
        (7, "", 1, 1),
    ]
    assert_rows(
        drop_common_lines(with_clashing_columns(documents(spark, rows))), expected
    )


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_threshold_uses_document_frequency_and_keeps_common_line_in_one_document(spark):
    rare_line = "in two documents"
    texts = {doc_id: f"{MENU}\n{doc_id}" for doc_id in range(1000)}
    texts |= {-1: f"{rare_line}\n{rare_line}", 1000: f"{MENU}\n" * 50_000 + rare_line}
    expected = [
        (-1, texts[-1], 2, 0),
        (0, texts[0], 2, 0),
        (1000, rare_line, 50_001, 50_000),
    ]
    expected += [(doc_id, str(doc_id), 2, 1) for doc_id in range(1, 1000)]
    assert_rows(drop_common_lines(documents(spark, texts), min_documents=3), expected)
