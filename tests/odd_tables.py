"""Generate test tables with edge-case rows and hot keys. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import line, write_line_table

COMMON_EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "\t",
    "|",
    "||||||||",
    ",,,,",
    "::::::",
    "header|a|b|c,d,e,f g h::i::j",
]
INTEGERS = [
    "0",
    "-0",
    "+7",
    "007",
    "-3",
    "4000000000",
    "",
    " 5",
    "5 ",
    "1.0",
    "1e3",
    "٣",
    "9" * 19,
]
NUMBERS = [
    *("4.5", "5.", ".5", "-1", "+2e-1", " 3 "),
    *("NaN", "Infinity", "1e999", "4,5", "1d", ".", ""),
]
DATES = [
    *("1/1/2024", "01/08/2024", "2/29/2024", "12/31/2023", "1/7/2024", "10/10/1582"),
    *(
        "2/29/2023",
        "13/1/2024",
        "0/1/2024",
        "1/5/24",
        "1/1/0000",
        " 1/1/2024",
        "2024-01-01",
        "",
    ),
]
WORDS = [
    *("Z", "a", "10", "2", "café", "café", "🌾", "x🌾y", "￮", "한글", "a b"),
    *("\x0b", "\x0bin\x01", "mid\x0bdle", "comma,", "null", " "),
]
WORD_SEPARATORS = [" ", " ", " ", "  ", "\t", "\f", " \r "]
CELL_VALUES = ["0", "-2", "3", "70000", ""]
MATRIX_FILES = [
    "matrix_a",
    "matrix_b",
    "matrix_b",
    "matrix_c",
    "matrix_a.bak",
    "Matrix_B",
]
CODES = ["1", "01", "1 ", "k0", "T", "unlisted", ""]


def write_edge_case_tables(folder, rows_per_table=160):
    """Write all test tables as Parquet. If ``rows_per_table`` is 0, every table is empty."""
    rng = random.Random(7)

    def skewed_choice(hot_value, values):
        return hot_value if rng.random() < 0.4 else rng.choice(values)

    def random_amount(scale):
        return (
            rng.choice(INTEGERS)
            if rng.random() < 0.25
            else str(rng.randrange(1, 9) * scale)
        )

    def join_tokens(tokens):
        return rng.choice(["", "", " "]) + "".join(
            token + rng.choice(WORD_SEPARATORS) for token in tokens
        )

    def join_fields(separator, *fields):
        return separator.join(fields) + rng.choice(
            ["", "", separator, f"{separator}extra"]
        )

    def skewed_sample(values, max_size):
        return [
            skewed_choice(values[0], values) for _ in range(rng.randrange(max_size + 1))
        ]

    def random_coordinate():
        return rng.choice(NUMBERS) if rng.random() < 0.2 else f"{rng.uniform(0, 5):.3f}"

    def random_index():
        return skewed_choice("0", ["01", "+2", "x", *map(str, range(30))])

    def random_line_ending():
        return skewed_choice("\n", ["\r\n", None])

    line_factories = {
        "corpus_lines": lambda: join_tokens(skewed_sample(["the", *WORDS], 8)),
        "employee_lines": lambda: join_fields(
            "|",
            skewed_choice("7", [" 007\t", "T-17", *map(str, range(25))]),
            skewed_choice("D0", ["d0", " ", "", " D1 "]),
            rng.choice(["", " "]) + random_amount(875_000),
            rng.choice(["Ana", " Ana ", "Bo", " "]),
        ),
        "product_lines": lambda: join_fields(
            "|", random_amount(1), random_amount(10), skewed_choice("K0", CODES)
        ),
        "code_lines": lambda: join_fields(
            "|",
            skewed_choice("K0", [*CODES[:-2], "", "unused"]),
            rng.choice(["toys", "null", " ", "", "é"]),
        ),
        "movie_lines": lambda: join_fields(
            "::",
            "1",
            skewed_choice(
                "A (1999)",
                ["B: (2001) \t", "C::D (2001)", "E (1999) (0042)", "F", "G (19999)"],
            ),
            "|".join(
                skewed_sample(["Drama", "drama", " Drama", "Epic", "", ":", "Zoo"], 4)
            ),
        ),
        "video_lines": lambda: join_fields(
            "|",
            skewed_choice("v1", ["", "v2", "V3", "v4", "v10"]),
            *(
                "",
                "x",
                "&".join(
                    skewed_sample(["Music", " Music ", "music", " ", "", "Pets"], 3)
                ),
                "",
                "",
            ),
            rng.choice(NUMBERS),
        ),
        "trip_lines": lambda: join_fields(
            ",",
            skewed_choice("R0", ["", "r0", " R0", "R1"]),
            skewed_choice(DATES[0], DATES),
            random_amount(1),
            random_amount(10),
        ),
        "matrix_lines": lambda: join_tokens(
            [random_index(), random_index(), rng.choice(CELL_VALUES)]
        ),
        "link_lines": lambda: join_tokens(
            [random_index() for _ in range(rng.randrange(5))]
        ),
        "point_lines": lambda: skewed_choice(
            "0 0",
            [
                "-0 0.0",
                "2 2",
                *[join_tokens([random_coordinate(), random_coordinate()])] * 9,
            ],
        ),
    }
    file_names_by_table = {
        "product_lines": ["relation_a", "old_relation_a.txt", "RELATION_A"],
        "code_lines": ["relation_b", "RELATION_A", "not_relation_a"],
        "matrix_lines": MATRIX_FILES,
    }
    for table, make_line in line_factories.items():
        file_names = file_names_by_table.get(
            table, ["big.txt", "B.txt", "a b+c%20.txt", "é.txt", "￮", "🌾"]
        )
        texts = [make_line() for _ in range(rows_per_table)] + (
            COMMON_EDGE_CASE_LINES if rows_per_table else []
        )
        line_numbers = rng.sample(range(1, 1000), len(texts))
        rows = [
            line(
                text,
                skewed_choice(file_names[0], file_names),
                line_no,
                rng.randrange(40) / 4,
                random_line_ending(),
            )
            for text, line_no in zip(texts, line_numbers)
        ]
        redelivered = rows[::5] + rows[:1] * 30 if table == "trip_lines" else []
        write_line_table(folder / f"{table}.parquet", rows + redelivered)

    phrases = [
        None,
        " ",
        "the",
        "the the",
        " the \ta ",
        "the a",
        "a the",
        "THE",
        "🌾",
        "absent the",
    ]
    vectors = [[float(rng.randrange(3))] * 64 for _ in range(20)]
    vectors += [None, [], [1.0] * 63, [float("nan")] * 64, [None] * 64]
    structured_tables = {
        "search_phrases": pa.table(
            {"phrase_id": range(len(phrases)), "phrase": phrases}
        ),
        "start_centres": pa.table(
            {
                "centre_id": [5, -1, 2, 9],
                "x": [0.0, 4.0, float("nan"), 50.0],
                "y": [0.0, 4, 1, 50],
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(len(vectors)),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
    }
    for name, table in structured_tables.items():
        pq.write_table(
            table if rows_per_table else table[:0], folder / f"{name}.parquet"
        )
    return str(folder)
