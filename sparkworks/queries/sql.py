"""DuckDB expressions for the parsing rules, shared by the ``*_SQL`` constants."""


def words(expr: str) -> str:
    """Return SQL that splits a string into whitespace-delimited tokens."""
    return rf"regexp_extract_all({expr}, '[^ \t\r\n\f]+')"


def packed(expr: str, separator: str = "|") -> str:
    """Return SQL that splits a string on ``separator`` and drops empty tokens."""
    return f"regexp_extract_all({expr}, '[^{separator}]+')"


def split_positional(expr: str, separator: str) -> str:
    """Return SQL that splits on a single-character separator and drops trailing empty tokens."""
    return f"string_split(rtrim({expr}, '{separator}'), '{separator}')"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing characters from U+0000 to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def integer(expr: str) -> str:
    """Return SQL that parses a string as a BIGINT, or null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}'), TRY_CAST({expr} AS BIGINT), NULL)"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite DOUBLE, or null if invalid."""
    matches = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if({matches} AND isfinite({value}), {value}, NULL)"


def date(expr: str) -> str:
    """Return SQL that parses a month/day/year string as a DATE, or null if invalid."""
    matches = f"regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    value = f"try_strptime({expr}, '%m/%d/%Y')::DATE"
    return f"if({matches} AND {expr} NOT LIKE '%/0000', {value}, NULL)"
