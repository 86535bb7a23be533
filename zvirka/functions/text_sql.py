"""DuckDB SQL for text cleaning, edit distance and score parsing.

The ``*_sql`` modules are simple reference implementations of the jobs, using all-pairs comparison where needed. They
are meant for validating results on small tables, and no job runs them.
"""

WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]+"


def folded(name: str) -> str:
    """Return SQL that lowercases an institution name and replaces homoglyphs."""
    return f"translate(lower({name}), 'acxilo0hm1', 'асхііоонмі')"


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$', '', 'g')"


def strip_punctuation_sql(text: str) -> str:
    """Return SQL that replaces punctuation with spaces, then trims."""
    return trim_sql(rf"regexp_replace({text}, '[\p{{P}}=+|$^]', ' ', 'g')")


def clean_institution_name_sql(name: str) -> str:
    """Return SQL that normalises an institution name."""
    return strip_punctuation_sql(folded(name))


def clean_person_name_sql(name: str) -> str:
    """Return SQL that normalises a payee or donor name."""
    return strip_punctuation_sql(f"replace(lower({name}), 'c', 'с')")


def pad_code_sql(code: str) -> str:
    """Return SQL that restores the leading zeros of a legal-entity code."""
    return f"if(length({code}::VARCHAR) IN (6, 7), lpad({code}::VARCHAR, 8, '0'), {code}::VARCHAR)"


def score(text: str) -> str:
    """Return SQL that parses a score as a double, giving null if it is invalid."""
    number = f"try_cast(replace({text}, ',', '.') AS DOUBLE)"
    return f"if(regexp_full_match({text}, ' *[0-9]+([.,][0-9]+)? *'), {number}, NULL)"


def fuzzy_name_pairs_sql(
    left_query: str, right_query: str, max_distance: int = 2
) -> str:
    """Return SQL that fuzzy-joins two single-column queries within ``max_distance``, as ``a``, ``b`` and ``distance``.

    DuckDB's distance functions count bytes, and none implements optimal string alignment. Pairs are therefore prefiltered
    on an ASCII mapping of the names, which never increases their distance. The remaining pairs are aligned exhaustively.
    """
    ascii_chars = "[chr(33 + unicode(letter) % 90) FOR letter IN string_split(name, '') IF letter != '']"
    ascii_form = f"array_to_string({ascii_chars}, '')"
    return f"""
    WITH RECURSIVE
    lefts AS MATERIALIZED (SELECT DISTINCT name, {ascii_form} AS form FROM ({left_query}) t(name) WHERE name IS NOT NULL),
    rights AS MATERIALIZED (SELECT DISTINCT name, {ascii_form} AS form FROM ({right_query}) t(name) WHERE name IS NOT NULL),
    alignment(a, b, i, j, cost) AS (
        SELECT l.name, r.name, 0, 0, 0 FROM lefts l, rights r
        WHERE CASE WHEN abs(length(l.form) - length(r.form)) <= {max_distance}
                   THEN levenshtein(l.form, r.form) <= {2 * max_distance} END
        UNION
        SELECT * FROM (
            SELECT a, b, i + di AS i, j + dj AS j, cost + (NOT (di = 1 AND dj = 1 AND a[i + 1] = b[j + 1]))::INT AS cost
            FROM alignment, (VALUES (1, 1), (1, 0), (0, 1), (2, 2)) step(di, dj)
            WHERE di < 2 OR (a[i + 1] = b[j + 2] AND a[i + 2] = b[j + 1]))
        WHERE i <= length(a) AND j <= length(b) AND cost + abs(length(a) - i - length(b) + j) <= {max_distance})
    SELECT a, b, min(cost) AS distance FROM alignment WHERE i = length(a) AND j = length(b) GROUP BY a, b"""
