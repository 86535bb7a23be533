import regex
from pyspark.sql import functions as F

from tests.support import evaluate_expression, create_df, get_physical_plan
from zvirka.functions import text
from zvirka.functions.logic import any_column, column, if_else
from zvirka.functions.trigrams import trigram_similarity

# The misspellings in this file are synthetic.
INSTITUTIONS = {
    "Шк0ла №10": "школа №іо",
    "ACXILO0HM1": "асхііоонмі",
    "«put», b": "put   b",
    "\t\xa0здоров`я <2>\u2003\n": "здоров`я <2>",
    "а=б+в|г$д^е_ж": "а б в г д е ж",
    "и\u0306 📌": "и\u0306 📌",
    "—": "",
    None: None,
}


def test_institution_names_are_normalized_and_trimmed(spark):
    assert (
        evaluate_expression(spark, text.clean_institution_name, INSTITUTIONS)
        == INSTITUTIONS
    )


def test_clean_institution_name_is_idempotent(spark):
    cleaned_names = set(INSTITUTIONS.values())
    assert evaluate_expression(spark, text.clean_institution_name, cleaned_names) == {
        name: name for name in cleaned_names
    }


def test_latin_c_is_the_only_homoglyph_replaced_in_person_names(spark):
    expected = {"Cac 10.": "сaс 10", "Лук’ян": "лук ян", "Лукʼян": "лукʼян", None: None}
    assert evaluate_expression(spark, text.clean_person_name, expected) == expected


def test_fold_lookalikes_accepts_custom_mapping(spark):
    expected = {"^B]": "xby", "-": "z"}
    assert (
        evaluate_expression(
            spark, lambda name: text.fold_lookalikes(name, ("^]-", "xyz")), expected
        )
        == expected
    )


def test_whitespace_matches_unicode_property():
    assert list(text.WHITE_SPACE) == regex.findall(
        r"\p{White_Space}", "".join(map(chr, range(0x110000)))
    )


def test_cleaning_uses_no_python_udf(spark):
    cleaned_df = spark.range(1).select(
        text.clean_institution_name(F.col("id").cast("string"))
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_replace_first_substitutes_literal_for_first_match_only(spark):
    expected = {"a.b\na.b": "$1\\\na.b", "axb": "axb", None: None}
    assert (
        evaluate_expression(
            spark, lambda value: text.replace_first(value, r"(a)\.b", "$1\\"), expected
        )
        == expected
    )


def test_pad_left_never_truncates(spark):
    expected = {"7": "007", "": "000", "1234": "1234", None: None}
    assert (
        evaluate_expression(spark, lambda code: text.pad_left(code, 3, "0"), expected)
        == expected
    )


def test_tokenizes_latin_runs_words_and_numbers(spark):
    assert evaluate_expression(spark, text.latin_runs, ["ABвcd c", ""]) == {
        "ABвcd c": ["AB", "cd", "c"],
        "": [],
    }
    assert evaluate_expression(spark, text.words, [" а\xa0 б\n"]) == {
        " а\xa0 б\n": ["а", "б"]
    }
    assert evaluate_expression(spark, text.folded_words, ["Лук'ян-0с"]) == {
        "Лук'ян-0с": ["лукян", "ос"]
    }
    numbers = {"шк0ла 7 ім. 0. 1ва №10": ["10", "7"]}
    assert evaluate_expression(spark, text.standalone_numbers, numbers) == numbers


def test_if_else_returns_null_for_null_condition(spark):
    expected = {"a": "yes", "b": "no", None: None}
    assert (
        evaluate_expression(
            spark, lambda value: if_else(value == "a", "yes", "no"), expected
        )
        == expected
    )


def test_any_column_handles_nulls_and_dotted_column_names(spark):
    df = create_df(
        spark, "`a.b` string, c string", [(None, "x"), (None, None), ("y", "y")]
    )
    result_df = df.select(
        column("a.b"), any_column(["a.b", "c"], lambda value: value == "x")
    )
    assert [is_match for _, is_match in result_df.collect()] == [True, False, False]


def test_common_prefix_suffix_and_trigrams_count_code_points(spark):
    other = F.lit("а📌вг")
    prefix_lengths = {"а📌вг": 4, "а📌": 2, "а📌вгд": 4, "": 0, "я": 0}
    assert (
        evaluate_expression(
            spark, lambda value: text.common_prefix_length(value, other), prefix_lengths
        )
        == prefix_lengths
    )
    assert evaluate_expression(
        spark, lambda value: text.common_suffix_length(value, other), ["я📌вг"]
    ) == {"я📌вг": 3}
    similarities = {"а📌в": 0.5, "а📌вг": 1.0, "а📌вга📌вг": 0.5, "а": 0.0, None: 0.0}
    assert (
        evaluate_expression(
            spark, lambda value: trigram_similarity(value, other), similarities
        )
        == similarities
    )
