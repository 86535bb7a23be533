from tests.support import assert_rows_equal, create_df
from zvirka.operators.profile import column_profile, uniqueness
from zvirka.operators.statistics import fit_linear_regressions


def test_regression_returns_null_for_undefined_statistics_on_zero_variance(spark):
    points = [
        *(("constant x", 3, 0.1, y, 0.0) for y in (1.0, 2.0, 4.0)),
        *(("constant y", 3, x, 0.1, 0.0) for x in (1.0, 2.0, 4.0)),
        ("one point", 1, 1.0, 1.0, 0.0),
        ("far from zero", 2, 1e9, 1.0, 0.0),
        ("far from zero", 5, 1e9 + 1, 3.0, 0.0),
    ]
    assert_rows_equal(
        fit_linear_regressions(
            create_df(
                spark,
                "chart string, n bigint, x double, y double, y_var double",
                points,
            ),
            "chart",
        ),
        [
            ("constant x", 9, None, None, None),
            ("constant y", 9, None, 0.0, 0.1),
            ("one point", 1, None, None, None),
            ("far from zero", 7, 1.0, 2.0, 1 - 2e9),
        ],
    )


def test_profiling_supports_special_characters_in_column_names(spark):
    df = create_df(spark, "`it's a.b` double", [float("nan"), None, 2.0, 2.0])
    assert_rows_equal(column_profile(df), [("it's a.b", "double", 4, 2, 2.0, None)])
    assert_rows_equal(uniqueness(df), [("it's a.b", 4, 3, False)])
