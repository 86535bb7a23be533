"""Compare views and audits with hand-computed expected rows. All names, codes and misspellings are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, append_input_file, read_parquet_rows
from zvirka import cli
from zvirka.plans import (
    blind_spots,
    link_quality,
    mobility,
    near_scores,
    payroll,
    scores,
)
from zvirka.plans.explore import matches, values
from zvirka.sources.tables import ADMISSION_SCORES, EXAM_SCORES, SchemaError


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def test_sector_is_case_insensitive_and_null_for_blanks(spark, tmp_path):
    financing_types = ["Приватна", "приватна", " ПРИВАТНА ", "Державна", "", " ", None]
    data_dir = append_input_file(
        tmp_path,
        "institutions",
        [{"university_financing_type_name": name} for name in financing_types],
    )
    expected = ["private", "private", "private", "public", None, None, None]
    assert_rows_equal(
        values.institution_sectors(spark, data_dir), list(enumerate(expected, start=1))
    )


def test_permit_count_is_zero_without_permits_and_null_for_unmatched_buyer(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "institutions",
        rows(
            "university_name university_edrpou",
            ("Ліцей", 123456),
            ("Музей", 7),
            ("Театр", None),
        ),
    )
    append_input_file(
        tmp_path,
        "permits",
        [{"edrpou": code} for code in ("00123456", "00123456", None)],
    )
    data_dir = append_input_file(
        tmp_path,
        "tenders",
        [{"university_name": name} for name in ("ліцей", "Музей", "Театр", "Цирк")],
    )
    counts_df = matches.buyers_with_permit_counts(spark, data_dir).select(
        "university_name_x", "n_permits"
    )
    assert_rows_equal(
        counts_df, [("ліцей", 2), ("Музей", 0), ("Театр", 1), ("Цирк", None)]
    )


def test_permit_code_audit_classifies_defects(spark, tmp_path):
    append_input_file(tmp_path, "institutions", [{"university_edrpou": 123456}])
    codes = [
        "00123456",
        "99999999",
        "123456",
        "00 123456",
        "OO12З456",
        "abc",
        " ",
        None,
    ]
    permits = [
        {
            "edrpou": code,
            "type_of_construction": "житло" if code == "123456" else "склад",
        }
        for code in codes
    ]
    assert_rows_equal(
        blind_spots.permit_code_audit(
            spark, append_input_file(tmp_path, "permits", permits)
        ),
        [
            ("none", 2, 1, 0),
            ("length", 1, 1, 1),
            ("spaces", 1, 1, 0),
            ("letters", 2, 1, 0),
            ("missing", 2, 0, 0),
        ],
    )


def test_reports_purpose_variants_and_duplicate_deliveries(spark, tmp_path):
    salary_purpose = "Заробітна плата"
    redelivered_at = datetime(2018, 2, 2)
    append_input_file(
        tmp_path,
        "expenses",
        rows(
            "purpose amount",
            (salary_purpose, Decimal(10)),
            ("заробiтна плата.", Decimal(3)),
            ("Оренда", Decimal(9)),
        ),
    )
    append_input_file(
        tmp_path,
        "expenses",
        2 * rows("payment_id amount received_at", (1, Decimal(10), redelivered_at)),
    )
    data_dir = append_input_file(
        tmp_path, "donations", [{"amount": Decimal(5)}, {"amount": None}]
    )
    assert_rows_equal(
        blind_spots.salary_purpose_variants(spark, data_dir),
        [
            (salary_purpose, 3, Decimal("30.00"), True),
            ("заробiтна плата.", 1, Decimal("3.00"), False),
        ],
    )
    assert_rows_equal(
        blind_spots.repeated_delivery_excess(spark, data_dir),
        [
            ("salaries", 1, 2, Decimal("10.00"), Decimal("20.00")),
            ("donations", 2, 0, Decimal("5.00"), Decimal("0.00")),
        ],
    )


def test_reports_misspelled_regions_and_failed_subjects(spark, tmp_path):
    append_input_file(
        tmp_path,
        "exams",
        rows(
            "regname ukrball100 mathball100",
            ("Лісова область", "150,0", "0,0"),
            ("м.Київ", "160,0", "null"),
        ),
    )
    admissions = rows(
        "region ukr_mark",
        ("м. Київ", "150"),
        ("Лісова обл.", None),
        ("Лісова обл.", None),
        ("Кіїв", None),
        ("Марс", None),
    )
    data_dir = append_input_file(tmp_path, "admissions", admissions)
    suggestions = [("Лісова обл.", 2, "Лісова область", 0), ("Кіїв", 1, "м. Київ", 1)]
    assert_rows_equal(
        blind_spots.region_label_suggestions(spark, data_dir), suggestions
    )
    assert_rows_equal(
        blind_spots.failed_subject_sensitivity(spark, data_dir),
        [("zero", 1, 0, 0), ("untaken", 1, 1, 1)],
    )


def test_linkage_rules_are_scored_against_majority_label(spark, tmp_path):
    labelled_pairs = [
        ("Іва", "Іва", 1),
        ("Іва", "іва.", 1),
        ("Іва", "іва.", 1),
        ("Іва", "іва.", 0),
        ("Іва", "Іна", 0),
    ]
    labelled_pairs += [
        ("Іва", "Ія", 1),
        ("Іва", "Ія", 0),
        ("Іва", "Соломія", 1),
        ("Іва", None, 1),
        ("Іва", "Ївга", None),
    ]
    data_dir = append_input_file(
        tmp_path,
        "reviewed_pairs",
        rows(
            "kind left_name right_name same_entity",
            *(("person", *pair) for pair in labelled_pairs),
        ),
    )
    expected = [
        ("person", "raw", 1, 0, 2, 1, 1.0, 1 / 3),
        ("person", "cleaned", 2, 0, 1, 1, 1.0, 2 / 3),
    ]
    expected += [
        ("person", f"within_{edits}", 2, 1, 1, 0, 2 / 3, 2 / 3) for edits in (1, 2, 3)
    ]
    expected += [
        ("institution", rule, 0, 0, 0, 0, None, None)
        for rule in link_quality.RULE_MAX_DISTANCES
    ]
    assert_rows_equal(link_quality.linkage_rule_accuracy(spark, data_dir), expected)


def test_links_despite_one_score_mismatch_when_unambiguous(spark, tmp_path):
    taker_scores = [
        "101 1 1 5",
        "102 2 2 0",
        "103 3 3 5",
        "103 3 3 6",
        "104 4 5",
        "105 5 5 5",
        "106 6 6 5",
    ]
    entrant_scores = [
        "101 1 1 7",
        "102 2 2",
        "103 3 3 7",
        "104 4 6",
        "105 5 5 5",
        "105 5 5 6",
        "106 6 6 7",
        "106 6 6 7",
    ]
    append_input_file(
        tmp_path,
        "exams",
        [
            dict(zip(EXAM_SCORES, pattern.split(), strict=False))
            for pattern in taker_scores
        ],
    )
    append_input_file(
        tmp_path,
        "exams",
        [dict(zip(EXAM_SCORES, taker_scores[0].split(), strict=False))],
    )
    data_dir = append_input_file(
        tmp_path,
        "admissions",
        [dict(zip(ADMISSION_SCORES, p.split(), strict=False)) for p in entrant_scores],
    )
    links_df = near_scores.near_score_linkage(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        links_df, [("1", 1, "hist", 5.0, 7.0), ("2", 2, "hist", 0.0, None)]
    )
    assert read_parquet_rows(tmp_path / "out/rescue_report") == [
        {"n_rescued": 2, "n_ambiguous": 3, "n_unmatched": 1}
    ]


def test_computes_mobility_from_extract_files(spark, tmp_path):
    home_regions = ["м.Київ", "NA", "", None, 'з "комою",\r\n і\\рядком ']
    exams = [
        {"regname": region, "ukrball100": f"15{n},0", "deuball100": "170,5"}
        for n, region in enumerate(home_regions)
    ]
    append_input_file(
        tmp_path,
        "exams",
        [
            *exams,
            {
                "regname": "м.Київ",
                "ukrball100": "199,0",
                "spaball100": "junk",
                "fraball100": "120",
            },
        ],
    )
    admissions = [
        {"region": "м. Київ", "ukr_mark": f"15{n}", "inoz": "170.5"}
        for n in range(len(home_regions))
    ]
    data_dir = append_input_file(
        tmp_path,
        "admissions",
        [*admissions, {"region": "Лісова область", "ukr_mark": "199"}],
    )
    scores.exam_extract(spark, data_dir, str(tmp_path / "cut"))
    cli.main(
        [
            "mobility_from_extract",
            data_dir,
            str(tmp_path / "out"),
            "--extract-dir",
            str(tmp_path / "cut/exam_extract"),
        ]
    )
    expected = [
        ("м. Київ", "stayed", 1, 50),
        ("м. Київ", "moved", 1, 50),
        (None, None, 1, 100),
    ]
    expected += [
        (region, "moved", 1, 100) for region in home_regions[1:] if region is not None
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/regional_mobility")), expected
    )
    assert read_parquet_rows(tmp_path / "out/link_report") == [
        {"n_unique": 6, "n_ambiguous": 0, "n_unmatched": 0}
    ]
    assert [
        row["column_name"]
        for row in read_parquet_rows(tmp_path / "out/score_report")
        if row["n_unparsable"]
    ] == ["inozball100"]

    (tmp_path / "short.csv").write_text("outid,regname\n1,x\n")
    with pytest.raises(SchemaError, match="lacks ukrball100"):
        mobility.mobility_from_extract(spark, data_dir, str(tmp_path / "short.csv"))


def test_links_donors_by_initials_and_reordered_words(spark, tmp_path):
    staff = [
        "Коваль Іван Петрович",
        "Коваль Ігор Павлович",
        "Бондар О.М.",
        "Ткач Ольга Ольга",
        "Гончар Ян Янович",
    ]
    donors = [
        "Коваль І. П.",
        "Бондар Олена\u00a0Миколаївна",
        "Ольга Ткач Ольга",
        "Ольга Ткач Ткач",
        "Гончар Ян Янови",
    ]
    append_input_file(tmp_path, "expenses", [{"name": name} for name in staff])
    data_dir = append_input_file(
        tmp_path,
        "donations",
        [{"name": name} for name in [*donors, donors[0], "Коваль Інна Павлівна"]],
    )
    assert_rows_equal(
        payroll.donor_initials_linkage(spark, data_dir),
        [
            ("коваль і  п", "коваль іван петрович", "initials", 2, 2, 0),
            ("коваль і  п", "коваль ігор павлович", "initials", 2, 2, 0),
            ("бондар олена\u00a0миколаївна", "бондар о м", "initials", 1, 1, 0),
            ("ольга ткач ольга", "ткач ольга ольга", "same_words", 1, 1, 0),
        ],
    )
