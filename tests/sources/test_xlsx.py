from decimal import Decimal

from tests.support import assert_rows_equal, create_df, to_tuples
from tests.workbooks import row, build_workbook
from zvirka.sources.deliveries import (
    AMOUNT_HEADING,
    NAME_HEADING,
    PURPOSE_HEADING,
    parse_ledgers,
)

DONATION_HEADERS = row(1, NAME_HEADING, AMOUNT_HEADING)


def parse(spark, *workbooks):
    rows = [(workbook_id, *workbook) for workbook_id, workbook in enumerate(workbooks)]
    return parse_ledgers(
        create_df(spark, "workbook_id bigint, ledger string, content binary", rows)
    )


def test_reads_named_sheet_and_maps_columns_by_header(spark):
    rows = [
        row(1, AMOUNT_HEADING, "Примітка", PURPOSE_HEADING, NAME_HEADING),
        row(2, 10.300000000000001, None, None, "\t Іва & Ко "),
        row(3, None, "only a remark", " "),
        row(7, "сто", None, "Оренда", 12),
        row(8, 1.5e-05),
    ]
    ledgers = parse(
        spark,
        ("expenses", build_workbook({"cover": row(1, "x"), "salary": "".join(rows)})),
    )
    expected = [
        (2, "Іва & Ко", None, Decimal("10.30")),
        (7, "12", "Оренда", None),
        (8, None, None, Decimal("0.00")),
    ]
    assert_rows_equal(ledgers.expenses.drop("workbook_id", "ledger"), expected)


def test_reads_all_cell_types_from_first_sheet(spark):
    shared_strings = "<si><t>Іва_x000D_</t></si><si><r><t>Я</t></r><r><t>на</t></r><rPh><t>hint</t></rPh></si>"
    rows = (
        '<row><c t="s"><v>0</v></c><c><f>1+1</f><v>2</v></c></row>'
        '<row><c t="s"><v>1</v></c><c t="b"><v>1</v></c></row>'
        '<row><c t="str"><v>Ія</v></c><c t="e"><v>#N/A</v></c></row>'
        '<row><c/><c t="inlineStr"><is><t>5</t></is></c></row>'
    )
    content = build_workbook(
        {
            "first": DONATION_HEADERS + rows,
            "draft": DONATION_HEADERS + row(2, "decoy", 1),
        },
        shared_strings,
    )
    donations_df = parse(spark, ("donations", content)).donations.select(
        "sheet_row", "name", "amount"
    )
    assert_rows_equal(
        donations_df, [(2, "Іва\r", Decimal("2.00")), (3, "Яна", None), (4, "Ія", None)]
    )


def test_quarantines_invalid_workbooks_without_loading_partial_rows(spark):
    valid_workbook = build_workbook({"first": DONATION_HEADERS + row(2, "Іва", 1)})
    many_rows = "".join(row(row_no, "Іва", 1) for row_no in range(2, 12_000))
    ledgers = parse(
        spark,
        ("donations", None),
        ("donations", valid_workbook[:100]),
        ("expenses", valid_workbook),
        ("expenses", build_workbook({"salary": DONATION_HEADERS})),
        ("donations", build_workbook({"first": row(2, NAME_HEADING, AMOUNT_HEADING)})),
        (
            "donations",
            build_workbook({"first": DONATION_HEADERS + many_rows + "<row>"}),
        ),
        ("loans", valid_workbook),
        ("donations", valid_workbook),
    )
    reasons = [reason for _, _, reason in sorted(to_tuples(ledgers.quarantine))]
    prefixes = [
        "no content",
        "unreadable",
        "no sheet salary",
        "no heading",
        "no heading",
        "unreadable",
        "unknown kind",
    ]
    assert [
        reason[: len(prefix)] for reason, prefix in zip(reasons, prefixes, strict=True)
    ] == prefixes
    assert_rows_equal(
        ledgers.donations.union(ledgers.expenses).select("workbook_id"), [(7,)]
    )
