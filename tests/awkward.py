"""Edge-case rows to append to the small tables. All names and texts are synthetic."""

from datetime import date, datetime
from decimal import Decimal

NAN = float("nan")
FIRST_ID = 5_000_000_000

REGISTRY_NAMES = [
    *(
        None,
        None,
        "",
        "—",
        "аб",
        "ба",
        "Ліцей Гамма",
        "Ліцей Гамма",
        "ЛІЦЕЙ ГАММА.",
        "Ліцей Дельта 📌",
    ),
    *(f"Школа вітрильного спорту № {number}" for number in (2, 3, 4, 22, 23)),
    *("Довга назва " * 60 + suffix for suffix in ("один", "два")),
]
TENDER_NAMES = [
    *(
        None,
        "",
        "«»",
        "а",
        "вба",
        "\tлiцeй гамма\xa0",
        "Ліцей Гамам",
        "Ліцей Гамам",
        "Ліцей Дельта",
        "ілцей дельат 📌",
    ),
    *(f"Школа вітрильного спорту № {number}" for number in (2, 2, 5, 32)),
    "Двога назва " + "Довга назва " * 59 + "одн",
]
CODES = [None, 12345, 123456, 1234567, 123456789, -123456, 1234567]
PERMIT_CODES = [
    None,
    "",
    "12345",
    "00123456",
    "123456",
    "01234567",
    " 01234567",
    "0123456A",
]
PERMIT_TEXTS = ["житло", "нежитлове", "Житло", "житлo", "не\nжитло і нежитло", "", None]
PEOPLE = [
    *(None, "", "...", "Ян", "Ія"),
    *(
        "Cоломко Іва",
        "соломко іва.",
        "Солмоко Іва",
        "Солмоко Івна",
        "Слмоко Івнаа",
        "Хто Інший",
    ),
]
DONORS = [*PEOPLE[:3], *PEOPLE[4:], ""]
AMOUNTS = [
    None,
    Decimal("-10.50"),
    Decimal("10.50"),
    Decimal("9999999999999999.99"),
    Decimal("0.01"),
]
DAYS = [
    None,
    date(2018, 1, 31),
    date(2018, 3, 2),
    date(2018, 3, 3),
    date(1969, 12, 20),
    date(1970, 1, 5),
]
SCORES = [
    "101,0",
    "101",
    " 101.000 ",
    "102,5",
    "0,0",
    "null",
    None,
    "",
    "1,2,3",
    "103\n",
    "-104",
    "٣",
    "1e2",
    "105,",
]
REGIONS = ["м.Київ", "м. Київ", "мхКиїв", "м.Київ і м.Київ", "null", None, ""]


def _generate_rows(
    count: int, id_column: str | None = None, copies: int = 1, **columns: list
) -> list[dict]:
    rows = [
        {name: values[i % len(values)] for name, values in columns.items()}
        for i in range(count)
    ]
    return [
        {**row, id_column: FIRST_ID + i // copies} if id_column else row
        for i, row in enumerate(rows)
    ]


_EXAMS = _generate_rows(
    120,
    outid=[f"made-up-{number}" for number in range(120)],
    regname=REGIONS + ["Лісова область"] * 2,
    ukrball100=SCORES,
    spaball100=["null", "junk", "111,0"],
    deuball100=["112,0", "null", None, "null", "null"],
)

ROWS = {
    "institutions": _generate_rows(
        2 * len(REGISTRY_NAMES),
        "university_id",
        university_name=REGISTRY_NAMES,
        university_edrpou=CODES,
        region_name=REGIONS[3:],
        education_type_name=["Університет"] * 20 + ["Коледж", "коледж", None],
    ),
    "tenders": _generate_rows(
        len(TENDER_NAMES) + 4,
        "tender_row",
        university_name=TENDER_NAMES,
        doporog_money_perc=[None, NAN, 0.0, 2.5, 3.5],
        all_money=[25_000.0, 35_000.0, 0.0, None, NAN, -1.0, 1e12],
    ),
    "permits": 2
    * _generate_rows(
        120,
        "permit_id",
        copies=3,
        edrpou=PERMIT_CODES,
        document=PERMIT_TEXTS,
        type_of_construction=[None, "", "житловий будинок", "склад", "склад"],
        issued_on=DAYS,
        received_at=[datetime(2018, 1, 1), datetime(2018, 6, 1)],
    ),
    "expenses": 2
    * _generate_rows(
        50, "payment_id", copies=2, name=PEOPLE[:7], amount=AMOUNTS, paid_on=DAYS
    ),
    "donations": 2
    * _generate_rows(
        70, "donation_id", copies=2, name=DONORS, amount=AMOUNTS, paid_on=DAYS
    ),
    "exams": _EXAMS + _EXAMS[:10],
    "admissions": _generate_rows(
        26,
        "entrant_row",
        ukr_mark=SCORES[:-1],
        inoz=[None, "111", "112.0", "112,00"],
        region=REGIONS[1:] + ["Лісова область"],
    ),
    "registry_responses": _generate_rows(
        8,
        "response_id",
        body=[
            None,
            "[]",
            '{"university": {"id": 1}}',
            '[{"university": {"id": 1',
            '[1, null, "text", [], {}, {"university": null}, {"university": {"id": "7"}}, {"university": {"id": 7.5}}]',
            f'[{{"university": {{"id": {FIRST_ID + 6}, "name": "Ліцей Дельта"}}}}]',
            f"""[{{"university": {{"id": {FIRST_ID + 7}, "name": "first"}}}},
                 {{"university": {{"id": {FIRST_ID + 7}, "name": "\\u041bіцей Дельта ", "edrpou": "00000007",
                   "financing_type": {{"name": "Державна"}}}}, "education_type": {{"name": "Інститут"}}}}]""",
            "<html></html>",
        ],
    ),
}
