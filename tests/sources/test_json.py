from tests.support import assert_rows_equal, create_df
from zvirka.sources.json import parse_responses

LEAF_FIELDS = {"school.id": "bigint", "school.kind.name": "string"}


def parse(spark, *bodies):
    return parse_responses(
        create_df(spark, "answer int, body string", enumerate(bodies)), LEAF_FIELDS
    )


def test_flattens_objects_and_preserves_array_positions(spark):
    body = """
        [{"school": {"id": 5000000000, "kind": {"name": " \\u044f\\n"}, "extra": [1]}}, 7, null, "{}", [{}],
         {"school": {"id": "7", "kind": null}}, {"school": {"id": 7.5, "kind": "text"}}, {"school": {"id": true}},
         {"school": {"id": 99999999999999999999, "kind": {"name": "007"}}}, {}] """
    items_df = parse(spark, body).items
    assert items_df.columns == ["answer", "item_no", "school_id", "school_kind_name"]
    null_rows = [(0, position, None, None) for position in (6, 7, 8, 10)]
    assert_rows_equal(
        items_df, [(0, 1, 5_000_000_000, " я\n"), (0, 9, None, "007"), *null_rows]
    )


def test_accepts_only_well_formed_arrays(spark):
    # These malformed response bodies are synthetic.
    invalid_bodies = [
        "",
        "[{}",
        "[{}] junk",
        "[{}][{}]",
        "[{}]]",
        "[{}],1",
        "[{},]",
        "[{'a': 1}]",
        "[NaN]",
        "<html>",
    ]
    parsed = parse(spark, None, '{"school": {}}', '"[]"', "[]", *invalid_bodies)
    assert parsed.items.isEmpty()
    reasons = [(0, "no body"), (1, "not an array"), (2, "not an array")]
    reasons += [
        (response_id, "not valid JSON")
        for response_id in range(4, 4 + len(invalid_bodies))
    ]
    assert_rows_equal(parsed.quarantine.select("answer", "reason"), reasons)
