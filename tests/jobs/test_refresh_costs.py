"""Tests for how much data a registry refresh shuffles. All names and registry responses are fictional."""

import json

from tests.support import assert_rows_equal, append_input_file, create_df
from zvirka.plans.procurement import PRIVATE
from zvirka.plans.refresh import relink_after_refresh
from zvirka.sources.batches import KeyedTable


def test_relink_does_not_shuffle_unaffected_institutions(
    without_broadcasts, meter, tmp_path
):
    unaffected_institutions = 3_000 * [{"university_financing_type_name": PRIVATE}]
    append_input_file(
        tmp_path,
        "institutions",
        [{"university_name": "Ліцей Гамма"}, *unaffected_institutions],
    )
    append_input_file(
        tmp_path,
        "tenders",
        [{"university_name": name} for name in ("Ліцей Гамма", "Музей флоту")],
    )
    renamed_institution = {
        "university": {
            "id": 1,
            "name": "Музей флота",
            "financing_type": {"name": "Державна"},
        },
        "education_type": {"name": "Університет"},
    }
    data_dir = append_input_file(
        tmp_path, "registry_responses", [{"body": json.dumps([renamed_institution])}]
    )
    changes, cost = meter.measure(
        lambda: relink_after_refresh(without_broadcasts, data_dir).toArrow()
    )
    assert_rows_equal(changes, [(1, 1, "removed", 0), (1, 2, "added", 1)])
    assert cost.shuffled < len(unaffected_institutions) / 2


def test_added_after_excludes_superseded_rows(spark, tmp_path):
    schema = "id bigint, name string"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(3, "e")]]
    ):
        table.merge(
            batch_id,
            create_df(spark, schema, rows),
            withdraw=create_df(spark, schema, rows),
        )
    assert_rows_equal(table.read(before=1), [(1, "a"), (2, "b")])
    assert_rows_equal(table.added_after(0), [(2, "c"), (3, "e")])
    assert_rows_equal(table.added_after(1), [(3, "e")])
    assert_rows_equal(table.added_after(2), [])
