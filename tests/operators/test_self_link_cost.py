import random

from tests.brute_force import random_text
from tests.support import assert_rows_equal, create_df
from zvirka.operators.linkage import self_link


def test_self_link_reuses_one_shuffle_for_both_sides(spark, meter):
    # The names are synthetic.
    rng = random.Random(6)
    names = [
        f"школа {random_text(rng, 'абвгдежзиклмнопрстуф', 14, 14)}"
        for _ in range(2_000)
    ]
    df = create_df(spark, "name string", [*names, names[0] + "я"])
    linkage, metrics = meter.measure(lambda: self_link(df, "name"))
    assert_rows_equal(
        linkage.pairs.select("name_x", "name_y", "distance"),
        [(names[0], names[0] + "я", 1)],
    )
    assert metrics.shuffled < 19 * len(names)
