"""Jobs that grow forests on the cover plots."""
from ordgrove.plans import linear


def test_multinomial_baseline_has_a_row_per_level_and_feature(spark, sf_small):
    rows = linear.multinomial_baseline(spark, sf_small).collect()
    levels = {r.level for r in rows}
    assert min(levels) == 2 and len(rows) == 3 * len(levels)
