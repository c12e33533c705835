"""Each job against its expected-result SQL, run by DuckDB over the same landed tables."""

import pytest

from emporium.plans import  jobs, landing


def test_strict_inventory_summary_stops_when_a_group_disagrees_on_status(spark, odd):
    # The odd tables hold a warehouse and product pair whose current rows disagree.
    with pytest.raises(ValueError, match="more than one inventory_status"):
        jobs.inventory_summary(spark, odd, strict=True)
