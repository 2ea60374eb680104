"""Reports of the standardization job and of places whose country differs from their region's."""

from __future__ import annotations

from meridian.plans import join_reports, layers


def test_country_mismatches_keep_every_pair_of_codes(spark, sf01):
    pairs = layers.pairs(spark, sf01).select("place_ne_id", "adm0_a3", "region_ne_id", "region_adm0_a3").collect()
    expected = {tuple(r) for r in pairs if r.adm0_a3 is None or r.adm0_a3 != r.region_adm0_a3}
    found = [tuple(r) for r in join_reports.country_attribute_mismatch(spark, sf01).collect()]
    assert len(found) == len(expected) and set(found) == expected
