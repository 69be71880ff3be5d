"""Hospitals stored side by side don't change each other's rows."""

from __future__ import annotations

from tests.support import bag
from wardline.sources.hospital_group import group_totals, group_view, load_hospital
from wardline.sources.refresh import curated_views
from wardline.sources.tables import load_tables


def test_loading_a_hospital_again_leaves_the_others_alone(spark, small_dir, scratch):
    tables = load_tables(spark, small_dir).all()
    fewer = tables | {"visits": tables["visits"].where("id % 3 = 0"), "receipts": tables["receipts"].limit(0)}

    def totals(hospital_id):
        return bag(map(tuple, group_totals(spark, scratch).where(f"hospital_id = {hospital_id}").collect()))

    load_hospital(spark, 1, curated_views(tables), scratch)
    alone, files = totals(1), group_view(spark, scratch, "visit_facts").version.folders["1"]
    load_hospital(spark, 2, curated_views(tables), scratch)
    complete = totals(2)
    load_hospital(spark, 2, curated_views(fewer), scratch)
    assert totals(1) == alone and group_view(spark, scratch, "visit_facts").version.folders["1"] == files
    assert complete == {(2, *row[1:]): n for row, n in alone.items()} != totals(2)
    assert not any(row[1] == "collection_lines" for row in totals(2))
