"""Facilities are linked by id, by id without leading zeros, and by likeness."""

from __future__ import annotations

from carelake.plans.facility_linkage import link_facilities


def test_one_to_one_links(spark):
    # Made-up facilities: ids that lost zeros or are foreign, misspelled names, twins and unknown cities.
    schema = "ccn string, provider_name string, city string, state string"
    facilities = [
        ("001", "Oak House", "Troy", "TX"),
        ("0002", "Elm House", "Troy", "TX"),
        ("02", "Elm Place", "Troy", "TX"),
        ("10", "Maple  Grove", "Ames", "IA"),
        ("11", "Pine Court", "Ames", "IA"),
        ("12", "pine court", "AMES", "IA"),
        ("13", "Birch Hall", None, "IA"),
        ("14", "Cedar Lodge", "Ames", "IA"),
        ("14", "Cedar Lodge", "Ames", "IA"),
        ("15", "Willow End", "Ames", "IA"),
    ]
    performance = [
        ("001", "anything", "at", "ZZ"),
        ("2", "Elm Place", "Troy", "TX"),
        ("X1", "MAPLE GROV", "ames ", "IA"),
        ("X2", "Pine Court", "Ames", "IA"),
        ("X3", "Birch Hall", "Ames", "IA"),
        ("X4", "Cedar Lodgee", "Ames", "IA"),
        ("X4", "Cedar Lodge", "Ames", "IA"),
        ("X5", "Willow End", "Ames", "NE"),
        ("X6", "Wilow Ends", "Ames", "IA"),
        ("X7", None, None, "IA"),
    ]
    found = link_facilities(spark.createDataFrame(performance, schema), spark.createDataFrame(facilities, schema))
    assert {r.ccn: (r.linked_ccn, r.link) for r in found.collect()} == {
        "001": ("001", "same id"),
        "2": ("0002", "lost zeros"),
        "X1": ("10", "similar"),
        "X2": (None, "none"),
        "X3": ("13", "similar"),
        "X4": ("14", "similar"),
        "X5": (None, "none"),
        "X6": (None, "none"),
        "X7": (None, "none"),
    }
