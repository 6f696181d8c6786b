"""The learned models on small tables, which are made up for the tests."""

import datetime as dt

from seamline import jobs


def test_clusters_read_stored_profiles_and_no_readings(spark, data_root):
    clusters = jobs.equipment_usage_clusters(spark, f"{data_root}/sf0.001")
    assert clusters.count() > 0
    assert all("equipment_usage_profiles" in path for path in clusters.inputFiles())
