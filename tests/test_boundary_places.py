"""A boundary layer arranged by place."""

import os
import random
from canvass.plans.boundary_places import features_in_area, with_box, write_by_place


def test_features_without_points_have_no_box(spark, scratch_dir):
    empty = spark.createDataFrame([("a", 1, [])], "layer string, src_row int, "
                                  "geometry array<array<array<struct<x double, y double>>>>")
    write_by_place(empty, os.path.join(scratch_dir, "empty"), files=2)
    assert features_in_area(spark, os.path.join(scratch_dir, "empty"), -180, -90, 180, 90).isEmpty()
    assert with_box(empty).first().west is None
