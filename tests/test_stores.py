"""Section and document stores: exact round trips, and runs that never write over
each other or delete anything."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from branchwise.sources import stores


def test_sections_round_trip_and_later_run_reads_only_its_own(spark):
    day = tempfile.mkdtemp(prefix="sections-")
    first_path, second_path = os.path.join(day, "first"), os.path.join(day, "second")
    first = spark.createDataFrame(
        [("AAA", 1, "<h3>A</h3>\n<table>\n</table>\n"), ("007", 2, "x"), ("OLD", 3, "stale")],
        "ac_branch string, ordinal int, html string")
    stores.write_sections(first, first_path)
    got = sorted(tuple(r) for r in stores.read_sections(spark, first_path).collect())
    assert got == sorted(tuple(r) for r in first.collect())

    second = spark.createDataFrame([("AAA", 1, "new"), ("007", 999, "trend")],
                                   "ac_branch string, ordinal int, html string")
    stores.write_sections(second, second_path)
    got = sorted(tuple(r) for r in stores.read_sections(spark, second_path).collect())
    assert got == [("007", 999, "trend"), ("AAA", 1, "new")]
    # The earlier run's output is left as it was, and cannot be written over.
    assert os.path.exists(os.path.join(first_path, "ac_branch=OLD"))
    with pytest.raises(Exception):
        stores.write_sections(second, first_path)


def test_documents_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="documents-"), "documents")
    docs = spark.createDataFrame([("AAA", "<html>\n<body>a</body>\n</html>"), ("BBB", "b\n\n")],
                                 "ac_branch string, html string")
    stores.write_documents(docs, path)
    got = sorted(tuple(r) for r in stores.read_documents(spark, path).collect())
    assert got == sorted(tuple(r) for r in docs.collect())


def test_each_run_gets_a_new_folder_under_the_checkpoint_dir(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    when = datetime(2026, 1, 1, 8)
    first, second = stores.run_folder(spark, when), stores.run_folder(spark, when)
    assert first.startswith(stores.day_folder(spark, when)) and stores.day_folder(spark, when).startswith(root)
    assert first != second and not os.path.exists(first)
