"""Tables written on the way to a result don't outlive it."""

import os

from orderwatch.llm import jaccard, repeats
from orderwatch.session import work_dir


def test_only_the_result_stays(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g " * 20 + str(i % 3)) for i in range(30)], "doc_id long, text string")
    folder = f"{work_dir(spark)}/llm".removeprefix("file:")
    for make, rows in ((jaccard.near_duplicates, 30), (repeats.repeated_ranges, None)):
        before = set(os.listdir(folder)) if os.path.exists(folder) else set()
        found = make(docs)
        assert len(set(os.listdir(folder)) - before) == 1
        assert found.count() == (rows or found.count()) > 0
