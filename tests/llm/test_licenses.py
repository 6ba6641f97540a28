from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tidewater.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def names_in(text):
    """(words, places, first, last, labels) of the licence names by a plain search."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for label, name in licenses.NAMES for p in [name.split()] for k in range(len(words)) if words[k : k + len(p)] == p]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def scanned(df):
    found = licenses.licenses_of(F.col("text"), licenses.build_index(df))
    return df.select("doc_id", "text", found.alias("found")).select("doc_id", "text", "found.*").collect()


def test_names_match_a_plain_search(spark, data_root):
    odd = [
        (-1, None), (-2, ""), (-3, "MIT License, mit license; MIT-LICENSE"), (-4, "cc by cc by by cc"), (-5, "gnu general public"), (-6, "É apache license apache license"),
        (-7, "word " * 50_000 + "Apache License"), (-7, "mit license"), (None, "CC BY-SA 4.0 and GNU Lesser General Public License"),
    ]
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    df = df.union(spark.createDataFrame(odd, "doc_id long, text string"))
    for r in scanned(df):
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == names_in(r.text), r.doc_id
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1


def test_notices_add_labels(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(1, f"/* {notice} */"), (2, "Redistribution and use in source and binary forms"), (3, "cc by-nc"), (4, "permission is granted hereby free of charge")]
    found = {r.doc_id: r for r in scanned(spark.createDataFrame(rows, "doc_id long, text string"))}
    assert [found[k].labels for k in (1, 2, 3, 4)] == ["mit", "bsd", "cc-by,cc-by-nc", ""]
    assert found[1].score == 1 and 0 < found[2].score < 1 and found[1].n_base == 0


def test_empty_table(spark):
    assert scanned(spark.createDataFrame([], "doc_id long, text string")) == []
