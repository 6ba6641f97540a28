"""Rating rules against a plain search through all conditions."""

from __future__ import annotations

from itertools import combinations, product

import pytest

from tidewater.plans.models import bankruptcy_rating_rules
from tidewater.sources.ratings import RATING_NAMES


def plain_rules(lines) -> set[tuple]:
    cases = []
    for path, line in lines:
        f = line.split("\t" if path.startswith("bankruptcy/tsv/") else ",")
        if len(f) >= 7 and f[6] in ("B", "NB"):
            cases.append(f)
    holding = {}
    for n in range(1, 7):
        for places in combinations(range(6), n):
            counts = {}
            for f in cases:
                key = tuple(f[i] for i in places)
                of_class = counts.setdefault(key, {"B": 0, "NB": 0})
                of_class[f[6]] += 1
            for key in product("PAN", repeat=n):
                of_class = counts.get(key, {"B": 0, "NB": 0})
                covered = sum(of_class.values())
                for name, correct in of_class.items():
                    if covered and covered * 20 >= len(cases) and correct * 10 >= covered * 9:
                        holding[frozenset(zip(places, key)), name] = covered, correct
    shortest = {k: v for k, v in holding.items() if not any(name == k[1] and rule < k[0] for rule, name in holding)}
    return {(" and ".join(f"{RATING_NAMES[i]}={v}" for i, v in sorted(rule)), name, *n) for (rule, name), n in shortest.items()}


@pytest.mark.parametrize("made", [False, True])
def test_rules(spark, sf_dir, tmp_path, made):
    folder = sf_dir
    if made:  # ratings made up for the test: bankrupt where two of the ratings are negative
        rows = [("bankruptcy/csv/a", ",".join([*r, "B" if r[0] == r[3] == "N" or r[5] == "?" else "NB", "more"])) for r in product("PN", "A", "pA", "PN", "A", "N?")]
        rows += [("bankruptcy/tsv/a", "\t".join("NPANPNB")), ("bankruptcy/tsv/a", "N,P,A,N,P,N,B"), ("x", ""), ("x", "P,P,P,P,P,P,b")]
        folder = str(tmp_path)
        spark.createDataFrame(rows, "path string, line string").selectExpr("path", "0L AS line_no", "line").write.parquet(f"{folder}/risk_ratings.parquet")
    lines = [tuple(r) for r in spark.read.parquet(f"{folder}/risk_ratings.parquet").select("path", "line").collect()]
    expected = plain_rules(lines)
    assert expected and set(map(tuple, bankruptcy_rating_rules(spark, folder).collect())) == expected
