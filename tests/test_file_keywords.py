"""Keywords of each file against a plain-Python version."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from tessera.plans import text


def test_keywords_of_each_file(spark, sf001):
    words = defaultdict(Counter)
    for row in spark.read.parquet(f"{sf001}/corpus_lines.parquet").select("file", "line").collect():
        words[row.file].update(w.lower() for w in re.split("[ \t\n\v\f\r]+", row.line or "") if w)
    holders = Counter(word for own in words.values() for word in own)
    want = {}
    for file, own in words.items():
        scores = sorted((-round(n * math.log(len(words) / holders[w]), 9), w, n) for w, n in own.items())
        for rank, (score, word, n) in enumerate(scores[:10], 1):
            want[file, rank] = (word, n, -score)
    got = {(r.file, r["rank"]): (r.word, r.n, r.score) for r in text.file_keywords(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (word, n, score) in want.items():
        assert got[key][:2] == (word, n) and abs(got[key][2] - score) < 1e-8
