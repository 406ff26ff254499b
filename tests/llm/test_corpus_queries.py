"""Every corpus query over a whole folder of tables, against plain Python versions of what it promises.

All added texts, numbers and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tessera.llm import queries

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [
    None, "", " ", "\n\n\r\n", "é", "A" * 70_000, "Ünï cödé 漢字 🙂 it's", "the end. " * 300,
    "hosts 10.0.0.1 192.168.0.12, 255.255.255.0 256.1.1.1 1.2.3.4.5 and 010.000.0.1",
    "mail é a.b@c-d.org, x@y z@@w.de a@b.c@d.e card 4111 1111 1111 1111 or 4111-1111-1111-1112 call +49 (30) 123-4567 now",
    "password = 'hunter22' Api_Key:\"abc.def=\" token:x AKIA" + "Q7" * 9 + " 0123456789abcdef" * 3 + "f" * 30,
    "A shared line of some length\n  a SHARED line of some length \nown\r\n", "a shared line of some length\n\n",
    "A shared line of some length\nlast",
    " ".join(f"w{i % 9}" for i in range(90)), "# $ % <a> | & * up\nup\n UP\nup " + "word " * 30,
]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = [*ODD, ODD[9], ODD[7]]
    added = spark.createDataFrame([(10_000 + i, text, None if i % 3 else "xx", None, 0) for i, text in enumerate(odd)],
                                  "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.select(added.columns).unionByName(added).repartition(5).write.parquet(f"{at}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{at}/{name}.parquet")
    return at


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def rows_by_id(df, *columns: str) -> dict[int, tuple]:
    """The given columns, or all, of each document."""
    found = df.select("doc_id", *columns or df.columns[1:]).collect()
    out = {row.doc_id: tuple(row)[1:] for row in found}
    assert len(out) == len(found)
    return out


def test_repeated_passages(spark, folder, docs):
    first: dict[bytes, int] = {}
    data = {i: (docs[i].text or "").encode() for i in sorted(docs)}
    for i, text in data.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    want = {}
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < i:
                gone[p:p + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        want[i] = (len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), sha(kept))
    assert rows_by_id(queries.passage_dedup(spark, folder)) == want


ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def test_secret_formats(spark, folder, docs):
    for i, got in rows_by_id(queries.secret_spans(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256",
                             "spans").items():
        text = docs[i].text or ""
        spans = [("assign", m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans.sort(key=lambda span: (span[1][0], ("assign", "access", "hex").index(span[0])))
        base = [f"{kind}:{start}:{end}" for kind, (start, end) in spans]
        counts = Counter(kind for kind, _ in spans)
        assert got[:4] == (counts["assign"], counts["access"], counts["hex"], sha(",".join(base)))
        assert set(base) <= set(got[4].split(",")) | {""}


def test_benchmark_overlap(spark, folder, docs):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = WORD.findall((item.text or "").translate(FOLD))
        for p in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[p:p + 10])].add(str(item.item_id))
    sizes = {len(window) for window in windows}
    want = {}
    for i, row in docs.items():
        words, hit, items = WORD.findall((row.text or "").translate(FOLD)), set(), set()
        for size in sizes:
            for p in range(len(words) - size + 1):
                if found := windows.get(tuple(words[p:p + size])):
                    hit.update(range(p, p + size))
                    items |= found
        want[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert any(row[1] for row in want.values())
    assert rows_by_id(queries.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256",
                      "contaminated") == want


def test_near_duplicate_fingerprints(spark, folder, docs):
    marks = {}
    for i, row in docs.items():
        words = re.findall(f"[^{SPACE}]+", (row.text or "").translate(FOLD))
        runs = [" ".join(words[p:p + 4]) for p in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], np.uint64)
        marks[i] = sum(1 << bit for bit in range(64) if 2 * int(((hashes >> np.uint64(bit)) & np.uint64(1)).sum()) > len(runs))
    group = {i: i for i in marks}
    changed = True
    while changed:
        least = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
        changed, group = least != group, least
    assert rows_by_id(queries.near_duplicates(spark, folder)) == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_repeated_lines(spark, folder, docs):
    holders = defaultdict(set)
    lines = {i: (row.text or "").split("\n") for i, row in docs.items()}
    for i, own in lines.items():
        for line in own:
            holders[line.strip(SPACE).translate(FOLD)].add(i)
    want = {}
    for i, own in lines.items():
        keys = [line.strip(SPACE).translate(FOLD) for line in own]
        kept = [line for line, key in zip(own, keys) if len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])]
        want[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    assert any(row[1] for row in want.values())
    assert rows_by_id(queries.repeated_lines(spark, folder)) == want


def test_token_round_trip(spark, folder, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    want = {}
    for i, row in docs.items():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want[i] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False)))
    assert rows_by_id(queries.token_round_trip(spark, folder)) == want


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + place % 2), 10)) for place, d in enumerate(reversed(digits))) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(part) < 256 for part in hit.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(d := re.sub("[^0-9]", "", hit)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(re.sub("[^0-9]", "", hit)) <= 15),
}


def test_personal_data(spark, folder, docs):
    seen = Counter()
    for i, got in rows_by_id(queries.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                             "spans").items():
        base, counts = [], []
        for kind, (pattern, valid) in PERSONAL.items():
            spans = [m.span() for m in re.finditer(pattern, docs[i].text or "") if valid(m[0])]
            base += [f"{kind}:{start}:{end}" for start, end in spans]
            counts.append(len(spans))
            seen[kind] += len(spans)
        assert got[:4] == tuple(counts) and got[-2] == sha(",".join(base))
        assert got[-1].startswith(",".join(base))
    assert min(seen.values()) > 0 and len(seen) == 4


def test_quality_counts(spark, folder, docs):
    for i, got in rows_by_id(queries.quality_rules(spark, folder)).items():
        text = docs[i].text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        windows = defaultdict(list)
        for p in range(len(words) - 7):
            windows[tuple(words[p:p + 8])].append(p)
        again = {q for places in windows.values() if len(places) > 1 for p in places for q in range(p, p + 8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        assert got[:6] == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
                           len(again), failed)
        assert not (failed and got[6])


def test_importance_resampling(spark, folder, docs):
    def buckets(text):
        return [crc32(word.encode()) % 10_000 for word in WORD.findall((text or "").translate(FOLD))]

    own = {i: buckets(row.text) for i, row in docs.items()}
    source = Counter(itertools.chain.from_iterable(own.values()))
    target = Counter(b for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect() for b in buckets(row.text))
    gains = {b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10_000) / (
        (source[b] + 1) * (target.total() + 10_000)))) for b in source}
    rows = {}
    for i, found in own.items():
        h = int(sha(f"2024:{i}")[:8], 16)
        weight = sum(gains[b] for b in found)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    usable = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: rank for rank, i in enumerate(usable[:len(usable) // 10], 1)}
    assert rows_by_id(queries.resampled_documents(spark, folder)) == {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_collocations(spark, folder, docs):
    counts, totals = defaultdict(Counter), Counter()
    for row in docs.values():
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(FOLD)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(words[p:p + size] for p in range(len(words) - size + 1))
    want = []
    for lang, own in counts.items():
        often = [phrase for phrase, n in own.items() if n >= 100 and len(phrase) > 1]
        inside = {(part, own[phrase]) for phrase in often for size in range(2, len(phrase))
                  for p in range(len(phrase) - size + 1) for part in [phrase[p:p + size]]}
        scored = []
        for phrase in often:
            if (phrase, own[phrase]) not in inside:
                a = own[phrase]
                score, _, left, right = min((1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]],
                                             own[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        want += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1)]
    assert len(want) > 5
    assert sorted(map(tuple, queries.phrase_collocations(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("query", [queries.line_quality, queries.toxicity, queries.document_language])
def test_learned_scores_cover_all_rows(spark, folder, docs, query):
    parts, part = (4, 2) if query is queries.toxicity else (5, 0)
    rows = rows_by_id(query(spark, folder))
    assert rows.keys() == docs.keys()
    assert all(row[0] == (crc32(str(i).encode()) % parts == part) for i, row in rows.items())
    scores = [row[2] if query is queries.document_language else row[1] for row in rows.values()]
    assert all(0 <= score <= 1 for score in scores)
    if query is queries.document_language:
        assert all((row[1] == "und") == (not any(map(str.isalpha, docs[i].text or ""))) for i, row in rows.items())
    else:
        assert all(row[2] == int(row[1] >= 0.3) for row in rows.values())
