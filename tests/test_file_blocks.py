"""Files delivered in blocks against plain-Python readers of the joined text."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest

from tessera.plans import stats, text
from tessera.sources.blocks import file_lines, salary_records


def expected_lines(blocks):
    files = defaultdict(str)
    for _, file, content in sorted(blocks):
        files[file] += content
    rows = set()
    for file, whole in files.items():
        offset = 0
        for number, piece in enumerate(re.findall(r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", whole), 1):
            line = piece.rstrip("\r\n")
            if number > 1 or piece != "\ufeff":
                rows.add((file, number, offset, line.removeprefix("\ufeff") if number == 1 else line))
            offset += len(piece.encode())
    return rows


def test_lines_do_not_depend_on_block_borders(spark):
    rng = random.Random(8)
    blocks = [(100 * f + b, f"f{f}", "".join(rng.choices(["\r", "\n", "\r\n", "é", "b ", " "], k=rng.randrange(4))))
              for f in range(40) for b in range(12)]
    blocks += [(9000, "mark", "\ufeffa\n"), (9001, "mark", "\ufeffb"), (9002, "only-mark", "\ufeff"), (9003, "none", "")]
    rows = file_lines(spark.createDataFrame(blocks, "block_id bigint, file string, content string")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == expected_lines(blocks)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_delivered_files(spark, data_root, name):
    folder = os.path.join(data_root, name)
    blocks = [(r.block_id, r.file, r.content) for r in spark.read.parquet(f"{folder}/corpus_files.parquet").collect()]
    assert {tuple(r) for r in text.text_file_lines(spark, folder).collect()} == expected_lines(blocks)


def test_salary_records(spark):
    # Records made up for this test.
    content = ('"",rank,d,p,s,sex,salary\r\n "1" , "Prof, emeritus" ,"A ",3,,Male,1e+05\r\n\r\n'
               "2,Prof,A,x,1,Male,5\n3,Prof,A,1,1,Male\n,Prof,A,1,1,Male,5\n4,Prof,A,1,1,Male,5,6\n5,,B,1,2,Female,")
    blocks = [(i, "f", content[i:i + 7]) for i in range(0, len(content), 7)]
    rows = salary_records(spark.createDataFrame(blocks, "block_id bigint, file string, content string")).collect()
    assert [tuple(r)[3:10] for r in sorted(rows, key=lambda r: r.line_no) if r.readable] == [
        (1, "Prof, emeritus", "A", 3, None, "Male", 100000.0), (5, None, "B", 1, 2, "Female", None)]
    assert [r.line[0] for r in sorted(rows, key=lambda r: r.line_no) if not r.readable] == ["2", "3", ",", "4"]


def test_every_record_is_loaded_or_rejected(spark, sf001):
    loaded, rejected = stats.faculty_csv_load(spark, sf001), stats.faculty_csv_rejects(spark, sf001)
    assert loaded.count() > 5 * rejected.count() > 0


def test_a_lone_cr_stays_inside_its_record(spark):
    content = 'id,rank,discipline,phd,service,sex,salary\r\n7,"Prof\rX",A,3,2,Male,9\r\n8,Prof,A,3,2,Male,9\n'
    blocks = spark.createDataFrame([(1, "f", content[:50]), (2, "f", content[50:])], "block_id bigint, file string, content string")
    rows = salary_records(blocks).collect()
    assert sorted((r.faculty_id, r["rank"], r.salary, r.readable) for r in rows) == [
        (7, "Prof\rX", 9.0, True), (8, "Prof", 9.0, True)]
