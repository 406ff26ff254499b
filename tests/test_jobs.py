"""Command-line jobs write sorted key/value text, refuse or replace existing output as documented."""

from __future__ import annotations

import glob
import os

import pytest

from tessera.plans import cooccurrence, jobs, logs, matrices, text


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_job_sorted_and_refuses_existing(spark, small, scratch):
    out = f"{scratch}/wc"
    jobs.word_count_job(spark, small, out)
    lines = _lines(out)
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys)
    want = {r.word: r.n for r in text.word_count(spark, small).collect()}
    assert {k: int(v) for k, v in (line.rsplit("\t", 1) for line in lines)} == want
    with pytest.raises(FileExistsError):
        jobs.word_count_job(spark, small, out)


def test_merged_word_count_job_equals_direct(spark, small, scratch):
    jobs.word_count_merged_job(spark, small, f"{scratch}/m")
    direct = f"{scratch}/d"
    jobs.word_count_job(spark, small, direct)
    assert _lines(f"{scratch}/m/counts") == _lines(direct)
    assert glob.glob(f"{scratch}/m/partials/file=*")


def test_relative_frequency_jobs_agree(spark, small, scratch):
    outputs = []
    for name in ("relative_freq_pairs", "relative_freq_stripes", "relative_freq_hybrid"):
        jobs.JOBS[name](spark, small, f"{scratch}/{name}")
        outputs.append(_lines(f"{scratch}/{name}"))
    assert outputs[0][0].startswith("item=(")
    keys = [line.rsplit("\t", 1)[0] for line in outputs[0]]
    assert len(keys) == cooccurrence.relative_freq_pairs(spark, small).count()
    for other in outputs[1:]:
        assert [line.rsplit("\t", 1)[0] for line in other] == keys
        assert [float(line.rsplit("\t", 1)[1]) for line in other] == pytest.approx(
            [float(line.rsplit("\t", 1)[1]) for line in outputs[0]])


def test_pair_counts_by_sequence_job_format(spark, small, scratch):
    jobs.pair_counts_by_sequence_job(spark, small, f"{scratch}/p")
    lines = _lines(f"{scratch}/p")
    assert lines[0].startswith("[customerId=") and "item=(" in lines[0]
    ids = [int(line[len("[customerId="):line.index(",")]) for line in lines]
    assert ids == sorted(ids)


def test_host_jobs(spark, small, scratch):
    jobs.host_avg_bytes_job(spark, small, f"{scratch}/h")
    jobs.host_avg_bytes_merged_job(spark, small, f"{scratch}/hm")
    direct = _lines(f"{scratch}/h/averages")
    assert direct == _lines(f"{scratch}/hm/averages")
    hosts = [line.rsplit("\t", 1)[0] for line in direct]
    assert hosts == sorted(hosts)
    assert len(direct) == logs.host_avg_bytes(spark, small).count()
    assert spark.read.parquet(f"{scratch}/h/rejects").count() >= 0
    jobs.top_hosts_by_name_job(spark, small, f"{scratch}/top")
    top = _lines(f"{scratch}/top")
    names = [line[1:line.rindex(",")] for line in top]
    assert len(top) == 10 and names == sorted(names, reverse=True)


def test_matrix_jobs_replace_output(spark, small, scratch):
    for _ in range(2):
        jobs.sparse_matmul_job(spark, small, f"{scratch}/s")
        jobs.dense_matmul_job(spark, small, f"{scratch}/d")
    sparse = _lines(f"{scratch}/s/product")
    assert len(sparse) == matrices.sparse_matmul(spark, small).count()
    cells = [tuple(int(x) for x in line.rsplit("\t", 1)[0].split(",")) for line in sparse]
    assert cells == sorted(cells)
    assert len(_lines(f"{scratch}/d/product")) == matrices.dense_matmul(spark, small).count()


def test_folded_export_has_no_header(spark, small, scratch):
    jobs.word_count_folded_job(spark, small, f"{scratch}/f")
    lines = _lines(f"{scratch}/f")
    assert all(line.startswith("(") and line.endswith(")") for line in lines)
    assert len(lines) == text.word_count_folded(spark, small).count()


def test_command_line_runs_a_job(spark, small, scratch):
    jobs.main(["faculty_clean", "--input", small, "--output", f"{scratch}/fc"])
    assert spark.read.parquet(f"{scratch}/fc").count() > 0
