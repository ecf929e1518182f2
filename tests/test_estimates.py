"""Approximate jobs within their stated error bounds; the sampled preview and benchmark run."""

from __future__ import annotations

import math

from revlens.plans import estimates, global_job
from tests.helpers import rows_of


def _exact_counts(spark, root):
    return {(r[0], r[1]): r[2] for r in global_job.bigram_counts_by_rating(spark, root).collect()}


def test_distinct_estimates_within_five_percent(spark, data_dir, duck_factory):
    root = f"{data_dir}/sf0.01"
    exact = dict(duck_factory(root).execute(estimates.EXACT_DISTINCT_BIGRAMS_SQL).fetchall())
    est = dict(estimates.approx_distinct_bigrams(spark, root).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    per_rating = {}
    for (rating, _), c in _exact_counts(spark, root).items():
        per_rating.setdefault(rating, []).append(c)
    for row in estimates.approx_bigram_count_quantiles(spark, root).collect():
        values = sorted(per_rating[row["rating"]])
        m = len(values)
        assert row["groups"] == m
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m


def test_sampling_everything_gives_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r[0], r[1]): r[2] for r in estimates.sampled_bigram_counts(spark, root, fraction=1.0).collect()}
    assert got == _exact_counts(spark, root)


def test_benchmark_run_logs_every_stage(spark, data_dir):
    rows = global_job.scaling_benchmark_runs(spark, f"{data_dir}/sf0.001", target_rows=5000).collect()
    assert sorted(r["stage"] for r in rows) == ["1_Load_IO", "2_NLP_Definition", "3_MapReduce_Calc", "Total_Execution"]
    assert {r["nodes"] for r in rows} == {1} and len({r["run_id"] for r in rows}) == 1
    assert rows_of([(r["job"],) for r in rows]) == [("global",)] * 4
