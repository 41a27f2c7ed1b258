"""Reports of quiet traces from a stream against a plain loop, with a restart and a crash half-way."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from telestore.schemas import SPAN_RECORDS
from telestore.streaming import jobs
from telestore.streaming.trace_reports import all_reports, quiet_reports, trace_batches

T0 = dt.datetime(2026, 11, 2)
SECOND = dt.timedelta(seconds=1)


def plain(rows):
    traces = defaultdict(list)
    for r in set(rows):
        traces[r[0]].append(r)
    out = []
    for trace, spans in traces.items():
        spans.sort(key=lambda r: r[-1])
        reports = [[spans[0]]]
        for before, span in zip(spans, spans[1:]):
            reports.append([]) if span[-1] - before[-1] >= 10 * SECOND else None
            reports[-1].append(span)
        for held in reports:
            ids = {r[1] for r in held}
            length = max(r[6] for r in held) - min(r[5] for r in held)
            out.append((trace, held[0][-1], held[-1][-1], len(held), sum(r[7] == "STATUS_CODE_ERROR" for r in held), sum(not r[2] for r in held),
                        sum(bool(r[2]) and r[2] not in ids for r in held), length // dt.timedelta(microseconds=1)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def spans():
    # made-up spans: gaps of just under, exactly and over ten seconds, late spans, copies, a trace without an id
    rng, rows = random.Random(5), []
    for trace in [*"abcdefgh", None]:
        at = T0 + rng.randrange(60) * SECOND
        for i in range(25):
            at += rng.choice([0 * SECOND, SECOND, SECOND, 10 * SECOND - dt.timedelta(microseconds=1), 10 * SECOND, 40 * SECOND])
            parent = rng.choice(["", None, f"s{rng.randrange(25)}", "lost"])
            rows.append((trace, f"s{i}", parent, "n", "k", at - 3 * SECOND, at - SECOND, rng.choice(["STATUS_CODE_ERROR", "STATUS_CODE_OK", None]), "", None, None, at))
    return sorted(rows + rows[:30], key=lambda r: r[-1])


@pytest.mark.parametrize("n_files", [1, 5])
def test_stream_equals_a_loop(spark, tmp_path, spans, n_files):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "reports", "checkpoint"))
    size = -(-len(spans) // n_files)

    def land(i):
        spark.createDataFrame(spans[i * size:(i + 1) * size], SPAN_RECORDS).coalesce(1).write.mode("append").parquet(landing)

    def run(process):
        jobs.run_to_end(jobs.run_stream(jobs.file_stream(spark, landing, "span_records"), checkpoint, process))

    process = trace_batches(spark, root)

    def crash(batch, batch_id):
        process(batch, batch_id)
        raise RuntimeError("planned")

    for i in range(n_files):
        land(i)
        if i == 2:
            with pytest.raises(Exception, match="planned"):
                run(crash)
        run(process)
    want = plain(spans)
    assert sorted((tuple(r) for r in all_reports(spark, root).collect()), key=str) == want
    assert 0 < quiet_reports(spark, root).count() < len(want)
