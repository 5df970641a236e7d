"""Per-document functions give back their results in small batches."""

from types import SimpleNamespace

import pyarrow as pa

from courtline.llm.rows import map_rows


def test_results_leave_before_the_whole_batch_is_done(spark):
    done = []
    run = map_rows(SimpleNamespace(mapInArrow=lambda run, schema: run), lambda: lambda n: done.append(n) or [(n, n + 1)], "n long, next long")
    results = run(iter([pa.record_batch({"n": list(range(5000))})]))
    first = next(results)
    assert first.num_rows == len(done) < 1000
    assert pa.Table.from_batches([first, *results]).to_pydict() == {"n": list(range(5000)), "next": list(range(1, 5001))}
