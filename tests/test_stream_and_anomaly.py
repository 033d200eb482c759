import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from signalfold.functions import lexicon
from signalfold.operators import collect
from signalfold.sources.tables import read_table
from signalfold.streaming import headlines as stream


def test_stream_equals_batch_and_restart_changes_nothing(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "feed_items.parquet")).sort_by("item_id")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = stream.HeadlineStreamPaths(
        history=os.path.join(out, "history"),
        daily_counts=os.path.join(out, "counts"),
        checkpoint=os.path.join(out, "ckpt"),
    )
    items = read_table(spark, sf001, "feed_items")
    terms = lexicon.terms(read_table(spark, sf001, "relevance_terms"))
    feeds = lexicon.distinct_values(items, "source")
    q = stream.start_headline_stream(spark, src, paths, terms, feeds, max_files_per_trigger=1)
    q.awaitTermination()
    batch = collect.headline_history(items, terms)
    got = stream.stored_history(spark, paths)
    assert got.exceptAll(batch.select(*got.columns)).count() == 0
    assert batch.select(*got.columns).exceptAll(got).count() == 0
    counts = stream.stored_counts(spark, paths)
    want_counts = collect.daily_headline_counts(batch, feeds)
    assert counts.select(*want_counts.columns).exceptAll(want_counts).count() == 0
    assert want_counts.exceptAll(counts.select(*want_counts.columns)).count() == 0
    n = got.count()
    q2 = stream.start_headline_stream(spark, src, paths, terms, feeds, max_files_per_trigger=1)
    q2.awaitTermination()
    assert stream.stored_history(spark, paths).count() == n
    # replaying a batch id rewrites its own partition with the same rows, and later counts stay
    stream.merge_batch(spark.read.parquet(os.path.join(src, "part-0.parquet")), 0, paths, terms, feeds)
    assert stream.stored_history(spark, paths).count() == n
    replayed = stream.stored_counts(spark, paths).select(*want_counts.columns)
    assert replayed.exceptAll(want_counts).count() == 0
    assert want_counts.exceptAll(replayed).count() == 0
