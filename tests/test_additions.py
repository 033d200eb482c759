"""Streamed headline additions equal a batch count, however the stream is cut or repeated."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from signalfold.functions import lexicon
from signalfold.operators import collect
from signalfold.sources.tables import read_table
from signalfold.streaming import additions


def _rows(df):
    return sorted(tuple(r) for r in df.select("batch_id", "date", "source", "headlines").collect())


def test_additions_equal_a_batch_count_after_restarts_and_replays(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    table = pq.read_table(f"{base}/feed_items.parquet").sort_by("item_id")
    step, files = table.num_rows // 3 + 1, tmp_path / "files"
    files.mkdir()
    items = read_table(spark, base, "feed_items")
    terms = lexicon.terms(read_table(spark, base, "relevance_terms"))

    def run(parts):
        for i in parts:
            pq.write_table(table.slice(i * step, step), files / f"part-{i}.parquet")
            os.utime(files / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        query = additions.start_additions_stream(spark, str(files), str(tmp_path / "out"), terms, max_files_per_trigger=1)
        query.awaitTermination()
        return additions.stored_additions(spark, str(tmp_path / "out"))

    first = _rows(run([0]))
    history = collect.headline_history(items, terms)
    expected = history.join(items.select("item_id", "batch_id"), "item_id").groupBy("batch_id", "date", "source").agg(
        F.count("*").alias("headlines")
    )
    got = run([1, 2])
    assert _rows(got) == _rows(expected)
    assert _rows(run([])) == _rows(expected)
    last = table.column("item_id")[step - 1].as_py()
    early = history.where(F.col("item_id") <= last).count()
    assert sum(r[3] for r in first) == early

    entry = F.struct("item_id", "batch_id", "source", "published", "fetched_at")
    part = spark.read.parquet(str(files / "part-1.parquet"))
    links = collect.relevant_entries(items.where(F.col("item_id") < 2 * step + last), terms)
    again = collect.relevant_entries(part, terms).select("link").distinct()
    replayed = links.join(again, "link").groupBy("link").agg(F.min(entry).alias("first"), F.max("item_id").alias("latest"))
    known = replayed.where(F.col("first.item_id") <= last).count()
    additions.add_micro_batch(replayed.where(F.col("first.item_id") <= last), 99, str(tmp_path / "out"))
    assert known > 0 and _rows(additions.stored_additions(spark, str(tmp_path / "out"))) == _rows(expected)
    totals = {(r["date"], r["source"]): r["headlines"] for r in additions.daily_totals(got).collect()}
    assert totals == {(r["date"], r["source"]): r["headlines"] for r in collect.headline_counts(history).collect()}
