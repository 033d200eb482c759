"""Working tables in shared storage."""

import os

from signalfold import session


def test_only_stored_tables_are_deleted(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    mine = session.stored(spark.range(5), "numbers")
    (folder,) = {os.path.dirname(name.removeprefix("file:").replace("//", "/")) for name in mine.inputFiles()}
    assert mine.count() == 5 and os.path.isdir(folder)
    derived = session.stored(mine.filter("id > 2"), "some-numbers")
    session.discard(mine, mine, spark.read.parquet(given), derived.filter("id > 3"))
    assert not os.path.exists(folder) and os.path.isdir(given)
    assert derived.count() == 2
