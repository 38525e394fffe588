"""Merging records into a sorted store: order, untouched files and stops."""

from pyspark.sql import functions as F

from hourtally.operators import sort
from hourtally.operators.sort import generate_records, read_sorted_positions
from hourtally.plans import sorted_store
from hourtally.plans.workspace import fresh_folder
from tests.conftest import rows_of


def files_of(spark, folder):
    """Path and time of change of every file in the store."""
    meta = spark.read.parquet(folder).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    return {tuple(r) for r in meta.collect()}


def assert_sorted(spark, folder, records):
    placed = sorted(read_sorted_positions(spark, folder).collect())
    keys = [bytes(r.key) for r in placed]
    assert keys == sorted(keys) and [r.position for r in placed] == list(range(len(keys)))
    assert rows_of(spark.read.parquet(folder).select("row_id", "key", "value")) == rows_of(records)


def test_only_ranges_with_new_keys_are_rewritten(spark):
    records = generate_records(spark, 2000)
    small = F.hex("key") < "30"
    new = records.where(small & (F.col("row_id") % 3 == 0))
    old = records.where(~(small & (F.col("row_id") % 3 == 0)))
    store = fresh_folder(spark, "store")
    sorted_store.write_store(spark, old, store, store + "-0")
    before = files_of(spark, store)
    assert len(before) >= 4
    sorted_store.merge_records(spark, new.limit(0), store, store + "-1")
    assert files_of(spark, store) == before
    sorted_store.merge_records(spark, new, store, store + "-2")
    kept = before & files_of(spark, store)
    assert len(before) / 2 <= len(kept) < len(before)
    assert_sorted(spark, store, records)
    # The same merge again, as after a stop, changes no record.
    sorted_store.merge_records(spark, new, store, store + "-2")
    assert_sorted(spark, store, records)


def test_ranges_split_and_take_prefixes_repeats_and_smaller_keys(spark, monkeypatch):
    """Made-up keys: one very frequent, some a prefix of others, some below every stored key."""
    schema = "row_id bigint, key binary, value binary"
    first = [(i, b"\x50", b"v") for i in range(300)] + [(400 + i, b"\x50\x00" + bytes([i]), b"w") for i in range(100)]
    later = [(-5, b"", b"x"), (-6, b"\x00", b"x"), (900, b"\x50", b"y"), (901, b"\x50\x00", b"y"), (902, b"\xff", b"z"), (902, b"\xff", b"z")]
    store = fresh_folder(spark, "store")
    monkeypatch.setattr(sorted_store, "TARGET_FILE_BYTES", 50 * sort.RECORD_BYTES)
    sorted_store.write_store(spark, spark.createDataFrame(first, schema), store, store + "-0")
    for number, batch in enumerate((later[:3], later[3:]), 1):
        sorted_store.merge_records(spark, spark.createDataFrame(batch, schema), store, f"{store}-{number}")
    everything = spark.createDataFrame(first + later, schema)
    assert_sorted(spark, store, everything)
    keys = [k for _, k, _ in first + later]
    ranks = {(r.row_id, bytes(r.key)): r["rank"] for r in sorted_store.ranked_records(spark, store).collect()}
    assert ranks == {(i, k): sum(other < k for other in keys) for i, k, _ in first + later}


def test_an_empty_store_takes_records(spark):
    records, store = generate_records(spark, 50), fresh_folder(spark, "store")
    sorted_store.write_store(spark, records.limit(0), store, store + "-0")
    assert sorted_store.ranked_records(spark, store).count() == 0
    sorted_store.merge_records(spark, records, store, store + "-1")
    assert_sorted(spark, store, records)


def test_sorted_files_stay_in_order_beyond_one_folder(spark, monkeypatch):
    monkeypatch.setattr(sort, "BLOCK_FILES", 3)
    records, folder = generate_records(spark, 500), fresh_folder(spark, "sorted")
    sort.write_sorted(records, folder, 10)
    assert_sorted(spark, folder, records)
