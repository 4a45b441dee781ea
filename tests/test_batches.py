from pyspark.sql import functions as F

from builders import event_msg, events_df
from tidewater.operators.bronze import bronze_events
from tidewater.operators.silver import silver_events
from tidewater.plans import ingest
from tidewater.plans.ingest import write_event_batch
from tidewater.tables import batches, fs, store
from tidewater.tables.store import read_layer

EDGES = [0, 7, 8, 32767, 32768, 65535, 1048575, 1048576, 2**40 + 5]


def load(rows, root, name, kept):
    """Store a batch and keep what was new in it."""
    batches.store_new_records(rows, root, "topic", name, lambda new, _: kept.append(new.collect()))


def records(spark, positions):
    return spark.createDataFrame([(p, o, "x") for p, o in positions], "kafka_partition int, kafka_offset bigint, note string")


def test_each_position_is_new_once(spark, root):
    kept = []
    load(records(spark, [(0, o) for o in EDGES] + [(None, 1), (0, None)]), root, "a", kept)
    again = [(p, o + d) for p in (0, 1) for o in EDGES for d in (0, 1)]
    load(records(spark, again + [(None, 1)]), root, "b", kept)
    load(records(spark, again), root, "c", kept)
    assert len(kept[0]) == len(EDGES) + 2
    expected = [(p, o) for p, o in again if p == 1 or o not in EDGES]
    assert sorted((r[0], r[1]) for r in kept[1] if r[0] is not None) == sorted(expected)
    assert (None, 1, "x") in [tuple(r) for r in kept[1]]
    assert kept[2] == []


def test_the_index_does_not_grow_with_the_rows(spark, root):
    sizes = []
    for rows, source in ((2_000, "few"), (200_000, "many")):
        positions = spark.range(rows).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"))
        batches.store_new_records(positions, root, source, "all", lambda new, _: None)
        sizes.append(fs.total_bytes(spark, f"{root}/{batches.POSITIONS_TABLE}/source={source}"))
        assert batches.drop_stored_positions(positions, root, source, "other").count() == 0
    assert sizes[1] < sizes[0] + 10_000


def test_bitmaps_of_many_batches_are_united(spark, root, monkeypatch):
    monkeypatch.setattr(batches, "UNITE_AT", 3)
    path, kept = f"{root}/{batches.POSITIONS_TABLE}/source=topic", []
    for k in range(5):
        load(records(spark, [(0, 2 * k), (0, 2 * k + 1), (0, 0)]), root, str(k), kept)
    assert [len(rows) for rows in kept] == [3, 2, 2, 2, 2]
    assert len(fs.matching_dirs(spark, path, "kafka_partition=0/block=0/batch_id=*")) <= 3
    assert batches.drop_stored_positions(records(spark, [(0, k) for k in range(11)]), root, "topic", "x").collect() == [(0, 10, "x")]

    # Moving the old bitmaps aside fails once; nothing is forgotten.
    def lost(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(batches.fs, "move", lost)
        for k in (5, 6):
            try:
                load(records(spark, [(0, 2 * k), (0, 1)]), root, str(k), kept)
            except OSError:
                pass
    load(records(spark, [(0, k) for k in range(13)]), root, "7", kept)
    stored = [r.kafka_offset for rows in kept for r in rows if r.kafka_offset > 0]
    assert sorted(stored) == list(range(1, 13))


def test_copies_are_dropped_in_the_shuffle_that_groups_rows_for_writing(spark, root, monkeypatch):
    monkeypatch.setattr(store, "GROUP_ROWS", 3)
    day = 86_400_000
    rows = [event_msg(k, f"e{k}", k % 4, "click", 1_704_067_200_000 + (k % 3) * day) for k in range(40)]
    messages = events_df(spark, rows + rows[::2] + rows[:5])
    write_event_batch(messages, root, "a", "2024-05-01")
    expected = silver_events(bronze_events(messages, "2024-05-01"))
    for name, count in (("bronze_events", 40), ("silver_events", 40)):
        assert read_layer(spark, root, name).count() == count
    assert sorted(read_layer(spark, root, "silver_events").collect()) == sorted(expected.collect())
    prepared = store._prepared(bronze_events(messages, dedup=False), "bronze_events", "a", position=["_kafka_partition", "_kafka_offset"])
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    # One exchange counts the rows of each day, one moves the rows; they are sorted once.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 1


def test_larger_batches_are_written_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(store, "GROUP_ROWS", 20)
    messages = events_df(spark, [event_msg(k, f"e{k}", k % 4, "click", 1_704_067_200_000) for k in range(1_000)])
    prepared = store._prepared(bronze_events(messages, dedup=False), "bronze_events", "a", position=["_kafka_partition", "_kafka_offset"])
    rows = [r["count"] for r in prepared.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 1_000
    assert max(rows) < 100


def test_silver_is_sorted_in_small_parts(spark, root, monkeypatch):
    tasks = {}

    def write(df, root, name, *args, **options):
        tasks[name] = df.rdd.getNumPartitions()
        store.write_layer(df, root, name, *args, **options)

    monkeypatch.setattr(ingest, "write_layer", write)
    monkeypatch.setattr(ingest, "SORTED_BYTES", 100_000)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    day = 86_400_000
    messages = events_df(spark, [event_msg(k, f"e{k}", k % 4, "click", 1_704_067_200_000 + k * day) for k in range(30)])
    write_event_batch(messages, root, "a", "2024-05-01")
    assert tasks["silver_events"] == 30
    assert read_layer(spark, root, "silver_events").count() == 30
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def test_records_are_not_shuffled_to_a_small_index(spark, root):
    load(records(spark, [(0, o) for o in EDGES]), root, "a", [])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = batches.drop_stored_positions(records(spark, [(0, 7), (0, 9)]), root, "topic", "b")
        assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
        assert [r[1] for r in left.collect()] == [9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
