"""The keyed transfer-state table: merges, replays and compaction."""

from datetime import datetime

from pixflat.plans import state as ST
from pixflat.session import remove_own, scratch_path

EVENTS = "cod_idef_trsf_spi string, cod_situ_trsf_spi string, dat_hor_evnt timestamp_ntz, year int, month int, day int, hour int"


def _events(spark):
    t = datetime
    rows = [
        ("a", "X_START", t(2024, 1, 1, 0, 5), 2024, 1, 1, 0),
        ("a", "FINALIZACAO_CREDITO_PROCESSADA", t(2024, 1, 1, 0, 9), 2024, 1, 1, 1),
        ("a", "FINALIZACAO_CREDITO_PROCESSADA", t(2024, 1, 1, 0, 9), 2024, 1, 1, 1),
        # a late row with an older event time must not replace the state
        ("a", "Z_OLD", t(2024, 1, 1, 0, 1), 2024, 1, 1, 2),
        ("b", None, t(2024, 1, 1, 1, 0), 2024, 1, 1, 1),
        ("b", "A", t(2024, 1, 1, 1, 0), 2024, 1, 1, 2),
    ]
    return spark.createDataFrame(rows, EVENTS)


def _state(spark, root):
    return {r.cod_idef_trsf_spi: (r.cod_situ_trsf_spi, r.n_rows) for r in ST.read_transfer_state(spark, root).collect()}


def test_merge_replay_and_compaction(spark):
    ev = _events(spark)
    root = scratch_path(spark, "state")
    hours = [datetime(2024, 1, 1, h) for h in range(3)]
    ST.merge_hour_batches(spark, root, ev, hours[:2], hours_per_job=1)
    assert _state(spark, root) == {"a": ("FINALIZACAO_CREDITO_PROCESSADA", 3), "b": (None, 1)}
    ST.compact_transfer_state(spark, root)
    ST.merge_hour_batches(spark, root, ev, hours, hours_per_job=2)
    expected = {"a": ("FINALIZACAO_CREDITO_PROCESSADA", 4), "b": ("A", 2)}
    assert _state(spark, root) == expected
    # replaying committed batches changes nothing, before and after compaction
    assert ST.merge_hour_batches(spark, root, ev, hours) == []
    assert _state(spark, root) == expected
    ST.compact_transfer_state(spark, root)
    assert _state(spark, root) == expected
    # the compacted batches' folders are no longer needed: the state stays without them
    for delta in ST.merged_deltas(spark, root):
        remove_own(spark, delta)
    assert _state(spark, root) == expected
