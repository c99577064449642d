"""Ingesting raw extracts: what is kept, what is set aside, and which rows are compared as a whole."""

import os

from tradeledger.sources import snapshot
from tradeledger.sources.tables import SCHEMAS


def test_only_rows_with_a_null_or_repeated_key_are_compared(spark, tmp_path, monkeypatch):
    compared = []
    cut = snapshot.cut_lineage
    monkeypatch.setattr(snapshot, "cut_lineage", lambda df: compared.append(cut(df)) or compared[-1])
    single = [(i, f"house {i}", None) for i in range(100, 150)]
    repeated = [(1, "north", "a"), (1, "north", "a"), (2, None, None), (2, None, None)]
    wrong = [(3, "east", None), (3, "east", None), (3, "west", None), (None, "lost", None), (None, "lost", None),
             (None, "found", None)]
    rows = spark.createDataFrame(single + repeated + wrong, SCHEMAS["warehouse"])
    rows.write.parquet(str(tmp_path / "raw" / "warehouse.parquet"))
    report, folder = snapshot.ingest(spark, str(tmp_path / "raw"), str(tmp_path / "clean"), ("warehouse",))
    assert [tuple(r) for r in report.collect()] == [("warehouse", 60, 56, 4, 2, 1)]
    read = lambda *path: {tuple(r) for r in spark.read.parquet(os.path.join(folder, *path)).collect()}
    assert read("warehouse") == {*single, *repeated}
    assert spark.read.parquet(os.path.join(folder, "warehouse")).count() == 52
    assert read("_quarantine", "warehouse") == set(wrong)
    whole = [df for df in compared if df.columns == SCHEMAS["warehouse"].names]
    assert [{tuple(r) for r in df.collect()} for df in whole] == [{*repeated, *wrong}]
