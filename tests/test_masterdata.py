"""Client edits replay in order: a rename can free a name for a later request."""

from __future__ import annotations

from tradeledger.operators.masterdata import update_clients
from tradeledger.sources.tables import SCHEMAS, Snapshot


def test_renames_free_names_in_order(spark):
    # Client names below are made up for the test.
    clients = spark.createDataFrame(
        [(1, "Alpha", None, "customer", "a@x.test", None, None),
         (2, "Beta", None, "customer", None, None, None),
         (3, "Gamma", None, "supplier", None, None, None)], SCHEMAS["client"])
    reqs = spark.createDataFrame(
        [(1, 2, "ALPHA", None), (2, 1, "Delta", ""), (3, 2, " alpha ", "b@x.test"),
         (4, 9, "X", None), (5, 3, "  ", None), (6, 3, "Gámma", None)],
        "seq long, id long, name string, email string")
    posted = update_clients(Snapshot(spark, tables={"client": clients}), reqs)
    got = {r["seq"]: (r["accepted"], r["reason"], r["name_after"]) for r in posted.outcomes.collect()}
    assert got == {1: (False, "duplicate", "Beta"), 2: (True, None, "Delta"),
                   3: (True, None, "alpha"), 4: (False, "unknown", None),
                   5: (False, "name", "Gamma"), 6: (True, None, "Gámma")}
    after = {r["id"]: (r["name"], r["email"]) for r in posted.tables["client"].collect()}
    assert after == {1: ("Delta", None), 2: ("alpha", "b@x.test"), 3: ("Gámma", None)}
