"""A store of tables that change together, one commit at a time.

Each table is a list of folders.  A commit writes only what changed: new rows become one more
folder, a changed table gets a folder of its own, and all others stay where they are.  The commit
counts once its entry is in the store's log, so readers see all of it or nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators.posting import NewRows, Posted
from tradeledger.sources import log
from tradeledger.sources.tables import SCHEMAS, Snapshot, table_path


class Store:
    """The tables under ``root``.  One job at a time may commit; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def create(self, snapshot_dir: str) -> int:
        """Starts the store from the tables of a snapshot folder, which are read where they lie."""
        paths = {name: table_path(self.spark, snapshot_dir, name) for name in SCHEMAS}
        return log.append(self.spark, self.root, {
            "tables": {name: [path] for name, path in paths.items() if log.exists(self.spark, path)}})

    def _entry(self, version: int | None = None) -> dict:
        found = log.latest(self.spark, self.root, version)
        if found is None:
            raise FileNotFoundError(f"no store under {self.root}")
        return found[1]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The tables as they are now, or as of an earlier commit."""
        return Snapshot(self.spark, tables={
            name: self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
            for name, paths in self._entry(version)["tables"].items()})

    def reports(self, version: int | None = None) -> dict[str, DataFrame]:
        """What the last commit reported beside the tables, such as outcomes and rejects."""
        return {name: self.spark.read.parquet(path) for name, path in self._entry(version)["reports"].items()}

    def commit(self, changes: Mapping[str, DataFrame | NewRows], reports: Mapping[str, DataFrame]) -> int:
        """Writes changed tables and reports, and puts them in force together."""
        tables = dict(self._entry()["tables"])
        folder = os.path.join(self.root, f"commit-{uuid.uuid4().hex[:12]}")
        written = {}
        for name, df in reports.items():
            written[name] = os.path.join(folder, "reports", name)
            df.write.parquet(written[name])
        for name, change in changes.items():
            path = os.path.join(folder, name)
            if isinstance(change, NewRows):
                change.rows.write.parquet(path)
                tables[name] = [*tables.get(name, []), path]
            else:
                change.write.parquet(path)
                tables[name] = [path]
        return log.append(self.spark, self.root, {"tables": tables, "reports": written})

    def post(self, posted: Posted) -> DataFrame:
        """Commits a batch with its outcomes and rejected requests, and returns the outcomes."""
        self.commit(posted.changes, {"outcomes": posted.outcomes, "rejects": posted.rejects, **posted.reports})
        return self.reports()["outcomes"]
