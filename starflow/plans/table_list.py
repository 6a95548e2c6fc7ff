"""The list of a warehouse's finished tables, kept in the warehouse folder itself.

A catalog may end with its session, and a folder of files doesn't tell whether
its writing finished.  So each change of the warehouse adds one small file that
holds the whole list as it is from then on; the newest one counts.  A change
may name several tables, which then change together or not at all.

Nothing is ever rewritten in place: a table's next version goes to a new
folder, and the list is what makes it the table.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ..session import create_text, list_names, read_text


class TableList:
    """Entries by table name: ``path``, ``columns`` (DDL), and where given ``comment``, ``buckets`` and ``parts``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = f"{location}/_tables"

    def _newest(self) -> int:
        return max((int(name[:-5]) for name in list_names(self.spark, self.folder) if name.endswith(".json")), default=0)

    def exists(self) -> bool:
        return self._newest() > 0

    def read(self) -> dict[str, dict]:
        newest = self._newest()
        return json.loads(read_text(self.spark, f"{self.folder}/{newest:012d}.json")) if newest else {}

    def change(self, entries: dict[str, dict | None]) -> None:
        """Replace the named entries together; None takes one out.  Raises if another session was faster."""
        newest = self._newest()
        listed = json.loads(read_text(self.spark, f"{self.folder}/{newest:012d}.json")) if newest else {}
        listed = {name: entry for name, entry in {**listed, **entries}.items() if entry is not None}
        if not create_text(self.spark, f"{self.folder}/{newest + 1:012d}.json", json.dumps(listed, indent=1)):
            raise RuntimeError(f"another session changed the warehouse at {self.folder} at the same time; try again")
