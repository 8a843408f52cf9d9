"""The collection of input DataFrames passed to operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The `{name}` table.")


class Tables:
    """An immutable snapshot of a school's tables.

    Pass the DataFrames directly, as in `Tables({"checks": spark.table("school.checks")})`, or pass
    `open_table`, which is called with a table's name to load it on first access.
    """

    peers = _table("peers")
    tasks = _table("tasks")
    checks = _table("checks")
    p2p = _table("p2p")
    verter = _table("verter")
    xp = _table("xp")
    transferred_points = _table("transferred_points")
    friends = _table("friends")
    recommendations = _table("recommendations")
    time_tracking = _table("time_tracking")
    check_calls = _table("check_calls")
    import_lines = _table("import_lines")

    def __init__(
        self,
        frames: Mapping[str, DataFrame] | None = None,
        open_table: Callable[[str], DataFrame] | None = None,
    ):
        self._frames = dict(frames or {})
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames and self._open_table:
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def at_hand(self, name: str) -> DataFrame | None:
        """Return the DataFrame registered under `name`, if any, without trying to load it."""
        return self._frames.get(name)

    def including(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given DataFrames added, replacing any with the same name."""
        return Tables(self._frames | frames, self._open_table)
