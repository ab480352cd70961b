"""Catalog tables that grow by whole loads, with a log that says which loads they hold.

Each load writes its rows to a new folder and becomes part of the table as one partition,
``load_no``, at that folder. Rows already stored are neither read, copied nor moved, also
those that the table starts from. The load counts from the moment its entry in the log
is there, which is a single step in the catalog. A load that stopped before leaves nothing
but unread files. One that stopped after is completed by ``catch_up``, which every later
load begins with. Of two loads that begin at once, the later one to finish fails.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATHS = T.StructField("paths", T.MapType(T.StringType(), T.StringType()))


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class LoggedTable:
    """The table ``name``, tables beside it that the same loads fill, and the log ``name``_loads.

    ``beside`` maps the ending of a side table's name to its schema, for example rejected rows. ``entry`` is what the log
    holds for each load. The catalog must outlast the session if the table shall.
    """

    spark: SparkSession
    name: str
    folder: str
    schema: T.StructType
    entry: T.StructType
    beside: dict[str, T.StructType]
    _read: dict[int, list[Row]] = field(default_factory=dict, init=False, compare=False, repr=False)

    def _names(self) -> dict[str, str]:
        return {"": self.name} | {ending: f"{self.name}_{ending}" for ending in self.beside}

    def create(self) -> None:
        """Declare the tables in the catalog where they are missing."""
        log = {"loads": T.StructType([*self.entry.fields, PATHS])}
        for ending, schema in ({"": self.schema} | self.beside | log).items():
            name = f"{self.name}_{ending}" if ending else self.name
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({_columns(schema)}, load_no INT) USING parquet "
                f"PARTITIONED BY (load_no) LOCATION '{self.folder}/{ending or 'rows'}'"
            )

    def loads(self, name: str | None = None) -> list[int]:
        """The numbers of all loads in the log, or in a table."""
        found = self.spark.sql(f"SHOW PARTITIONS {name or f'{self.name}_loads'}").collect()
        return sorted(int(r.partition.partition("=")[2]) for r in found)

    def log(self) -> DataFrame:
        """The entries of all loads, with their ``load_no``."""
        return self.spark.table(f"{self.name}_loads").drop("paths")

    def known_log(self) -> DataFrame:
        """The same, from memory. An entry never changes, so each is read once, however many loads follow."""
        schema = T.StructType([*self.entry.fields, PATHS, T.StructField("load_no", T.IntegerType())])
        return self.spark.createDataFrame([r for load_no in self.loads() for r in self._entries(load_no)], schema).drop("paths")

    def _entries(self, load_no: int) -> list[Row]:
        if load_no not in self._read:
            new = [n for n in self.loads() if n not in self._read]
            found = self.spark.table(f"{self.name}_loads").where(F.col("load_no").isin(new)).collect()
            self._read.update({n: [r for r in found if r.load_no == n] for n in new})
        return self._read[load_no]

    def rows(self, ending: str = "", loads: list[int] | None = None) -> DataFrame:
        """The rows of all loads, or of some, without reading the others."""
        rows = self.spark.table(self._names()[ending])
        return (rows if loads is None else rows.where(F.col("load_no").isin(loads))).drop("load_no")

    def catch_up(self) -> None:
        """Show the rows of every load in the log."""
        missing = {ending: set(self.loads()) - set(self.loads(name)) for ending, name in self._names().items()}
        for load_no in sorted(set().union(*missing.values())):
            for ending, path in self._entries(load_no)[0].paths.items():
                if load_no in missing[ending]:
                    self._add(self._names()[ending], load_no, path, "IF NOT EXISTS")

    def _add(self, name: str, load_no: int, path: str, unless: str = "") -> None:
        self.spark.sql(f"ALTER TABLE {name} ADD {unless} PARTITION (load_no = {load_no}) LOCATION '{path}'")

    def next_load(self) -> int:
        """The number of the load that now begins; it sees all rows of the loads before it."""
        self.catch_up()
        return max(self.loads(), default=-1) + 1

    def new_folder(self) -> str:
        """A folder for the files of one attempt at a load."""
        return f"{self.folder}/load-{uuid.uuid4().hex}"

    def commit(self, load_no: int, paths: dict[str, str], entries: DataFrame) -> None:
        """Make written folders the load ``load_no``: ``paths`` maps the endings of tables to Parquet folders.

        Fails if another load has taken the number since this one began.
        """
        held = F.create_map(*[F.lit(x) for pair in paths.items() for x in pair]).cast(PATHS.dataType)
        log = f"{self.new_folder()}/log"
        entries.select(*[F.col(f.name).cast(f.dataType) for f in self.entry.fields], held.alias("paths")).coalesce(1).write.parquet(log)
        self._add(f"{self.name}_loads", load_no, log)
        self.catch_up()
