"""Loading the source tables with their declared schemas.

Every table is read lazily, on first use, so a report only touches the files it needs.
The stored schema must match the declared one column for column (names and types;
nullability is not compared): a mismatch raises before any report is planned, so a
changed upstream feed fails the run instead of producing wrong branch figures.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    got = [(f.name.lower(), f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"{name}: stored schema differs from the declared one; "
            f"missing or retyped {missing}, unexpected {extra}"
        )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one source table as Parquet from ``{path}/{name}.parquet`` and checks it."""
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def as_declared(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with the columns and types declared for source ``name``.

    Columns are matched by name, ignoring case, and cast, so another system's types
    (``numeric``, ``datetime``) become the declared decimals and timestamps.  Further
    columns are dropped; a missing one is an error.
    """
    declared = SOURCE_SCHEMAS[name]
    present = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{name}: the source lacks columns {missing}")
    return raw.select(*[F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables(Mapping[str, DataFrame]):
    """The source tables of one run, read on first use from one folder.

    ``tables["fund_transfers"]`` reads and checks that table once; later lookups
    return the same DataFrame.  Tables can also be given directly, which is how tests
    and other sources (JDBC, catalog tables) plug in.
    """

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS or self.path is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def preload(self, names: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> Tables:
        """Reads and checks several tables at once; each read waits on its file footer,
        so the reads overlap instead of queueing one after another."""
        todo = [n for n in names if n not in self._frames]
        if self.path is not None and todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                frames = pool.map(lambda n: read_table(self.spark, self.path, n), todo)
                self._frames.update(zip(todo, frames))
        return self

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The tables of a folder; ready-made ones are returned as they are."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def load_sources(tables: Tables) -> DataFrame:
    """One row per source table: its name, rows read (repeats included), declared columns.

    Reading every table also checks every schema, so this is the run's load check.
    The counts are one aggregate per table, unioned into one plan and run as one job.
    """
    tables.preload()
    parts = [
        tables[name].groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(schema.fields)).cast("int").alias("column_count"),
        )
        for name, schema in SOURCE_SCHEMAS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
