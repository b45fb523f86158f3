"""Raw input tables, always read with explicit schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas
from spendlens.sources.store import Store

# The names under which ingestion publishes the raw tables.
INGESTED = {dataset: f"ingested/{dataset}" for dataset in schemas.DATASETS}


class RawFolder(Mapping[str, DataFrame]):
    """Mapping of dataset name to raw table, read from ``raw_<dataset>.parquet`` files or the ingestion output.

    Tables are opened lazily on first access, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = Store(spark, path)
        self._folder = self._store.folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, dataset: str) -> DataFrame:
        if dataset not in self._opened:
            self._opened[dataset] = self._spark.read.schema(
                schemas.raw_schema(dataset)
            ).parquet(*self._paths(dataset))
        return self._opened[dataset]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.DATASETS)

    def __len__(self) -> int:
        return len(schemas.DATASETS)

    def side_table(self, name: str) -> DataFrame:
        """Read an auxiliary input table, such as ``customer_labels``."""
        return self._spark.read.schema(schemas.SIDE_TABLES[name]).parquet(
            self._folder / f"{name}.parquet"
        )

    def optional_side_table(self, name: str) -> DataFrame | None:
        """Read an auxiliary input table, or return None if it does not exist."""
        return self.side_table(name) if self._folder.has(f"{name}.parquet") else None

    def signature(self) -> tuple[int, int]:
        """Return the input file count and a hash of paths, sizes and modification times, without reading contents."""
        paths = [path for dataset in self for path in self._paths(dataset)]
        if self._folder.has("defect_log.parquet"):
            paths.append(self._folder / "defect_log.parquet")
        files_df = self._spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return tuple(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )

    def _paths(self, dataset: str) -> list[str]:
        if INGESTED[dataset] in self._store:
            return self._store.locations(INGESTED[dataset])
        return [self._folder / f"raw_{dataset}.parquet"]
