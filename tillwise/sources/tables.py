"""Readers for the input tables of a retail chain."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.csv_files import read_csv
from tillwise.sources.files import child_path
from tillwise.sources.schemas import (
    FREE_TEXT_TABLES,
    RETAIL_SCHEMAS,
    SCHEMAS,
    require_columns,
)

FILE_FORMATS = ("parquet", "csv")


class TableFolder(str):
    """A directory path with read options for its tables. Can be passed as any ``data_dir``.

    ``paths`` overrides the location of individual tables. ``multiline`` lists the CSV tables with
    multiline values, in addition to the free-text tables; splitting their files requires a shuffle.
    ``crlf`` is passed to `read_csv`.
    """

    def __new__(
        cls,
        folder: str,
        file_format: str = "parquet",
        paths: Mapping[str, str] | None = None,
        multiline: Collection[str] = (),
        crlf: bool = True,
    ) -> TableFolder:
        if file_format not in FILE_FORMATS:
            raise ValueError(f"Unknown file format {file_format!r}")
        if unknown_tables := {*(paths or ()), *multiline} - set(SCHEMAS):
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        instance = super().__new__(cls, folder)
        instance.file_format = file_format
        instance.paths = dict(paths or {})
        instance.multiline = FREE_TEXT_TABLES.union(multiline)
        instance.crlf = crlf
        return instance

    @classmethod
    def of(cls, folder: str) -> TableFolder:
        """Coerce ``folder`` to a `TableFolder`. A plain string defaults to Parquet."""
        return folder if isinstance(folder, cls) else cls(folder)

    def path_of(self, table: str) -> str:
        return self.paths.get(table) or child_path(self, f"{table}.{self.file_format}")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema``. Raise on missing required columns instead of null-filling."""
    expected_schema = StructType.fromDDL(schema)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        require_columns(path, expected_schema.names, df.columns)
        if set(expected_schema) <= set(df.schema):
            return df.select(*expected_schema.names)
    # Only an empty directory or a schema mismatch requires a second file listing.
    return spark.read.schema(expected_schema).parquet(path)


class RetailTables:
    """Lazily loads the tables in a directory with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = TableFolder.of(folder)
        self._opened: dict[str, DataFrame] = {}

    def load(self, name: str) -> DataFrame:
        """Load a table by its name in `SCHEMAS`."""
        if name not in self._opened:
            path = self.folder.path_of(name)
            schema = SCHEMAS[name]
            if self.folder.file_format == "csv":
                multiline = name in self.folder.multiline
                df = read_csv(self.spark, path, schema, multiline, self.folder.crlf)
            else:
                df = read_parquet(self.spark, path, schema)
            self._opened[name] = df
        return self._opened[name]

    def load_all(self) -> dict[str, DataFrame]:
        """Load all eight retail tables, keyed by name. Fail fast if any is missing."""
        return {name: self.load(name) for name in RETAIL_SCHEMAS}

    @property
    def products(self) -> DataFrame:
        return self.load("product_master")

    @property
    def stores(self) -> DataFrame:
        return self.load("store_master")

    @property
    def customers(self) -> DataFrame:
        return self.load("customer_master")

    @property
    def warehouses(self) -> DataFrame:
        return self.load("warehouse_master")

    @property
    def promotions(self) -> DataFrame:
        return self.load("promotion_master")

    @property
    def orders(self) -> DataFrame:
        return self.load("purchase_orders")

    @property
    def movements(self) -> DataFrame:
        return self.load("stock_movements")

    @property
    def sales(self) -> DataFrame:
        return self.load("sales_transactions")
