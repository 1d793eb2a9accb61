"""Input tables of the report: declared schemas, readers and the ``Sources`` bundle.

Every input is read with its declared schema (never inferred), so a drifted file fails
loudly instead of silently changing types. Tables are read lazily: a job only touches
the files it uses, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.config import DEFAULT_CONFIG, ReportConfig
from salescope.plans.runtime import Intermediates

MONEY4 = T.DecimalType(18, 4)
MONEY2 = T.DecimalType(18, 2)
#: What a value takes in a broadcast table, for estimates; most texts are ids and short labels.
TEXT_BYTES, VALUE_BYTES = 48, 16

SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": T.StructType([
        T.StructField("invoice_date_key", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("product_group_key", T.LongType()),
        T.StructField("carrier_key", T.LongType()),
        T.StructField("supplier_key", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("qty_shipped", T.LongType()),
        T.StructField("extended_price", MONEY4),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]),
    "fact_orders": T.StructType([
        T.StructField("order_date_key", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("location_key", T.LongType()),
        T.StructField("pid_key", T.LongType()),
        T.StructField("order_no", T.StringType()),
        T.StructField("qty_ordered", MONEY2),
        T.StructField("quote_flag", T.StringType()),
        T.StructField("project_quote_flag", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
    ]),
    "fact_credit": T.StructType([
        T.StructField("ship_to_id", T.StringType()),
        T.StructField("terms_key", T.LongType()),
        T.StructField("custcredit_key", T.LongType()),
        T.StructField("amount_paid", MONEY2),
        T.StructField("credit_limit", MONEY2),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ship_to_id", T.StringType()),
        T.StructField("legacy_customer", T.StringType()),
        T.StructField("ship_to_name", T.StringType()),
        T.StructField("date_created", T.TimestampNTZType()),
        T.StructField("freightcode_key", T.LongType()),
        T.StructField("location_key", T.LongType()),
    ]),
    "customer_list": T.StructType([
        T.StructField("customer", T.StringType()),
    ]),
    "dim_fiscaldates": T.StructType([
        T.StructField("date_key", T.StringType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("dt", T.DateType()),
        T.StructField("date_fiscal_yyyy", T.StringType()),
        T.StructField("date_fiscal_yyyymm", T.StringType()),
        T.StructField("ytd_flag", T.IntegerType()),
        T.StructField("mtd_flag", T.IntegerType()),
        T.StructField("daily_flag", T.IntegerType()),
        T.StructField("date_id_py", T.IntegerType()),
        T.StructField("week_day", T.IntegerType()),
    ]),
    "dim_codes": T.StructType([
        T.StructField("code_key", T.LongType()),
        T.StructField("code_set", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "dim_location": T.StructType([
        T.StructField("location_key", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("st", T.StringType()),
    ]),
    "dim_productgroup": T.StructType([
        T.StructField("product_group_key", T.LongType()),
        T.StructField("product_group_id", T.StringType()),
        T.StructField("product_group_desc", T.StringType()),
        T.StructField("cat", T.StringType()),
        T.StructField("cat_desc", T.StringType()),
    ]),
    "dim_item": T.StructType([
        T.StructField("item_key", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_desc", T.StringType()),
    ]),
    "dim_supplier": T.StructType([
        T.StructField("supplier_key", T.LongType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("legacy_vendor_nbr", T.StringType()),
        T.StructField("vendor_name", T.StringType()),
    ]),
    "dim_invloc": T.StructType([
        T.StructField("item_key", T.LongType()),
        T.StructField("supplier_key", T.LongType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Sources:
    """The report's inputs as lazy DataFrames, plus the code lists derived from them.

    ``frames`` may be given directly (tests build small inline tables); otherwise each
    table is read from ``root`` on first use.
    """

    spark: SparkSession
    root: str | None = None
    config: ReportConfig = DEFAULT_CONFIG
    frames: dict[str, DataFrame] = field(default_factory=dict)
    intermediates: Intermediates = field(default_factory=Intermediates)
    _small: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _values: dict[str, object] = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame],
                    config: ReportConfig = DEFAULT_CONFIG) -> Sources:
        return cls(spark=spark, root=None, config=config, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"input table {name!r} was not provided")
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def with_table(self, name: str, df: DataFrame) -> Sources:
        """A copy of these sources with one table replaced (e.g. a batch of new lines)."""
        frames = dict(self.frames)
        frames[name] = df
        return Sources(spark=self.spark, root=self.root, config=self.config, frames=frames,
                       intermediates=self.intermediates)

    def table_rows(self, names: tuple[str, ...]) -> list[int]:
        """Row counts of input tables, those not known yet counted in one job (Parquet answers
        a bare count from its footers), once per ``Sources``."""
        if new := [name for name in names if name not in self._rows]:
            parts = [self.table(n).agg(F.lit(n).alias("t"), F.count(F.lit(1)).alias("n")) for n in new]
            self._rows.update({r["t"]: int(r["n"]) for r in reduce(DataFrame.unionByName, parts).collect()})
        return [self._rows[name] for name in names]

    def broadcast_rows(self, df: DataFrame) -> int:
        """How many rows of ``df`` may be broadcast, by the width of its columns."""
        width = sum(TEXT_BYTES if isinstance(f.dataType, T.StringType) else VALUE_BYTES for f in df.schema.fields)
        return self.config.broadcast_max_bytes // max(width, VALUE_BYTES)

    def small(self, key: str, build: Callable[[], DataFrame], bound_by: tuple[str, ...]) -> DataFrame:
        """A frame derived from dimensions, broadcast-hinted only when it is provably small.

        ``bound_by`` names the input tables whose row counts bound the frame's row count
        (it is a filter, projection, per-key aggregate or key lookup of them). Beyond
        ``config.broadcast_max_bytes`` the frame is met in a shuffled join.
        """
        if key not in self._small:
            df = build()
            fits = max(self.table_rows(bound_by)) <= self.broadcast_rows(df)
            self._small[key] = F.broadcast(df) if fits else df.hint("merge")
        return self._small[key]

    def stored_keys(self, df: DataFrame) -> DataFrame:
        """``df``, computed once and then broadcast-hinted if its real size allows: for keys found in
        the facts, which no dimension bounds."""
        stored = self.intermediates.store(df)
        return F.broadcast(stored) if stored.count() <= self.broadcast_rows(stored) else stored

    def memo(self, key: str, compute: Callable[[], object]) -> object:
        """Compute a small driver-side value (such as a grid axis) once per ``Sources``."""
        if key not in self._values:
            self._values[key] = compute()
        return self._values[key]

    # -- fixed dimensions and the code lists carried in dim_codes ------------------------

    def dim(self, name: str) -> DataFrame:
        return self.small(name, lambda: self.table(name), (name,))

    def _code_set(self, code_set: str, key: str, code: str, label: str) -> DataFrame:
        def build() -> DataFrame:
            return (self.table("dim_codes")
                    .where(F.col("code_set") == code_set)
                    .select(F.col("code_key").alias(key), F.col("code").alias(code),
                            F.col("label").alias(label)))
        return self.small(f"codes:{code_set}", build, ("dim_codes",))

    def carriers(self) -> DataFrame:
        """carrier_key -> order_type (the order type lives on the carrier)."""
        return self._code_set("carrier", "carrier_key", "order_type", "carrier_desc")

    def freight_codes(self) -> DataFrame:
        return self._code_set("freight", "freightcode_key", "freight_cd", "freight_desc")

    def terms(self) -> DataFrame:
        return self._code_set("terms", "terms_key", "terms_cd", "terms_desc")

    def employees(self) -> DataFrame:
        return self._code_set("employee", "pid_key", "emp_no", "emp_name")

    def categories(self) -> DataFrame:
        """cat -> cat_desc, one row per non-null category of the product groups."""
        def build() -> DataFrame:
            return (self.table("dim_productgroup").where(F.col("cat").isNotNull())
                    .groupBy("cat").agg(F.min("cat_desc").alias("cat_desc")))
        return self.small("categories", build, ("dim_productgroup",))


def read_sources(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> Sources:
    return Sources(spark=spark, root=root, config=config)
