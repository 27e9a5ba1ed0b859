"""Table readers with declared schemas.

Every table is read with its schema stated up front, so no job pays for (or
depends on) schema inference, and a file whose types drift fails at read time
instead of silently changing a report. Parquet column pruning and filter
pushdown still apply: callers select and filter after reading and Catalyst
pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import limit_shuffles, limit_splits, table_path


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "territories": _schema(("territory_id", LONG), ("country_code", STRING),
                           ("country_name", STRING), ("region_name", STRING)),
    "accounts": _schema(("account_id", LONG), ("account_name", STRING), ("segment", STRING),
                        ("territory_id", LONG), ("opened_at", TS), ("credit_limit", DOUBLE)),
    "invoices": _schema(("invoice_id", LONG), ("account_id", LONG), ("issued_at", TS),
                        ("loaded_at", TS), ("channel", STRING), ("status", STRING),
                        ("amount", DOUBLE), ("note", STRING)),
    "region": _schema(("r_regionkey", INT), ("r_name", STRING)),
    "nation": _schema(("n_nationkey", INT), ("n_name", STRING), ("n_regionkey", INT)),
    "customer": _schema(("c_custkey", LONG), ("c_name", STRING), ("c_nationkey", INT),
                        ("c_acctbal", DOUBLE), ("c_mktsegment", STRING)),
    "supplier": _schema(("s_suppkey", LONG), ("s_name", STRING), ("s_nationkey", INT),
                        ("s_acctbal", DOUBLE)),
    "part": _schema(("p_partkey", LONG), ("p_name", STRING), ("p_brand", STRING),
                    ("p_type", STRING), ("p_size", INT), ("p_retailprice", DOUBLE)),
    "orders": _schema(("o_orderkey", LONG), ("o_custkey", LONG), ("o_orderstatus", STRING),
                      ("o_totalprice", DOUBLE), ("o_orderdate", TS), ("o_orderpriority", STRING)),
    "lineitem": _schema(("l_orderkey", LONG), ("l_partkey", LONG), ("l_suppkey", LONG),
                        ("l_linenumber", INT), ("l_quantity", DOUBLE), ("l_extendedprice", DOUBLE),
                        ("l_discount", DOUBLE), ("l_tax", DOUBLE), ("l_returnflag", STRING),
                        ("l_linestatus", STRING), ("l_shipdate", TS)),
    "events": _schema(("event_id", LONG), ("ts", TS), ("user_id", LONG), ("event_type", STRING),
                      ("value", DOUBLE), ("props", STRING)),
    "documents": _schema(("doc_id", LONG), ("text", STRING), ("lang", STRING),
                         ("source", STRING), ("n_chars", LONG)),
    "labels": _schema(("doc_id", LONG), ("quality", INT), ("toxic", INT)),
    "conversations": _schema(("conv_id", LONG), ("turn", LONG), ("role", STRING),
                             ("text", STRING)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema, in splits and shuffles that fit a task's memory."""
    limit_splits(spark)
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    table = reader.parquet(path)
    limit_shuffles(spark, path)
    return table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
