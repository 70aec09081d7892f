"""Declared schemas of the raw tables and readers that apply them.

Tables are directories or files of Parquet named ``<table>.parquet`` under a source folder. Schemas
are always given, never inferred, so a column that drifts in type fails loudly at the scan instead
of silently changing a result. Only the columns a job selects are read: Spark prunes the rest at
the Parquet scan and pushes filters down to it.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_DDL = {
    # clickstream
    "page_events": "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, "
                   "sequence_number INT, event_time TIMESTAMP_NTZ",
    "page_hierarchy": "page_id INT, page_name STRING, product_category STRING, product_id INT",
    "users": "user_id BIGINT, cookie_id STRING, start_date DATE",
    "campaigns": "campaign_id INT, products STRING, campaign_name STRING, "
                 "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ",
    # delivery
    "customer_orders": "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, "
                       "extras STRING, order_time TIMESTAMP_NTZ",
    "runner_orders": "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
                     "duration STRING, cancellation STRING",
    "pizza_recipes": "pizza_id BIGINT, pizza_name STRING, toppings STRING",
    "pizza_toppings": "topping_id BIGINT, topping_name STRING",
    "runners": "runner_id BIGINT, registration_date DATE",
    "ratings": "order_id BIGINT, rating INT, comment STRING",
    # subscriptions
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    # ledger
    "customer_transactions": "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT",
    "customer_nodes": "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, "
                      "end_date DATE",
    # weekly sales
    "weekly_sales": "week_date STRING, region STRING, platform STRING, segment STRING, "
                    "customer_type STRING, transactions INT, sales BIGINT",
    # retail
    "basket_lines": "prod_id STRING, qty INT, price DECIMAL(10,2), discount INT, member BOOLEAN, "
                    "txn_id STRING, start_txn_time TIMESTAMP_NTZ",
    "product_details": "product_id STRING, price DECIMAL(10,2), product_name STRING, "
                       "category_id INT, segment_id INT, style_id INT, category_name STRING, "
                       "segment_name STRING, style_name STRING",
    # generic order-entry tables, used to stand in for shop purchases and interest panels
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
                "c_mktsegment STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
              "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
            "p_retailprice DOUBLE",
}

_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "DECIMAL(10,2)": T.DecimalType(10, 2),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for item in re.split(r",\s(?![^()]*\))", ddl):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_text_table(spark: SparkSession, source_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read a table with the named columns declared as text.

    Used by cleaning jobs whose input arrives as raw text: every value is kept as written and
    typed afterwards, so a malformed value becomes a reject instead of a failed scan.
    """
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in columns else f.dataType, True)
        for f in SCHEMAS[name].fields
    ])
    return spark.read.schema(schema).parquet(table_path(source_dir, name))
