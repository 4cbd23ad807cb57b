"""Jobs over shopper accounts that write every table with user ids anew.

``account_merge`` joins accounts that share an email and moves what they did to
the surviving account. ``anonymised_export`` writes the tables for outside
analysts, with keyed one-way names instead of ids and without personal data.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shoplens.session import ensure_utc, new_run_dir
from shoplens.sources.tables import ShopTables

ACTIVITY = ("web_sessions", "carts", "shop_orders", "event_log")

# --- merge ---------------------------------------------------------------------


def account_map(shoppers: DataFrame) -> DataFrame:
    """Each account (user_id) and the account with its email that survives: the smallest user_id."""
    accounts = shoppers.select("user_id", F.lower("email").alias("account"))
    survivors = accounts.groupBy("account").agg(F.min("user_id").alias("survivor"))
    return accounts.join(survivors, "account").select("user_id", "survivor")


def merged_shoppers(shoppers: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per surviving account, with ``accounts``: how many were merged.

    Names and address are the first non-null ones by user_id, devices those of all accounts;
    the other columns are the survivor's. An account that was alone stays as it is.
    """
    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("user_id"))).alias(column)

    kept = F.min_by(F.struct(*shoppers.columns), "user_id").alias("row")
    groups = (shoppers.join(survivors, "user_id").groupBy("survivor").agg(
        F.count(F.lit(1)).alias("accounts"), kept, first("first_name"), first("last_name"), first("address"),
        F.sort_array(F.collect_list(F.struct("user_id", "devices"))).alias("lists")))
    devices = F.flatten(F.filter(F.col("lists.devices"), lambda d: d.isNotNull()))
    new = {c: F.col(c) for c in ("first_name", "last_name", "address")} | {
        "devices": F.when(F.col("accounts") > 1, F.array_distinct(devices)).otherwise(F.col("row.devices"))}
    return groups.select(*(new.get(c, F.col("row")[c]).alias(c) for c in shoppers.columns), "accounts")


def run_account_merge(t: ShopTables, out: str) -> DataFrame:
    """Write the merged shoppers, the map of accounts and the moved activity under ``out``.

    Returns one row per surviving account with the number of rows that belong to it.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}.parquet")
        return t.spark.read.schema(df.schema).parquet(f"{out}/{name}.parquet")

    survivors = written(account_map(t.shoppers), "account_map")
    merged = written(merged_shoppers(t.shoppers, survivors), "merged")
    written(merged.drop("accounts"), "shoppers")
    # Only accounts that did not survive change anything; most tables' rows stay as they are.
    moved = survivors.filter("user_id <> survivor")
    counts = []
    for name in ACTIVITY:
        rows = t.table(name)
        rows = written(rows.join(moved, "user_id", "left").withColumn("user_id", F.coalesce("survivor", "user_id"))
                       .select(*rows.columns), name)
        n = F.count_distinct("event_id") if name == "event_log" else F.count(F.lit(1))
        counts.append(rows.groupBy("user_id").agg(n.alias("n")).withColumn("name", F.lit(name)))
    per_user = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3]).groupBy("user_id").agg(
        *(F.sum(F.when(F.col("name") == name, F.col("n")).otherwise(0)).alias(name) for name in ACTIVITY))
    devices = F.size(F.array_distinct(F.array_compact("devices.device_id")))
    return merged.join(per_user, "user_id", "left").select(
        "user_id", "email", "first_name", "last_name", "accounts",
        F.when(F.col("devices").isNull(), 0).otherwise(devices).cast("bigint").alias("devices"),
        *(F.coalesce(table, F.lit(0)).alias(name) for table, name in
          zip(ACTIVITY, ("sessions", "carts", "orders", "events"))))


def account_merge(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return run_account_merge(ShopTables(spark, root), new_run_dir(spark, "account-merge"))


# --- export ----------------------------------------------------------------------

EXPORTED = ("shoppers", *ACTIVITY)
KEYED = {"user_id": "shopper_key", "device_id": "device_key"}
PERSONAL = {"email", "password_hash", "first_name", "last_name", "address_id", "street", "zip",
            "ship_street", "ship_zip", "provider_ref"}
BLOCK = 64  # bytes of a SHA-256 block


def keyed_name(kind: str, value: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of an id: nobody can compute or test it without the secret. Null stays null."""
    message = F.encode(F.concat(F.lit(f"{kind}:"), value.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def without_personal_data(kind: DataType, value: Column, inner: Column, outer: Column) -> Column:
    """A value of any type without personal fields, and with names for ids, at every depth."""
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: without_personal_data(kind.elementType, x, inner, outer))
    if isinstance(kind, StructType):
        fields = [(keyed_name(f.name, value[f.name], inner, outer) if f.name in KEYED else
                   without_personal_data(f.dataType, value[f.name], inner, outer)).alias(KEYED.get(f.name, f.name))
                  for f in kind if f.name not in PERSONAL]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def anonymised_tables(t: ShopTables, secret: str) -> dict[str, DataFrame]:
    """All exported tables without personal data.

    The secret is read from a table of one row, as a literal would stand in plans and event logs.
    """
    key = secret.encode()
    if not key:
        raise ValueError("the secret must not be empty")
    key = key if len(key) <= BLOCK else hashlib.sha256(key).digest()
    pads = t.spark.createDataFrame(
        [tuple(bytearray(b ^ mask for b in key.ljust(BLOCK, b"\0")) for mask in (0x36, 0x5C))], "inner binary, outer binary")
    tables = {}
    for name in EXPORTED:
        rows = t.table(name)
        keyed = rows.select(F.struct(*rows.columns).alias("row"), pads.select("inner").scalar().alias("inner"),
                            pads.select("outer").scalar().alias("outer"))
        clean = without_personal_data(rows.schema, F.col("row"), F.col("inner"), F.col("outer"))
        tables[name] = keyed.select(clean.alias("row")).select("row.*")
    return tables


def run_anonymised_export(t: ShopTables, out: str, secret: str) -> dict[str, DataFrame]:
    """Write all exported tables under ``out`` and return them."""
    for name, table in anonymised_tables(t, secret).items():
        table.write.parquet(f"{out}/{name}.parquet")
    return {name: t.spark.read.parquet(f"{out}/{name}.parquet") for name in EXPORTED}


def anonymised_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The exported orders. Without a secret, one is drawn that nobody keeps: keys then differ between runs."""
    ensure_utc(spark)
    tables = run_anonymised_export(ShopTables(spark, root), new_run_dir(spark, "export"), secret or secrets.token_hex(32))
    return tables["shop_orders"].select("order_id", "shopper_key", "status", "order_date", "total_amount",
                                        "ship_city", "ship_state", "ship_country")
