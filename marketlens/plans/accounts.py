"""People with several accounts: clients that share contact details, and what they sell to themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.components import connected_components
from marketlens.operators.joins import join_small
from marketlens.plans.sales import DEDUP_TRANSACTIONS_SQL, dedup_transactions


def linked_clients(client: DataFrame) -> DataFrame:
    """Groups of clients that share an email address (in any case) or a phone number, directly or through others.

    Returns client_id, the group's smallest client_id as group_id, and group_size; clients without links give no row.
    Spaces around a value don't count, and missing or blank values link nobody. All clients with one value are linked to
    the smallest of them, so a number that a third of all clients share makes one link each and not a link per pair.
    """
    contacts = F.array(
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.trim("cellphone").alias("value")),
    )
    known = client.select("client_id", F.inline(contacts)).where("value != ''")
    first = known.groupBy("kind", "value").agg(F.min("client_id").alias("first"), F.max("client_id").alias("last"))
    links = known.join(first.where("first != last").drop("last"), ["kind", "value"])
    groups = connected_components(links, "client_id", "first").withColumnsRenamed({"node": "client_id", "component": "group_id"})
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("client_id", "group_id", "group_size")


LINKED_CLIENTS_SQL = """
WITH RECURSIVE contact AS (
  SELECT client_id, 'email' AS kind, lower(trim(email)) AS value FROM client
  UNION SELECT client_id, 'phone', trim(cellphone) FROM client),
link AS (
  SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM contact a JOIN contact b USING (kind, value)
  WHERE value <> '' AND a.client_id <> b.client_id),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a)
SELECT a AS client_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""


def self_dealing_orders(transactions: DataFrame, client: DataFrame) -> DataFrame:
    """Orders whose buyer and seller are one account (link 'same') or belong to one group of linked accounts ('linked')."""
    orders = dedup_transactions(transactions).select("order_id", "buyer_id", "seller_id", "created_at")
    groups = linked_clients(client).select("client_id", "group_id").checkpoint()
    buyers, sellers = groups.toDF("buyer_id", "buyer_group"), groups.toDF("seller_id", "seller_group")
    # Few clients are linked, so most orders drop out at the first join unless buyer and seller are equal.
    same = orders.where("buyer_id = seller_id").withColumn("link", F.lit("same"))
    linked = join_small(join_small(orders.where("buyer_id != seller_id"), buyers, "buyer_id"), sellers, "seller_id")
    linked = linked.where("buyer_group = seller_group").withColumn("link", F.lit("linked"))
    return same.unionByName(linked.select(same.columns))


SELF_DEALING_ORDERS_SQL = """
WITH g AS (""" + LINKED_CLIENTS_SQL + """)
SELECT order_id, buyer_id, seller_id, created_at, CASE WHEN buyer_id = seller_id THEN 'same' ELSE 'linked' END AS link
FROM (""" + DEDUP_TRANSACTIONS_SQL + """) t
LEFT JOIN g b ON b.client_id = buyer_id LEFT JOIN g s ON s.client_id = seller_id
WHERE buyer_id = seller_id OR b.group_id = s.group_id
"""
