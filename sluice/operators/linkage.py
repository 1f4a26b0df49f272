"""Linking files and listings: resubmission chains and listing entities.

Resubmission groups are connected components of a graph whose nodes are
source files and whose edges join files that share an identical record. No
pair list is ever built inside a record group: each file holding a record
is linked to the group's least file (a star), which keeps the edge count
linear in the (record, file) pairs even for a record repeated in a third of
all files. Chains of any length are followed to their end, in a number of
rounds that grows with the logarithm of the chain (see ``components``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.contract import Contract
from sluice.functions.text import clean_name
from sluice.operators.components import components
from sluice.presets import LISTINGS


def record_key(cols: list[str]) -> Column:
    """An exact text key of a whole record; NULL and the text 'null' stay distinct."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def shared_record_edges(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """(node, other) edges from each file to the least file sharing one of its records."""
    pairs = records.select("source_file", record_key(list(contract.record_columns)).alias("rec")).distinct()
    anchors = (pairs.groupBy("rec")
               .agg(F.min("source_file").alias("anchor"), F.count(F.lit(1)).alias("n_files"))
               .filter(F.col("n_files") > 1))
    return (pairs.join(anchors, "rec")
            .select(F.col("source_file").alias("node"), F.col("anchor").alias("other"))
            .filter(F.col("node") != F.col("other"))
            .distinct())


def resubmission_groups(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Files in chains linked by identical records, with the chain's least file and size."""
    comp = components(shared_record_edges(records, contract))
    sizes = comp.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "root")
            .select(F.col("node").alias("source_file"), F.col("root").alias("group_id"), "group_size"))


def name_key(name: Column) -> Column:
    """Listing-name key: cleaned, lower-case, digits dropped, letters and single spaces only."""
    letters = F.regexp_replace(F.lower(clean_name(name)), "[^\\p{L}]+", " ")
    return F.trim(letters)


def address_key(address: Column) -> Column:
    """Address key: lower-case, punctuation dropped, runs of spaces collapsed, leading zeros off numbers."""
    s = F.regexp_replace(F.lower(address), "[^\\p{L}\\p{N}]+", " ")
    s = F.regexp_replace(s, "(^| )0+([0-9])", "$1$2")
    return F.trim(s)


def with_listing_key(rows: DataFrame, name: Column, address: Column) -> DataFrame:
    """Add the key of the listing that a row describes: name_key and address_key.

    A row without letters in its name is known by its address alone; one that has
    no address either is known by whatever its name holds.
    """
    by_name, by_address = F.coalesce(name_key(name), F.lit("")), F.coalesce(address_key(address), F.lit(""))
    bare = F.coalesce(F.lower(F.trim(name)), F.lit(""))
    return (rows.withColumn("address_key", by_address)
            .withColumn("name_key", F.when((by_name == "") & (F.col("address_key") == ""), bare).otherwise(by_name)))


def listing_entity_resolution(records: DataFrame, contract: Contract = LISTINGS) -> DataFrame:
    """Group raw (name, address) variants into listing entities.

    Two rows describe the same listing when their name keys match and their
    address keys match (a missing address only matches a missing address).
    One row per distinct raw (Name, Address) with its entity id, the entity's
    row count and how many raw variants it has.
    """
    name = F.col(contract.column(contract.name_header))
    address = F.col(contract.column(contract.address_header))
    variants = (records.groupBy(name.alias("Name"), address.alias("Address"))
                .agg(F.count(F.lit(1)).alias("rows")))
    variants = with_listing_key(variants, F.col("Name"), F.col("Address"))
    entity = F.sha2(F.concat_ws("|", "name_key", "address_key"), 256)
    per_entity = variants.groupBy("name_key", "address_key").agg(F.sum("rows").alias("entity_rows"),
                                                   F.count(F.lit(1)).alias("n_variants"))
    return (variants.join(per_entity, ["name_key", "address_key"]).withColumn("entity_id", entity)
            .select("Name", "Address", "entity_id", "name_key", "address_key", "rows", "entity_rows", "n_variants"))
