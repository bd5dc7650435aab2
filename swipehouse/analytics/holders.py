"""Cardholder entity resolution and per-holder usage aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipehouse.functions.clock import month_label, month_number
from swipehouse.functions.text import is_set, normalized_words
from swipehouse.operators.graph import with_component_aggregates
from swipehouse.operators.hot_keys import HotKeys, lookup_join
from swipehouse.operators.usage import usage_aggregates
from swipehouse.scratch import materialize, materialize_with_count

# Honorifics ignored in name matching. "Jr" and "Sr" are not listed because they distinguish people.
TITLES = ("mr", "mrs", "ms", "miss", "mx", "dr", "prof")

# Common street suffix abbreviations mapped to their full forms.
STREET_SUFFIXES = {
    "ave": "avenue",
    "blvd": "boulevard",
    "cres": "crescent",
    "ct": "court",
    "dr": "drive",
    "ln": "lane",
    "pl": "place",
    "qy": "quay",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "wy": "way",
}

# Words that precede a unit number within a building.
UNIT_DESIGNATORS = ("apartment", "apt", "flat", "floor", "room", "suite", "unit")

# Normalized placeholder values that indicate a missing address.
ADDRESS_PLACEHOLDERS = (
    "0",
    "n a",
    "na",
    "no address",
    "none",
    "not available",
    "not known",
    "null",
    "tbd",
    "unknown",
    "x",
)


def _aggregate_monthly_usage(transactions: DataFrame, *holder_cols: str) -> DataFrame:
    return (
        transactions.groupBy(month_number().alias("month"), *holder_cols)
        .agg(F.count_distinct("card_number").alias("card_count"), *usage_aggregates())
        .withColumn("month", month_label("month"))
    )


def aggregate_usage_by_raw_holder(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly usage by holder name and billing address, without normalization."""
    return _aggregate_monthly_usage(transactions, "card_holder_name", "billing_address")


def aggregate_usage_by_resolved_holder(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly usage by resolved holder, across cards, address changes and spelling variants."""
    holders = materialize(resolve_holders(transactions))
    return _aggregate_monthly_usage(
        lookup_join(transactions, holders, ["card_number"]), "holder_id", "holder_name"
    )


def _sorted_token_key(tokens: Column) -> Column:
    return F.array_join(F.sort_array(tokens), " ")


def _with_address_parts(addresses: DataFrame) -> DataFrame:
    """Parse the address into ``whole`` (sorted tokens), ``street`` (with house number), ``town`` and ``postcode``.

    Components that cannot be parsed are null. All are null for a placeholder such as ``n/a``.
    """
    suffix_map = F.map_from_arrays(
        F.lit(list(STREET_SUFFIXES)), F.lit(list(STREET_SUFFIXES.values()))
    )

    def normalize_line(line: Column) -> Column:
        tokens = F.transform(
            normalized_words(line),
            lambda word: F.coalesce(F.try_element_at(suffix_map, word), word),
        )
        return F.array_join(tokens, " ")

    def extract_part(col_name: str, pattern: str, group: int = 1) -> Column:
        return F.nullif(F.trim(F.regexp_extract(col_name, pattern, group)), F.lit(""))

    suffix_re = "|".join(STREET_SUFFIXES.values())
    # The street is the first line with a digit and a letter, cut after its last street suffix if a digit precedes it.
    street_re = (
        rf"(?:^|,)(?=[^,]*\d)(?=[^,]*\pL)([^,]*\d[^,]* (?:{suffix_re})\b|[^,]*)(.*)"
    )
    tokens = F.regexp_extract_all("lines", F.lit("[^ ,]+"), 0)
    return (
        addresses.withColumn(
            "lines",
            F.array_join(F.transform(F.split("address", ","), normalize_line), ","),
        )
        .withColumn(
            "building",
            F.regexp_replace(
                "lines", rf"\b(?:{'|'.join(UNIT_DESIGNATORS)}) \w*\d\w*", ""
            ),
        )
        .withColumns(
            {
                "street": extract_part("building", street_re),
                "rest": extract_part("building", street_re, 2),
            }
        )
        .select(
            *addresses.columns,
            "street",
            F.when(
                ~F.array_join(tokens, " ").isin("", *ADDRESS_PLACEHOLDERS),
                _sorted_token_key(tokens),
            ).alias("whole"),
            extract_part("rest", r"(\pL[\pL\pM ]*)").alias("town"),
            extract_part("rest", r"\b(\d{4,})\b").alias("postcode"),
        )
    )


def _build_address_memberships(holder_records: DataFrame) -> DataFrame:
    """Build ``(node, link)`` memberships in which spelling variants of the same name and address share a link.

    Identical addresses always match. Otherwise the town or postcode must match, as must the house number and street,
    allowing a one-letter typo. A street with no town or postcode matches only if the holder name and street map to a
    single locality.
    """
    addresses = materialize(
        _with_address_parts(holder_records.select("node", "name", "address").distinct())
    )
    street_flags = addresses.groupBy("name", "street").agg(
        F.expr("any(town IS NULL AND postcode IS NULL)").alias("seen_bare"),
        F.expr("min(town) <=> max(town) AND min(postcode) <=> max(postcode)").alias(
            "in_one_place"
        ),
    )
    deletion_variants = F.expr(r"""transform(sequence(1, length(street)),
                      at -> IF(substr(street, at, 1) RLIKE '\\pL' AND substr(' ' || street, at, 1) NOT RLIKE '\\d',
                               overlay(street, '', at, 1), street))""")

    def build_fuzzy_keys(locality_col: str) -> Column:
        return F.transform(
            deletion_variants,
            lambda variant: F.concat(variant, F.lit(","), locality_col),
        )

    exact_keys = F.array(
        "whole",
        F.when(F.expr("seen_bare AND in_one_place"), F.concat("street", F.lit(","))),
    )
    signatures = F.concat(
        exact_keys,
        *[F.coalesce(build_fuzzy_keys(c), F.array()) for c in ("town", "postcode")],
    )
    return (
        lookup_join(addresses, street_flags, ["name", "street"])
        .withColumn(
            "signature", F.explode(F.array_distinct(F.array_compact(signatures)))
        )
        .selectExpr("node", "concat('home:', name, ':', signature) AS link")
    )


def resolve_holders(transactions: DataFrame) -> DataFrame:
    """Return one row per card number with its ``holder_id``, ``holder_name`` and the holder's card count.

    Two cards resolve to the same holder if one is a reissue of the other, or if their names and addresses match,
    allowing for spelling variants. A card seen at both an old and a new address links the two, while people who
    share only a name or only an address stay separate. Each card is matched on its most frequent name, so a
    shared card does not merge its users. The ``holder_id`` is the holder's lowest ``card_id``, which avoids
    exposing a card number.
    """
    # Fall back to the shipping address if the billing address is missing, except for fraud, which ships elsewhere.
    address = F.coalesce(
        F.nullif(F.trim("billing_address"), F.lit("")),
        F.when(~is_set("fraud_flag"), F.col("shipping_address")),
    )
    name_key = _sorted_token_key(
        F.filter(normalized_words("card_holder_name"), lambda word: ~word.isin(*TITLES))
    )
    records, row_count = materialize_with_count(
        transactions.withColumnRenamed("card_number", "node")
        .groupBy("node", "card_id", "card_holder_name", address.alias("address"))
        .count()
        .withColumn("name", name_key)
    )
    cards = materialize(
        records.groupBy("node", "card_id", "name")
        .agg(
            (-F.sum("count")).alias("rarity"),
            F.min("card_holder_name").alias("holder_name"),
        )
        .groupBy("node")
        .agg(F.min(F.struct("rarity", "card_id", "name", "holder_name")).alias("usual"))
        .select("node", "usual.*")
    )
    matched = lookup_join(
        records,
        cards,
        ["node", "name"],
        "left_semi",
        HotKeys.find(records, ["node"], row_count),
    )
    address_links = _build_address_memberships(matched.where("name != ''"))
    card_links = cards.selectExpr("node", "concat('card:', card_id) AS link")
    holders = with_component_aggregates(
        cards,
        address_links.union(card_links),
        first=F.min(F.struct("card_id", "holder_name")),
        holder_cards=F.count("*"),
    )
    return holders.selectExpr(
        "node AS card_number",
        "first.card_id AS holder_id",
        "first.holder_name",
        "holder_cards",
    )
