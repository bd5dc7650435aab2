"""Parse, mask and normalize transaction text fields: flags, expiry dates, card numbers, names and addresses."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipehouse.functions import as_column

# Maps lowercase accented Latin letters to their ASCII base letters using NFD decomposition.
_UNACCENTED = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def parse_flag(text: Column | str) -> Column:
    """Parse ``1``/``true`` or ``0``/``false`` as a boolean (trimmed, case-insensitive); otherwise return null."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin("1", "true"), True).when(
        normalized.isin("0", "false"), False
    )


def is_set(flag: Column | str) -> Column:
    """Return whether the flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def expiry_date(text: Column | str = "card_expiry") -> Column:
    """Parse a card's last valid date from ``yyyy-MM-dd`` or ``MM/yy``; return null for any other format."""
    text = as_column(text)
    month_start = F.make_date(
        text.substr(4, 2).cast("int") + 2000, text.substr(1, 2).cast("int"), F.lit(1)
    )
    return F.when(
        text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date")
    ).when(text.rlike(r"\A(0[1-9]|1[0-2])/\d\d\z"), F.last_day(month_start))


def masked_card(card_number: Column | str = "card_number") -> Column:
    """Mask a card number as twelve asterisks followed by its last four characters. Masking is idempotent."""
    return F.lpad(F.right(card_number, F.lit(4)), 16, "*")


def normalize_address(address: Column | str) -> Column:
    """Trim and lowercase an address; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(address)), F.lit(""))


def normalized_words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, removing Latin accents and punctuation."""
    unaccented = F.translate(
        F.lower(text), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    normalized = F.regexp_replace(
        unaccented, r"[\p{InCombiningDiacriticalMarks}'’]", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
