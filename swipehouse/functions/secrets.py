"""HMAC digests that keep the key out of query plans, and therefore out of logs."""

from __future__ import annotations

import hmac
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from swipehouse.session import create_small_df

# Environment variables for the card tokenization secret (must never change) and the current and old encryption keys.
SECRET_VARIABLE = "SWIPEHOUSE_SECRET"
KEY_VARIABLE = "SWIPEHOUSE_KEY"
OLD_KEY_VARIABLE = "SWIPEHOUSE_OLD_KEY"

# Block size and padding bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


@dataclass(frozen=True)
class Secret:
    """A master secret (a long random string) from which a separate key is derived for each purpose."""

    text: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.text:
            raise ValueError("A secret is needed, and it must not be empty")

    @classmethod
    def resolve(
        cls, text: str | None = None, variable: str = SECRET_VARIABLE
    ) -> Secret:
        """Create a secret from ``text``, falling back to the environment variable. There is no default secret."""
        if text is None and not os.environ.get(variable):
            raise ValueError(f"A secret is needed: pass one or set {variable}")
        return cls(os.environ[variable] if text is None else text)

    def key(self, purpose: str) -> bytes:
        return hmac.digest(self.text.encode(), purpose.encode(), "sha256")

    def digest(self, spark: SparkSession, purpose: str, message: Column) -> Column:
        """Return the hex-encoded HMAC-SHA-256 of a string column, using the key derived for ``purpose``."""
        key_block = self.key(purpose).ljust(_BLOCK_BYTES, b"\0")

        def build_padded_key(pad: int) -> Column:
            # Use a scalar subquery because a literal would expose the key in the query plan.
            return create_small_df(
                spark, [(bytes(byte ^ pad for byte in key_block),)], "key binary"
            ).scalar()

        inner_hash = F.sha2(
            F.concat(build_padded_key(_INNER_PAD), message.cast("binary")), 256
        )
        return F.sha2(F.concat(build_padded_key(_OUTER_PAD), F.unhex(inner_hash)), 256)
