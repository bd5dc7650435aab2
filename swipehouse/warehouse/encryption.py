"""Encrypt card numbers and security codes at rest with AES-256-GCM.

Each value gets a random nonce, so equal plaintexts produce different ciphertexts. Additional authenticated data (AAD)
binds each ciphertext to its transaction and column. Decryption fails on a wrong key or a tampered or moved ciphertext.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from swipehouse.functions.secrets import Secret
from swipehouse.operators.rows import conform_to_schema, with_period
from swipehouse.schema import WAREHOUSE_SCHEMA
from swipehouse.warehouse.partitions import (
    Partition,
    partition_filter,
    collect_partitions,
)
from swipehouse.warehouse.table import WarehouseTable

CIPHER_COLUMNS = {"card_number": "card_number_cipher", "cvv_code": "cvv_cipher"}
PROTECTED_SCHEMA = StructType(
    [
        (
            StructField(CIPHER_COLUMNS[field.name], BinaryType())
            if field.name in CIPHER_COLUMNS
            else field
        )
        for field in WAREHOUSE_SCHEMA
    ]
)

# Random nonces are safe for about 2**32 values per key, so a separate key is derived for each block of 2**24 ids.
_ID_BITS_PER_KEY = 24


def _with_derived_key(df: DataFrame, secret: Secret) -> DataFrame:
    id_block = F.coalesce(
        F.shiftright("transaction_id", _ID_BITS_PER_KEY).cast("string"), F.lit("")
    )
    return df.withColumn(
        "_key", F.unhex(secret.digest(df.sparkSession, "card fields", id_block))
    )


def _build_aad(column_name: str) -> Column:
    return F.concat_ws(":", F.lit(column_name), F.col("transaction_id").cast("string"))


def encrypt(transactions_df: DataFrame, secret: Secret) -> DataFrame:
    """Replace the plaintext card number and CVV columns with ciphertext columns."""
    ciphertext_columns = {
        name: F.aes_encrypt(name, "_key", F.lit("GCM"), aad=_build_aad(name))
        for name in CIPHER_COLUMNS
    }
    return (
        _with_derived_key(transactions_df, secret)
        .withColumns(ciphertext_columns)
        .withColumnsRenamed(CIPHER_COLUMNS)
        .drop("_key")
    )


def _decrypt_column(column_name: str) -> Column:
    return F.aes_decrypt(
        CIPHER_COLUMNS[column_name], "_key", F.lit("GCM"), aad=_build_aad(column_name)
    )


def decrypt(encrypted_df: DataFrame, secret: Secret) -> DataFrame:
    """Add the decrypted card number and CVV columns, keeping the ciphertext columns."""
    plaintext_columns = {
        name: _decrypt_column(name).cast("string") for name in CIPHER_COLUMNS
    }
    return (
        _with_derived_key(encrypted_df, secret)
        .withColumns(plaintext_columns)
        .drop("_key")
    )


def store_encrypted(
    transactions_df: DataFrame, table: WarehouseTable, secret: Secret
) -> None:
    """Encrypt ``transactions_df`` and overwrite its monthly partitions in a table with ``PROTECTED_SCHEMA``."""
    table.ensure()
    table.replace_partitions(
        with_period(encrypt(conform_to_schema(transactions_df), secret))
    )


def _try_decrypt_column(column_name: str) -> Column:
    """Return a column's plaintext bytes, or null if decryption with the row's key fails."""
    return F.try_aes_decrypt(
        CIPHER_COLUMNS[column_name], "_key", F.lit("GCM"), aad=_build_aad(column_name)
    )


def _with_rotation_columns(
    encrypted_df: DataFrame, old_secret: Secret, new_secret: Secret
) -> DataFrame:
    """Try decrypting with the old key, then add the new key. Failed decryption is slow, so the likelier key goes first."""
    return _with_derived_key(
        _with_derived_key(encrypted_df, old_secret).withColumns(
            {name: _try_decrypt_column(name) for name in CIPHER_COLUMNS}
        ),
        new_secret,
    )


def _find_unrotated_partitions(
    encrypted_df: DataFrame, old_secret: Secret, new_secret: Secret
) -> set[Partition]:
    unrotated_conditions = [
        F.isnotnull(name)
        | (F.isnotnull(cipher_column) & _try_decrypt_column(name).isNull())
        for name, cipher_column in CIPHER_COLUMNS.items()
    ]
    return collect_partitions(
        _with_rotation_columns(encrypted_df, old_secret, new_secret).where(
            reduce(or_, unrotated_conditions)
        )
    )


def rotate_key(
    table: WarehouseTable, old_secret: Secret, new_secret: Secret
) -> set[Partition]:
    """Re-encrypt unrotated partitions with ``new_secret`` and return them. No rows are shuffled.

    A value that neither key can decrypt fails the job before the table is modified. If interrupted, rerun it.
    """
    if old_secret == new_secret:
        raise ValueError("The new key must differ from the old one")
    table.finish_rewrite()
    table_df = table.read()
    # One unrotated row is enough to flag a partition, so probe each file's first row and fully scan only unflagged partitions.
    unrotated_partitions = _find_unrotated_partitions(
        table_df.where(F.col("_metadata.row_index") == 0), old_secret, new_secret
    )
    if remaining_partitions := table.partitions() - unrotated_partitions:
        unrotated_partitions |= _find_unrotated_partitions(
            table_df.where(partition_filter(remaining_partitions)),
            old_secret,
            new_secret,
        )
    if unrotated_partitions:
        plaintext_columns = {
            name: F.coalesce(name, _decrypt_column(name)) for name in CIPHER_COLUMNS
        }
        decrypted_df = (
            _with_rotation_columns(
                table_df.where(partition_filter(unrotated_partitions)),
                old_secret,
                new_secret,
            )
            .withColumns(plaintext_columns)
            .drop(*CIPHER_COLUMNS.values())
        )
        table.rewrite(unrotated_partitions, encrypt(decrypted_df, new_secret))
    return unrotated_partitions
